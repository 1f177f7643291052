"""Shuffle-free text scoring with linear models, plus model inspection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
)

from callsift.functions.numeric import predicted_class, sigmoid
from callsift.functions.text import FALLBACK_WORD, words
from callsift.model import LinearModel
from callsift.operators.features import TermSpace

SENTIMENTS = ["negative", "positive"]
N_TOP_TERMS = 12


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the ``probability`` of class 1, the ``prediction`` and its ``confidence``."""
    prob_col = col("probability")
    return df.withColumn("probability", probability).withColumns(
        {
            "prediction": predicted_class(prob_col),
            "confidence": greatest(prob_col, 1 - prob_col),
        }
    )


def sentiment(prediction: Column) -> Column:
    """Map a predicted class to its sentiment label, preserving nulls."""
    return get(lit(SENTIMENTS), prediction)


def with_margins(
    texts: DataFrame, models: Sequence[LinearModel], text_col: str = "text"
) -> DataFrame:
    """Add a ``margins`` array with one entry per model, tokenising each text only once."""
    space = TermSpace(model.vocabulary for model in models)
    margin_cols = [f"_margin_{i}" for i in range(len(models))]
    df = space.count(texts, text_col)
    for name, model in zip(margin_cols, models, strict=True):
        df = space.with_margin(df, model, name)
    return df.select(*texts.columns, array(*margin_cols).alias("margins"))


def score(texts: DataFrame, model: LinearModel, text_col: str = "text") -> DataFrame:
    """Add the model's ``probability``, ``prediction`` and ``confidence`` for each text."""
    scored = with_margins(texts, [model], text_col)
    return with_prediction(scored, sigmoid(col("margins")[0])).drop("margins")


def score_with_fallback(texts: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``n_tokens`` and the prediction that an offline device would make.

    The device uses a simpler tokeniser and normalises by token count instead of the TF-IDF vector
    norm, so results can differ from ``score``. Texts with no tokens get a null prediction.
    """
    vocabulary = model.vocabulary
    space = TermSpace([vocabulary])
    tokenised = texts.withColumn("terms", words(col("text"), FALLBACK_WORD))
    term_counts = space.count_listed(tokenised.withColumn("n_tokens", size("terms")))
    dot_products = space.dot(
        term_counts, "counts", vocabulary, np.multiply(vocabulary.idf, model.coef)
    )
    margin = try_divide("product", "n_tokens") + model.bias
    return with_prediction(dot_products, sigmoid(margin)).drop("counts", "product")


def compute_scorer_agreement(
    requests: DataFrame, full_model: LinearModel, compact_model: LinearModel
) -> DataFrame:
    """Count distinct requests per pair of full-model and offline-fallback predictions."""
    full_predictions = score(requests, full_model).select(
        "request_id", "text", sentiment(col("prediction")).alias("full_sentiment")
    )
    fallback_sentiment = coalesce(sentiment(col("prediction")), lit("none"))
    predictions = score_with_fallback(full_predictions, compact_model).select(
        "request_id", "full_sentiment", fallback_sentiment.alias("compact_sentiment")
    )
    group_cols = ("full_sentiment", "compact_sentiment")
    counts = (
        predictions.distinct().groupBy(*group_cols).agg(count("*").alias("n_requests"))
    )
    # The collected list has at most six entries: two full-model labels by three fallback labels.
    summary = counts.agg(
        collect_list(struct(*counts.columns)).alias("cells"),
        F.sum("n_requests").alias("total"),
    )
    return summary.select(inline("cells"), "total").select(
        *counts.columns,
        (col("n_requests") / col("total")).alias("share"),
        (col("full_sentiment") == col("compact_sentiment")).alias("agree"),
    )


def get_top_terms(weights: DataFrame, n_terms: int = N_TOP_TERMS) -> DataFrame:
    """Return each model's top "urgent" and "calm" terms, ranked by coefficient."""
    signed_coefs = create_map(lit("urgent"), -col("coef"), lit("calm"), col("coef"))
    rank_window = Window.partitionBy("model_name", "direction").orderBy(
        desc("pull"), "term"
    )
    return (
        weights.select("*", explode(signed_coefs).alias("direction", "pull"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_terms)
        .select("model_name", "direction", "place", "term", "coef")
    )

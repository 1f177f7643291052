"""Jobs that train and save the triage classifiers.

A corpus has the columns ``(review_id, text, label, split)``. Validation and test rows are never
used for fitting.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from callsift.model import (
    COMPACT_SETTINGS,
    FULL_SETTINGS,
    LinearModel,
    TrainingSettings,
)
from callsift.operators import evaluation, sites
from callsift.operators.scoring import with_prediction, with_margins
from callsift.operators.splitting import (
    assign_folds_by_similarity,
    require_splits,
    get_review_examples,
    build_training_examples,
)
from callsift.operators.training import (
    SVC_FOLDS,
    fit_logistic_regressions,
    mean_probability,
    prepare,
)
from callsift.sources.model_exports import ModelStore, exports_to_weights
from callsift.sources.workspace import Workspace

MIN_VAL_ACCURACY = 0.70
MIN_TEST_ACCURACY = 0.80


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col("split").isin(*splits))


def predict_reviews(reviews: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return each review's ``probability``, averaged over the models, and its predicted class."""
    predictions = with_prediction(
        with_margins(reviews, models), mean_probability(col("margins"))
    )
    return predictions.select(
        "review_id", "split", "label", "probability", "prediction"
    )


def compute_overall_scores(predictions: DataFrame) -> dict[str, float]:
    """Return ``n_rows``, ``accuracy`` and ``weighted_f1`` over all the predictions."""
    return evaluation.accuracy_f1(predictions, []).first().asDict()


def train_full_model(
    workspace: Workspace,
    corpus: DataFrame,
    sentences: DataFrame,
    settings: TrainingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Train and save the "full" model, and return its validation and test predictions.

    If validation accuracy is below ``MIN_VAL_ACCURACY``, the run is recorded as failed but its
    outputs are still saved.
    """
    split_sizes = require_splits(corpus)
    [model] = fit_logistic_regressions(
        build_training_examples(corpus, sentences), [settings]
    )
    size_bytes = ModelStore(workspace).save("full", model)
    predictions = workspace.table("predictions/full").replace(
        predict_reviews(filter_splits(corpus, "val", "test"), [model])
    )
    val_scores = compute_overall_scores(filter_splits(predictions, "val"))
    workspace.record(
        "runs/full",
        status="passed" if val_scores["accuracy"] >= MIN_VAL_ACCURACY else "failed",
        settings=asdict(settings),
        split_sizes=split_sizes,
        n_training_texts=model.vocabulary.n_texts,
        size_bytes=size_bytes,
        val=val_scores,
    )
    return predictions


def train_compact_model(
    workspace: Workspace,
    corpus: DataFrame,
    sentences: DataFrame,
    settings: TrainingSettings = COMPACT_SETTINGS,
) -> DataFrame:
    """Train and export the "compact" model, and return its weights as read from the export."""
    store = ModelStore(workspace)
    [model] = fit_logistic_regressions(
        build_training_examples(corpus, sentences), [settings]
    )
    size_bytes = store.save("compact", model)
    test_scores = compute_overall_scores(
        predict_reviews(filter_splits(corpus, "test"), [store.load("compact")])
    )
    workspace.record(
        "runs/compact",
        settings=asdict(settings),
        size_bytes=size_bytes,
        test=test_scores,
    )
    return exports_to_weights(store.export("compact")).drop("model_name")


def train_calibrated_svc(
    corpus: DataFrame, sentences: DataFrame, settings: TrainingSettings = FULL_SETTINGS
) -> DataFrame:
    """Train a calibrated linear SVM, and return its validation and test predictions."""
    examples = assign_folds_by_similarity(
        build_training_examples(corpus, sentences), SVC_FOLDS
    )
    with prepare(examples, [settings]) as trainer:
        svc_models = trainer.calibrated_svc(settings)
    return predict_reviews(filter_splits(corpus, "val", "test"), svc_models)


def train_site_average(
    workspace: Workspace, corpus: DataFrame, settings: TrainingSettings = FULL_SETTINGS
) -> DataFrame:
    """Fit a model per ``site_name``, save their unweighted average and return its test predictions.

    All sites share one vocabulary so that weights can be averaged per term. Sites missing a class
    are skipped. Row counts per site and class are written to the ``sites`` table.
    """
    with prepare(get_review_examples(corpus, sites.SITE_COLUMN), [settings]) as trainer:
        site_sizes = workspace.table("sites").replace(sites.compute_site_sizes(trainer))
        averaged_model, n_sites = sites.average_site_models(
            trainer, site_sizes, settings
        )
    ModelStore(workspace).save("site_average", averaged_model)
    predictions = workspace.table("predictions/site_average").replace(
        predict_reviews(filter_splits(corpus, "test"), [averaged_model])
    )
    workspace.record(
        "runs/site_average", n_sites=n_sites, test=compute_overall_scores(predictions)
    )
    result = predictions.withColumn("n_sites", lit(n_sites))
    return result.select("review_id", "label", "n_sites", "probability", "prediction")

"""Queries that extract text features and train, select and inspect classifiers."""

from pyspark.sql import DataFrame, SparkSession

from callsift.model import FULL_SETTINGS
from callsift.operators import evaluation, features, scoring
from callsift.operators.drift import Baseline
from callsift.operators.splitting import build_training_examples
from callsift.operators.training import fit_logistic_regressions, fit_naive_bayes_table
from callsift.plans import release, retraining, selection, training
from callsift.queries.corpus import unpack_delivery
from callsift.sources import model_exports
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace


def _read_corpus_and_sentences(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "labelled_reviews", spread=True),
        read_table(spark, data_dir, "domain_sentences"),
    )


def _read_model_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_exports")


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each review."""
    corpus_df = read_table(spark, data_dir, "labelled_reviews", spread=True)
    return features.count_terms(corpus_df, ["review_id"])


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms in the training set, each with its index and IDF."""
    examples_df = build_training_examples(*_read_corpus_and_sentences(spark, data_dir))
    return features.fit_vocabulary(examples_df, FULL_SETTINGS).to_frame(spark)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each review using the training vocabulary."""
    corpus_df, sentences_df = _read_corpus_and_sentences(spark, data_dir)
    vocab = features.fit_vocabulary(
        build_training_examples(corpus_df, sentences_df), FULL_SETTINGS
    )
    return features.tfidf_weights(corpus_df, vocab, ["review_id"])


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full logistic regression model and return its weights."""
    examples_df = build_training_examples(*_read_corpus_and_sentences(spark, data_dir))
    store = model_exports.ModelStore(Workspace.scratch(spark))
    store.save("full", *fit_logistic_regressions(examples_df, [FULL_SETTINGS]))
    return model_exports.exports_to_weights(store.export("full")).drop("model_name")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on the TF-IDF weights and return its parameters."""
    return fit_naive_bayes_table(
        build_training_examples(*_read_corpus_and_sentences(spark, data_dir)),
        FULL_SETTINGS,
    )


def train_calibrated_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM with calibrated probabilities and score the validation and test splits."""
    return training.train_calibrated_svc(*_read_corpus_and_sentences(spark, data_dir))


def train_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and validate the production model, and score the validation and test splits."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return training.train_full_model(Workspace.scratch(spark), *input_dfs)


def train_compact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the compact fallback classifier and return the exported weights."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return training.train_compact_model(Workspace.scratch(spark), *input_dfs)


def compact_model_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the compact model's accuracy loss with its storage savings."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return selection.compact_tradeoff(Workspace.scratch(spark), *input_dfs)


def site_averaged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per care site, average them into a global model and score the test split."""
    corpus_df = read_table(spark, data_dir, "labelled_reviews", spread=True)
    return training.train_site_average(Workspace.scratch(spark), corpus_df)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation and test accuracy of always predicting the majority training class."""
    corpus_df = read_table(spark, data_dir, "labelled_reviews")
    sentences_df = read_table(spark, data_dir, "domain_sentences")
    majority_class = evaluation.majority_label(
        build_training_examples(corpus_df, sentences_df)
    )
    held_out_df = training.filter_splits(corpus_df, "val", "test")
    return evaluation.majority_baseline(held_out_df, ["split"], majority_class)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the classifier's stability with stratified five-fold cross-validation."""
    return selection.cross_validate(*_read_corpus_and_sentences(spark, data_dir))


def grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five predefined hyperparameter sets by validation F1."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return selection.run_sweep(Workspace.scratch(spark), *input_dfs).drop("min_df")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eight random hyperparameter sets by validation F1 without using the test split."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return selection.run_sweep(
        Workspace.scratch(spark), *input_dfs, selection.sample_trials()
    )


def tune_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight tuning trials and promote the best model unless it regresses on the test split."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    trials_df = selection.tune_and_promote(Workspace.scratch(spark), *input_dfs)
    param_cols = ("c", "max_features", "min_df", "ngram_max")
    return trials_df.select(
        "trial", *param_cols, "val_f1", "test_f1", "is_challenger", "in_service"
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logistic regression, a calibrated SVM and naive Bayes on the test split."""
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return selection.compare_families(Workspace.scratch(spark), *input_dfs)


def scheduled_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the raw input files and decide whether to promote the new model."""
    workspace = Workspace.scratch(spark)
    return retraining.retrain(
        workspace,
        unpack_delivery(workspace, data_dir),
        read_table(spark, data_dir, "domain_sentences"),
        retraining.get_latest_champion_cv_f1(
            read_table(spark, data_dir, "eval_predictions")
        ),
    )


def drift_triggered_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gated retraining only on output drift, input drift or a drop in urgent-class recall."""
    workspace = Workspace.scratch(spark)
    return retraining.retrain_on_drift(
        workspace,
        read_table(spark, data_dir, "request_log"),
        Baseline.of_corpus(
            read_table(spark, data_dir, "labelled_reviews", spread=True)
        ),
        read_table(spark, data_dir, "eval_predictions"),
        lambda: unpack_delivery(workspace, data_dir),
        read_table(spark, data_dir, "domain_sentences"),
    )


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored full model on held-out reviews and must-pass sentences."""
    model = model_exports.load_model(_read_model_exports(spark, data_dir), "full")
    input_dfs = _read_corpus_and_sentences(spark, data_dir)
    return release.evaluate_model(Workspace.scratch(spark), *input_dfs, model)


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the text and speech models against their quality thresholds before a release."""
    return release.run_acceptance_checks(
        *_read_corpus_and_sentences(spark, data_dir),
        model_exports.load_model(_read_model_exports(spark, data_dir), "full"),
        read_table(spark, data_dir, "transcript_pairs", spread=True),
    )


def validate_model_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model export for malformed JSON, missing fields and mismatched sizes."""
    return model_exports.validate_exports(_read_model_exports(spark, data_dir))


def model_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of each valid stored model and re-export the models from those weights."""
    weights_df = model_exports.exports_to_weights(_read_model_exports(spark, data_dir))
    exports_table = Workspace.scratch(spark).table("exports", "json")
    valid_models_df = model_exports.get_valid_models(
        _read_model_exports(spark, data_dir)
    )
    exports_table.replace(model_exports.weights_to_exports(valid_models_df, weights_df))
    return weights_df


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid stored model's 12 most predictive terms per class (urgent and calm)."""
    return scoring.get_top_terms(
        model_exports.exports_to_weights(_read_model_exports(spark, data_dir))
    )

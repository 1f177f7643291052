"""Single-pass data quality gates, profiles and fingerprints for the three corpus layers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    sha2,
    sign,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from callsift.functions.text import TAG_START, token_count
from callsift.operators.cleaning import RAW_COLUMNS, has_binary_label
from callsift.operators.lengths import with_quantile
from callsift.operators.splitting import SPLITS
from callsift.runtime import local_frame, union_all


@dataclass(frozen=True)
class QualityCheck:
    """A named aggregate that counts violations. Skipped if its column is missing."""

    name: str
    column: str | None
    violations: Callable[[], Column]
    severity: str = "error"


@dataclass(frozen=True)
class QualityGate:
    """A layer's quality requirements. Errors block the next layer; warnings are only reported."""

    layer: str
    required_columns: Sequence[str]
    checks: Sequence[QualityCheck]


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate, with the violation count of each failed check."""

    layer: str
    n_rows: int
    n_positive: int
    errors: Mapping[str, int]
    warnings: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not self.errors

    def require(self) -> None:
        """Raise a ``ValueError`` listing all errors if the gate failed."""
        if self.errors:
            raise ValueError(
                f"the {self.layer} layer failed its gate: {dict(self.errors)}"
            )


def _count_split_violations() -> Column:
    split = col("split")
    n_present = sum(sign(count_if(split == name)) for name in SPLITS)
    n_unexpected = count_distinct(struct(split)) - n_present
    return len(SPLITS) - n_present + n_unexpected


RAW_GATE = QualityGate(
    "raw",
    RAW_COLUMNS,
    (
        QualityCheck("label_binary", "label", lambda: count_if(~has_binary_label())),
        QualityCheck("has_rows", None, lambda: F.count("*") == 0),
    ),
)
CLEAN_GATE = QualityGate(
    "clean",
    ("text_clean", "label", "split"),
    (
        QualityCheck(
            "text_not_null", "text_clean", lambda: count_if(col("text_clean").isNull())
        ),
        QualityCheck(
            "text_not_empty", "text_clean", lambda: count_if(col("text_clean") == "")
        ),
        QualityCheck(
            "no_html",
            "text_clean",
            lambda: count_if(col("text_clean").rlike(TAG_START)),
        ),
    ),
)
TRAIN_READY_GATE = QualityGate(
    "train_ready",
    ("text_clean", "label", "split", "token_count"),
    (QualityCheck("splits_complete", "split", _count_split_violations),),
)
GATES = {gate.layer: gate for gate in (RAW_GATE, CLEAN_GATE, TRAIN_READY_GATE)}


def _check_results_array(df: DataFrame, gate: QualityGate) -> Column:
    n_missing = len(set(gate.required_columns) - set(df.columns))
    checks = [
        QualityCheck("required_columns", None, lambda: lit(n_missing)),
        *gate.checks,
    ]
    return array(
        *(
            struct(
                lit(check.name).alias("check_name"),
                lit(check.severity).alias("severity"),
                check.violations().cast("bigint").alias("violations"),
            )
            for check in checks
            if check.column is None or check.column in df.columns
        )
    )


def _label_or_null(df: DataFrame) -> Column:
    return col("label") if "label" in df.columns else lit(None).cast("bigint")


def run_checks(df: DataFrame, gate: QualityGate) -> DataFrame:
    """Return ``(layer, check_name, severity, violations, passed)`` for every check of a gate."""
    results_df = df.agg(_check_results_array(df, gate).alias("findings"))
    checks_df = results_df.select(lit(gate.layer).alias("layer"), inline("findings"))
    return checks_df.withColumn("passed", col("violations") == 0)


def apply_gate(df: DataFrame, gate: QualityGate) -> GateResult:
    """Run all of a gate's checks and return the result."""
    summary_df = df.agg(
        F.count("*"), count_if(_label_or_null(df) == 1), _check_results_array(df, gate)
    )
    n_rows, n_positive, results = summary_df.first()
    failures = [result for result in results if result.violations]
    return GateResult(
        gate.layer,
        n_rows,
        n_positive,
        errors={
            name: count for name, severity, count in failures if severity == "error"
        },
        warnings={
            name: count for name, severity, count in failures if severity != "error"
        },
    )


def _label_counts() -> Column:
    """Aggregate ``(label, n_labelled)`` rows into a string of "label:count", sorted by label."""
    label_count = when(col("label").isNotNull(), struct("label", "n_labelled"))
    entries = transform(
        sort_array(collect_list(label_count)),
        lambda entry: concat_ws(":", entry["label"], entry["n_labelled"]),
    )
    return array_join(entries, ",").alias("label_counts")


def _text_length_or_null(df: DataFrame) -> Column:
    if "token_count" in df.columns:
        return col("token_count")
    for text_col in ("text_clean", "text"):
        if text_col in df.columns:
            return token_count(col(text_col))
    return lit(None).cast("int")


def profile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return size, class balance and text length statistics, one row per ``layer``."""
    combined_df = union_all(
        df.select(
            lit(layer).alias("layer"),
            _label_or_null(df).alias("label"),
            _text_length_or_null(df).alias("token_count"),
        )
        for layer, df in layers.items()
    )
    counts_df = combined_df.groupBy("layer", "label", "token_count").count()
    class_size = when(col("label").isNotNull(), col("n_labelled"))
    balance_df = (
        counts_df.groupBy("layer", "label")
        .agg(F.sum("count").alias("n_labelled"))
        .groupBy("layer")
        .agg(
            F.sum("n_labelled").alias("n_rows"),
            _label_counts(),
            (F.min(class_size) / F.max(class_size)).alias("balance_ratio"),
        )
    )
    n_texts = F.sum(when(col("token_count").isNotNull(), col("count")))
    histogram_df = counts_df.groupBy("layer", "token_count").agg(
        n_texts.alias("n_texts")
    )
    lengths_df = (
        with_quantile(histogram_df, ["layer"], 0.5, "median")
        .groupBy("layer")
        .agg(
            F.min("token_count").alias("token_min"),
            floor(F.max("median")).cast("int").alias("token_median"),
            (F.sum(col("token_count") * col("n_texts")) / F.sum("n_texts")).alias(
                "token_mean"
            ),
            F.max("token_count").alias("token_max"),
        )
    )
    column_counts = [(layer, len(df.columns)) for layer, df in layers.items()]
    metric_cols = (
        "n_rows",
        "n_cols",
        "label_counts",
        "balance_ratio",
        *lengths_df.columns[1:],
    )
    return (
        local_frame(combined_df.sparkSession, column_counts, "layer string, n_cols int")
        .unionByName(balance_df, allowMissingColumns=True)
        .unionByName(lengths_df, allowMissingColumns=True)
        .groupBy("layer")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .fillna({"n_rows": 0, "label_counts": ""})
    )


def build_validation_report(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the pass/fail status, failed checks and profile of each standard layer."""
    checks_df = union_all(run_checks(df, GATES[layer]) for layer, df in layers.items())
    error = when(
        (col("violations") > 0) & (col("severity") == "error"), col("check_name")
    )
    status_df = checks_df.groupBy("layer").agg(
        (F.count(error) == 0).alias("passed"),
        array_join(sort_array(collect_list(error)), ",").alias("errors"),
    )
    return status_df.join(profile_layers(layers), "layer")


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``column_names``, ``label_counts`` and a ``checksum``.

    The checksum is the SHA-256 of the summed per-row SHA-256 digests. Sums can be computed in
    parallel, are independent of file layout and row order and, unlike XOR, detect duplicate rows.
    """
    columns = sorted(df.columns)
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digests_df = df.select(
        sha2(to_json(struct(*columns), json_options), 256).alias("digest"),
        _label_or_null(df).alias("label"),
    )
    chunks = {
        f"lane_{start}": conv(substring("digest", start, 16), 16, 10).cast(
            "decimal(28,0)"
        )
        for start in range(1, 64, 16)
    }
    label_sums_df = digests_df.groupBy("label").agg(
        F.count("*").alias("n_labelled"),
        *(F.sum(chunk).alias(name) for name, chunk in chunks.items()),
    )
    column_names = lit(",".join(columns))
    return label_sums_df.agg(
        coalesce(F.sum("n_labelled"), lit(0)).alias("n_rows"),
        column_names.alias("column_names"),
        _label_counts(),
        sha2(concat_ws(":", column_names, *map(F.sum, chunks)), 256).alias("checksum"),
    )

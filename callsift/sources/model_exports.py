"""Validate, load and save linear models as JSON exports ``(model_name, payload)``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from callsift.model import MAX_TERMS, LinearModel, Vocabulary
from callsift.runtime import collect_bounded
from callsift.sources import filesystem
from callsift.sources.workspace import StoredDocument, Workspace

FIELDS = {
    "vocab": "map<string,int>",
    "idf": "array<double>",
    "coef": "array<double>",
    "bias": "double",
    "classes": "array<int>",
}
IN_SERVICE = "in_service"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _contains_null(*arrays: Column) -> Column:
    null_flags = F.array(
        *(exists(array, lambda value: value.isNull()) for array in arrays)
    )
    return array_contains(null_flags, True).eqNullSafe(True)


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object, with no trailing content.

    Spark's parser stops after the first value, so the payload is parsed as the first element of an
    array. The next element must be a sentinel holding the payload's own hash, which the payload
    cannot contain.
    """
    sentinel = sha2(payload, 256)
    json_array = concat(lit("["), payload, lit(', {"_seal": "'), sentinel, lit('"}]'))
    items = from_json(json_array, "array<struct<_seal: string>>", _STRICT_JSON)
    return (
        (size(items) == 2)
        & get(items, 0).isNotNull()
        & (get(items, 1)["_seal"] == sentinel)
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Return each export's ``status`` and its five fields, which are null if it is unreadable."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**FIELDS, "malformed": "string"}.items()
    )
    flattened = exports.select(
        "*", inline(F.array(from_json("payload", schema, _STRICT_JSON)))
    )
    model = struct(*FIELDS)
    is_readable = (
        col("malformed").isNull()
        & _is_single_json_object(col("payload"))
        & ~_contains_null(map_values("vocab"), col("idf"), col("coef"), col("classes"))
    )
    parsed = flattened.select("model_name", when(is_readable, model).alias("model"))
    missing_fields = (
        when(col(f"model.{name}").isNull(), name) for name in sorted(FIELDS)
    )
    with_diagnostics = parsed.select(
        "model_name",
        "model.*",
        when(col("model").isNotNull(), concat_ws(",", *missing_fields)).alias(
            "missing_fields"
        ),
        array_size(map_keys("model.vocab")).alias("n_vocab"),
        array_size("model.idf").alias("n_idf"),
        array_size("model.coef").alias("n_coef"),
    )
    sizes_match = (col("n_vocab") == col("n_idf")) & (col("n_idf") == col("n_coef"))
    status = (
        when(col("missing_fields").isNull(), "unreadable")
        .when(col("missing_fields") != "", "missing_fields")
        .when(sizes_match, "valid")
        .otherwise("size_mismatch")
    )
    return with_diagnostics.withColumn("status", status)


def validate_exports(exports: DataFrame) -> DataFrame:
    """Return each export's validation status, missing fields and field sizes."""
    return parse_exports(exports).select(
        "model_name", "status", "missing_fields", "n_vocab", "n_idf", "n_coef"
    )


def exports_to_weights(exports: DataFrame) -> DataFrame:
    """Return ``(model_name, term, term_index, idf, coef, bias)`` for the valid exports."""
    valid_exports = parse_exports(exports).filter(col("status") == "valid")
    term_weights = transform(
        map_entries("vocab"),
        lambda entry: struct(
            entry["key"].alias("term"),
            entry["value"].alias("term_index"),
            get("idf", entry["value"]).alias("idf"),
            get("coef", entry["value"]).alias("coef"),
        ),
    )
    return valid_exports.select("model_name", inline(term_weights), "bias")


def get_valid_models(exports: DataFrame) -> DataFrame:
    """Return ``(model_name, bias)`` for the valid exports."""
    return (
        parse_exports(exports)
        .filter(col("status") == "valid")
        .select("model_name", "bias")
    )


def weights_to_exports(models: DataFrame, weights: DataFrame) -> DataFrame:
    """Combine each ``(model_name, bias)`` with its weights, if any, into a row for JSON export."""
    term_weight = when(
        col("term").isNotNull(), struct("term_index", "term", "idf", "coef")
    )
    by_model = models.join(weights.drop("bias"), "model_name", "left").groupBy(
        "model_name", "bias"
    )
    return by_model.agg(sort_array(collect_list(term_weight)).alias("entries")).select(
        "model_name",
        map_from_arrays("entries.term", "entries.term_index").alias("vocab"),
        col("entries.idf").alias("idf"),
        col("entries.coef").alias("coef"),
        "bias",
        lit([0, 1]).alias("classes"),
    )


def load_model(exports: DataFrame, name: str) -> LinearModel:
    """Return the named export as a model. Fails if it is missing, invalid or too large."""
    parsed = parse_exports(exports.filter(col("model_name") == name))
    status_col = when(col("n_vocab") > MAX_TERMS, "too_large").otherwise(col("status"))
    export_col = when(status_col == "valid", struct(*FIELDS))
    matches = collect_bounded(
        parsed.select(status_col, export_col), 1, f"export named {name!r}"
    )
    status, export = matches[0] if matches else ("missing", None)
    if status != "valid":
        raise ValueError(f"model export {name!r} cannot be used: {status}")
    if sorted(export.vocab.values()) != list(range(len(export.idf))):
        raise ValueError(
            f"model export {name!r} does not give each term a position of its own"
        )
    terms = tuple(sorted(export.vocab, key=export.vocab.get))
    return LinearModel(
        Vocabulary(terms, tuple(export.idf)), tuple(export.coef), export.bias
    )


@dataclass(frozen=True)
class ModelStore:
    """A store of named models under ``models/`` in a workspace. Saves are atomic."""

    workspace: Workspace

    def has(self, name: str) -> bool:
        return bool(self._document(name).files())

    def save(self, name: str, model: LinearModel) -> int:
        """Save a model as the latest version of ``name`` and return its size in bytes."""
        path = self._document(name).write(model.to_export())
        return filesystem.size_in_bytes(self.workspace.spark, path)

    def export(self, name: str) -> DataFrame:
        """Return the stored model as one ``(model_name, payload)`` row."""
        text = self._document(name).text()
        return text.select(lit(name).alias("model_name"), col("value").alias("payload"))

    def load(self, name: str) -> LinearModel:
        """Load and validate a stored model."""
        return load_model(self.export(name), name)

    def _document(self, name: str) -> StoredDocument:
        return self.workspace.document(f"models/{name}")

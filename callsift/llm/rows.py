"""Row-level transformations shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
)

from callsift.runtime import materialize_lookup_table

_NUMBERS_PER_ROW = 1024


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Deduplicate by id, keeping the row whose JSON representation sorts first.

    All rows with a null id are kept. Only the ids and the duplicate rows are shuffled.
    """
    ids = df.select(id_col).dropna()
    duplicate_ids = ids.groupBy(id_col).count().filter(col("count") > 1).select(id_col)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize_lookup_table(duplicate_ids)
    packed = df.select(id_col, struct("*").alias("row"))
    first_row = min_by("row", to_json("row")).alias("row")
    deduplicated = (
        packed.join(duplicate_ids, id_col, "left_semi").groupBy(id_col).agg(first_row)
    )
    return (
        packed.join(duplicate_ids, id_col, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times, indexed from 0; large counts are split across tasks."""
    chunk_starts = sequence(lit(0).cast("bigint"), count - 1, lit(_NUMBERS_PER_ROW))
    chunks = df.filter(count > 0).withColumn(index_col, explode(chunk_starts))
    last_index = least(col(index_col) + _NUMBERS_PER_ROW, count) - 1
    return chunks.repartition(*chunks.columns).withColumn(
        index_col, explode(sequence(index_col, last_index))
    )

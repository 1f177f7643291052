"""Streaming job that cleans raw reviews."""

import logging

from pyspark.sql import DataFrame

from callsift.operators.cleaning import clean_reviews
from callsift.runtime import local_frame
from callsift.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class CleaningStream(StreamJob):
    """Appends cleaned reviews to a Parquet table and batch row counts to the ``progress`` log.

    The job is stateless, so it does not deduplicate texts.
    """

    name = "cleaning"
    source_table = "raw_reviews"
    output_name = "reviews"

    def transform(self, source_df: DataFrame) -> DataFrame:
        return clean_reviews(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        n_rows = self.output.append(batch_df, batch_id).count()
        logger.info("batch %d: %d rows written", batch_id, n_rows)
        progress_df = local_frame(
            self.workspace.spark, [(n_rows,)], "rows_written bigint"
        )
        self.home.log("progress", "json").append(progress_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read(self.stream.schema)

"""Deduplicate streaming results, regardless of how late the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, uuid, when

from pingloom.functions.clock import partition_day
from pingloom.functions.results import RESULT_KEY, SERIES_POINT_KEY, all_not_null
from pingloom.registry import query
from pingloom.sinks.datasets import SPLIT_COLUMN, sides, add_split_column
from pingloom.sources.schemas import TABLE_SCHEMAS
from pingloom.streaming.base import AppendStreamJob
from pingloom.streaming.replay import replay_archive


class DeduplicationJob(AppendStreamJob):
    """Appends each result once, from the first batch containing it, and quarantines rows with an incomplete key.

    There is no watermark because a day's data can be downloaded again years later. Spark's state store retains
    every key, and each batch looks up only the keys it contains.
    """

    name = "results"
    schema = f"{TABLE_SCHEMAS['probe_results']}, {SPLIT_COLUMN} string, day date"
    partition_by = (SPLIT_COLUMN, "day")

    def rows(self, stream_df: DataFrame) -> DataFrame:
        has_complete_key = all_not_null(*SERIES_POINT_KEY)
        # Rows with an incomplete key are never duplicates. A surrogate key preserves them while parsing the stream only once.
        keyed_df = stream_df.withColumn("own_key", when(~has_complete_key, uuid()))
        deduplicated_df = keyed_df.dropDuplicates([*RESULT_KEY, "own_key"])
        return add_split_column(deduplicated_df, has_complete_key).withColumn(
            "day", partition_day(col("ts"))
        )

    def result(self) -> DataFrame:
        return sides(super().result()).accepted

    def quarantine(self) -> DataFrame:
        """Return rows with a missing measurement ID, probe ID or timestamp."""
        return sides(super().result()).quarantine


@query
def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and deduplicate its results, keeping the first to arrive."""
    return replay_archive(spark, data_dir, DeduplicationJob).select(
        *RESULT_KEY, "result_id", "msm_type", "sent", "rcvd"
    )

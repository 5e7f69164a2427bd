"""Incrementally ingest new result files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    crc32,
    lower,
    month,
    when,
    year,
)

from pingloom.functions.clock import utc_day
from pingloom.functions.strict_json import shape_to_ddl
from pingloom.operators.sizing import spread
from pingloom.plans.archive.ingest import parse_typed_lines
from pingloom.registry import query
from pingloom.sinks.datasets import SPLIT_COLUMN, sides, add_split_column
from pingloom.sources.records import IS_RECORD
from pingloom.sources.schemas import RECORD
from pingloom.sources.tables import load
from pingloom.streaming.base import AppendStreamJob
from pingloom.streaming.replay import replay


class IngestJob(AppendStreamJob):
    """Parses a stream of lines into records partitioned by year, month and type, and quarantines invalid lines."""

    name = "records"
    schema = (
        f"file_name string, status string, line_text string, {shape_to_ddl(RECORD)}, "
        f"{SPLIT_COLUMN} string, year int, month int, type string"
    )
    partition_by = (SPLIT_COLUMN, "year", "month", "type")

    def rows(self, stream_df: DataFrame) -> DataFrame:
        day = utc_day(col("ts"))
        msm_type = col("msm_type")
        # Sanitize the partition value so it is valid on any file system; msm_type keeps the original value.
        type_partition = when(
            msm_type.rlike(r"\A[A-Za-z]{1,32}\z"), lower(msm_type)
        ).otherwise("unknown")
        parsed_df = parse_typed_lines(stream_df).withColumns(
            {"year": year(day), "month": month(day), "type": type_partition}
        )
        return add_split_column(parsed_df, col("status") == IS_RECORD)

    def result(self) -> DataFrame:
        return sides(super().result()).accepted.drop("status", "line_text")

    def quarantine(self) -> DataFrame:
        """Return lines that are not valid records."""
        return sides(super().result()).quarantine.select(
            "file_name", "status", "line_text"
        )


@query
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the downloads and summarize the ingested records by day, type and measurement."""
    lines_df = spread(load(spark, data_dir, "result_lines"), "line_id").select(
        "file_name", "line_text"
    )
    records_df = replay(lines_df, crc32("file_name"), IngestJob)
    return records_df.groupBy(
        utc_day(col("ts")).alias("utc_day"), "msm_type", "msm_id"
    ).agg(
        count("*").alias("records"),
        count_distinct("prb_id").alias("probes"),
        F.max("ts").alias("last_ts"),
    )

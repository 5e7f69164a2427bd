"""Streaming file sources for a directory or glob. Each file is read once, regardless of its age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamReader

from pingloom.sources.records import parse_records
from pingloom.sources.schemas import RECORD, TABLE_SCHEMAS
from pingloom.sources.tables import (
    is_table,
    get_snapshot_table,
    source_modified_at,
    source_name,
    source_path,
)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of incoming result files; ``fetched_at`` is the file's modification time."""
    return _read_line_stream(spark, path, files_per_batch).drop("source")


def stream_results(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream results with the archive's columns from an append-only Parquet table or from incoming result files.

    Raw records have no ``result_id``, so it is derived by hashing the file path and line text. Duplicate
    lines within a file therefore share an ID.
    """
    if not is_table(path):
        lines = _read_line_stream(spark, path, files_per_batch).withColumn(
            "result_id", xxhash64("source", "line_text")
        )
        return parse_records(lines.drop("source"), *RECORD)
    if get_snapshot_table(spark, path, "probe_results").has_been_replaced():
        raise ValueError(
            f"Merges rewrite the days of {path}, so a stream would count them again; follow the downloads"
        )
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS["probe_results"])
        .parquet(str(path))
    )


def _read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    raw_df = _create_stream_reader(spark, files_per_batch).text(str(path))
    return raw_df.select(
        source_name().alias("file_name"),
        source_modified_at().alias("fetched_at"),
        col("value").alias("line_text"),
        source_path().alias("source"),
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

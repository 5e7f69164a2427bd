"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

# Uncompressed bytes. Spark sizes tasks by compressed bytes, which are a poor estimate of memory use for text.
SORTED_BYTES_PER_TASK = 128 << 20
# Per-row sort memory excluding strings: a few numeric fields, offsets and the sorter's pointers.
_ROW_OVERHEAD_BYTES = 128
# Maximum number of tasks that one full task is split into when cores would otherwise be idle.
_SHARES_OF_A_LOAD = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for scans, and typically an overestimate for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame, custom_threshold: int = 0) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold`` or, unless that is off, ``own_limit``."""
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(rows) <= max(
        threshold, custom_threshold
    )


def spread(scan_df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Inputs large enough for Spark to split across the cores are returned unchanged, so large
    inputs are never shuffled here.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(scan_df)
        >= num_cores * _get_sql_conf(scan_df).filesOpenCostInBytes() / 2
    ):
        return scan_df
    return scan_df.repartition(num_cores, unique_column)


def compute_task_count(spark: SparkSession, load: int, per_task: int) -> int:
    """Return the number of tasks for processing ``load`` rows or bytes with at most ``per_task`` in each."""
    required_tasks = load / per_task
    return max(
        1,
        ceil(required_tasks),
        min(
            spark.sparkContext.defaultParallelism,
            int(required_tasks * _SHARES_OF_A_LOAD),
        ),
    )


def estimate_sort_bytes(*texts: str) -> Column:
    """Build an aggregate estimating the memory to sort rows with these string columns and a few numeric fields."""
    byte_lengths = (zeroifnull(octet_length(column)).cast("bigint") for column in texts)
    return F.sum(sum(byte_lengths, lit(_ROW_OVERHEAD_BYTES)))


def compute_sort_task_count(spark: SparkSession, measured_bytes: int | None) -> int:
    """Return the number of sort tasks for an :func:`estimate_sort_bytes` result, which is null for empty input."""
    return compute_task_count(spark, measured_bytes or 0, SORTED_BYTES_PER_TASK)


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()

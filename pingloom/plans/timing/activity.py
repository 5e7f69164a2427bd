"""Distribution of results over time and probe schedule completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from pingloom import scratch
from pingloom.functions.clock import HOUR, floor_to
from pingloom.functions.numbers import whole_quotient
from pingloom.functions.results import SERIES_KEY
from pingloom.operators.joins import lookup
from pingloom.operators.series import with_previous_row
from pingloom.registry import job, query
from pingloom.sinks.exports import export_csv
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog, count_with_catalog
from pingloom.sources.tables import load, get_table_paths


def compute_hourly_activity(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count results and active probes per hour and type, with each hour's ``share`` of its type's results."""
    bucketed_results = results.withColumn("hour_start", floor_to(col("ts"), HOUR))
    hourly_counts = (
        count_with_catalog(bucketed_results, catalog, "hour_start", "prb_id")
        .groupBy("hour_start", "msm_type")
        .agg(
            F.sum("results").alias("results"), count_distinct("prb_id").alias("probes")
        )
    )
    # Each window partition has only one row per hour, regardless of input size.
    return hourly_counts.withColumn(
        "share", col("results") / F.sum("results").over(Window.partitionBy("msm_type"))
    )


def count_missed_results(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count delivered and missed scheduled results per probe and periodic measurement.

    A gap of about n intervals means that n - 1 results are missing.
    """
    schedules = catalog.filter(col("interval_s") > 0).select(
        "msm_id", "interval_s", "start_time"
    )
    has_started = col("start_time") <= col("ts")
    delivered = lookup(
        results.filter(col("prb_id").isNotNull()),
        schedules,
        ["msm_id"],
        "result_id",
        "inner",
        has_started,
    )
    gap = col("ts") - col("previous.ts")
    interval = col("interval_s").cast("bigint")
    missed_rounds = greatest(
        whole_quotient(2 * gap + interval, 2 * interval) - 1, lit(0)
    )
    return (
        with_previous_row(
            delivered.select(*SERIES_KEY, "ts", "interval_s").distinct(),
            SERIES_KEY,
            "ts",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("rounds"),
            F.sum(missed_rounds).alias("missed_rounds"),
            F.max(gap).alias("longest_gap_s"),
        )
        .withColumn(
            "completeness", col("rounds") / (col("rounds") + col("missed_rounds"))
        )
    )


@job
def run_time_distribution(
    spark: SparkSession,
    archive: str,
    catalog: str,
    output: str,
    probe_id: int | None = None,
) -> DataFrame:
    """Write the results and active probes per hour and type to ``time_distribution.csv``."""
    results = read_archive(
        spark, archive, "msm_id", "prb_id", "ts", "msm_type", probe_id=probe_id
    )
    hourly_activity = scratch.materialize(
        compute_hourly_activity(results, read_catalog(spark, catalog))
    )
    export_csv(
        hourly_activity.sortWithinPartitions("msm_type", "hour_start"),
        output,
        "time_distribution.csv",
    )
    return hourly_activity


@query
def time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's results and active probes per hour and type."""
    archive, catalog = get_table_paths(data_dir, "probe_results", "msm_catalog")
    return run_time_distribution(
        spark, archive, catalog, scratch.create_scratch_dir(spark)
    )


@query
def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed scheduled results per probe and periodic measurement."""
    return count_missed_results(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "msm_catalog")
    )

"""End-to-end pipeline for the home broadband packet loss study, run as resumable stages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from pingloom import scratch
from pingloom.plans.panel import hourly
from pingloom.plans.panel.loading import (
    PROFILES,
    REPORTS,
    get_latest_profiles,
    is_valid_report,
    with_status,
)
from pingloom.plans.panel.multihoming import NEIGHBOUR_PAIRS, pair_neighbours
from pingloom.registry import job, query
from pingloom.sinks.datasets import SPLIT_COLUMN, recipe, sides, stage, add_split_column
from pingloom.sources.panel import read_reports, read_unit_entries
from pingloom.sources.tables import get_table_paths


def compute_provider_totals(all_hours: DataFrame, peak_hours: DataFrame) -> DataFrame:
    """Aggregate packet counts and loss rate per provider, over all hours and over peak hours."""
    peak_counts = peak_hours.select(
        "isp", col("sent").alias("peak_sent"), col("lost").alias("peak_lost")
    )
    combined = all_hours.unionByName(
        peak_counts, allowMissingColumns=True
    ).withColumnRenamed("units", "unit_hours")
    sum_columns = ("unit_hours", "sent", "lost", "peak_sent", "peak_lost")
    totals = combined.groupBy("isp").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in sum_columns)
    )
    return totals.select(
        "isp",
        "unit_hours",
        "sent",
        "lost",
        hourly.packet_loss_rate().alias("loss_rate"),
        "peak_sent",
        "peak_lost",
        try_divide("peak_lost", "peak_sent").alias("peak_loss_rate"),
    )


@job
def run_loss_study(
    spark: SparkSession,
    reports: str,
    units: str,
    output: str,
    peak_hours: Sequence[int] = hourly.PEAK_HOURS,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Write the study's eight datasets in dependency order and return loss totals per provider.

    A dataset completed by an earlier run is reused unless the input files or parameters have changed.
    """
    lineage = recipe(
        spark, reports, units, peak_hours=peak_hours, delimiter=delimiter, header=header
    )
    run_stage = partial(stage, spark, output, lineage)

    def validate_reports() -> DataFrame:
        return add_split_column(
            with_status(read_reports(spark, reports, delimiter, header)),
            is_valid_report(),
        )

    valid_reports = sides(
        run_stage(REPORTS, validate_reports, partition_by=[SPLIT_COLUMN])
    ).accepted
    profiles = run_stage(
        PROFILES, lambda: get_latest_profiles(read_unit_entries(spark, units))
    )
    hourly_loss = run_stage(
        hourly.HOURLY_LOSS, lambda: hourly.unit_hours(valid_reports)
    )
    run_stage(hourly.LOSS_COUNTS, lambda: hourly.count_loss_levels(hourly_loss))
    profiled_hours = run_stage(
        hourly.PROFILED_LOSS, lambda: hourly.with_profiles(hourly_loss, profiles)
    )
    provider_loss = run_stage(
        hourly.PROVIDER_LOSS, lambda: hourly.aggregate_provider_hours(profiled_hours)
    )
    peak_loss = run_stage(
        hourly.PROVIDER_PEAK_LOSS,
        lambda: hourly.aggregate_provider_peak_hours(profiled_hours, peak_hours),
    )
    run_stage(NEIGHBOUR_PAIRS, lambda: pair_neighbours(profiled_hours))
    return compute_provider_totals(provider_loss, peak_loss)


@query
def loss_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return overall and peak-hour packet loss per provider."""
    reports_path, units_path = get_table_paths(data_dir, "udp_latency", "unit_info")
    return run_loss_study(
        spark, reports_path, units_path, scratch.create_scratch_dir(spark)
    )

"""Hourly packet loss per unit and derived ISP-level metrics.

Valid reports fall within a three-year period, so a unit has at most 26,304 hourly rows regardless
of its report count. This bounds the size of every per-unit window and join in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lit,
    pmod,
    try_divide,
    when,
)

from pingloom import scratch
from pingloom.functions.clock import HOUR, epoch_hour
from pingloom.functions.loss import is_failure
from pingloom.functions.numbers import whole_quotient
from pingloom.operators.joins import join_on
from pingloom.operators.ranking import top_n_per_group
from pingloom.plans.panel.loading import load_current_profiles, load_valid_reports
from pingloom.registry import query
from pingloom.sinks.datasets import write_dataset

# Evening peak hours in local time.
PEAK_HOURS = (19, 20, 21, 22)

HOURLY_LOSS = "hourly_loss"
LOSS_COUNTS = "hourly_loss_counts"
PROFILED_LOSS = "hourly_loss_with_profiles"
PROVIDER_LOSS = "isp_hourly_loss"
PROVIDER_PEAK_LOSS = "isp_peak_loss"


def packet_loss_rate() -> Column:
    """Return ``lost / sent``, or null if no packets were sent."""
    return try_divide("lost", "sent")


def is_observed() -> Column:
    """Return whether the unit sent any packets during the hour."""
    return col("sent") > 0


def is_down() -> Column:
    """Return whether an observed hour's loss rate is high enough to count as a failure."""
    return is_failure(packet_loss_rate())


def _packet_sums() -> list[Column]:
    return [F.sum("sent").alias("sent"), F.sum("lost").alias("lost")]


def _with_packet_counts(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {"sent": col("successes") + col("failures"), "lost": col("failures")}
    )


def unit_hours(valid_reports: DataFrame) -> DataFrame:
    """Aggregate report counts, packet counts and loss rate per unit and UTC hour across all test servers."""
    return (
        _with_packet_counts(valid_reports)
        .groupBy("unit_id", epoch_hour(col("dtime")).alias("hour_start"))
        .agg(count("*").alias("reports"), *_packet_sums())
        .withColumn("loss_rate", packet_loss_rate())
    )


def count_loss_levels(hourly_loss: DataFrame) -> DataFrame:
    """Count observed hours per 1% loss bucket, with the cumulative share of hours at or above each bucket."""
    histogram = (
        hourly_loss.filter(is_observed())
        .groupBy(
            whole_quotient(100 * col("lost"), col("sent"))
            .cast("int")
            .alias("loss_percent")
        )
        .agg(
            count("*").alias("unit_hours"),
            count_distinct("unit_id").alias("units"),
            *_packet_sums(),
        )
    )
    # An unpartitioned window is safe here because there are at most 101 buckets.
    cumulative_window = Window.orderBy(desc("loss_percent"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "share_at_least",
        F.sum("unit_hours").over(cumulative_window)
        / F.sum("unit_hours").over(total_window),
    )


def local_hour(hour_start: Column) -> Column:
    """Return the local hour of day (0-23) using the unit's ``utc_offset``."""
    return pmod(floor(hour_start / HOUR) + col("utc_offset"), lit(24)).cast("int")


def with_profiles(hourly_loss: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich hourly loss with each unit's ISP, technology and location, keeping units without a profile."""
    return hourly_loss.join(profiles, "unit_id", "left").select(
        *(
            "unit_id",
            "hour_start",
            "sent",
            "lost",
            "loss_rate",
            "isp",
            "technology",
            "state_code",
            "census_block",
        ),
        local_hour(col("hour_start")).alias("local_hour"),
    )


def aggregate_provider_hours(enriched_loss: DataFrame) -> DataFrame:
    """Aggregate unit counts, packet counts, loss rate and failing units per ISP and hour."""
    return enriched_loss.groupBy("isp", "hour_start").agg(
        count("*").alias("units"),
        *_packet_sums(),
        try_divide(F.sum("lost"), F.sum("sent")).alias("loss_rate"),
        count_if(is_down()).alias("failing_units"),
    )


def aggregate_provider_peak_hours(
    enriched_loss: DataFrame, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Apply :func:`aggregate_provider_hours` to each unit's local peak hours only."""
    return aggregate_provider_hours(
        enriched_loss.filter(col("local_hour").isin(list(peak_hours)))
    )


def compute_line_reliability(hourly_loss: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute availability, mean time between failures and mean downtime per ISP and technology.

    An outage is a run of consecutive down hours; an unobserved hour ends it.
    """
    down_hour = when(is_down(), col("hour_start"))
    is_ongoing = (
        lag(down_hour)
        .over(Window.partitionBy("unit_id").orderBy("hour_start"))
        .eqNullSafe(down_hour - HOUR)
    )
    unit_totals = (
        hourly_loss.filter(is_observed())
        .withColumn("opens_outage", is_down() & ~is_ongoing)
        .groupBy("unit_id")
        .agg(
            count("*").alias("observed_hours"),
            count_if(is_down()).alias("down_hours"),
            count_if("opens_outage").alias("outages"),
        )
    )
    up_hours = col("observed_hours") - col("down_hours")
    return (
        unit_totals.join(profiles, "unit_id", "left")
        .groupBy("isp", "technology")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("observed_hours", "down_hours", "outages")
            )
        )
        .withColumns(
            {
                "availability": up_hours / col("observed_hours"),
                "mtbf_hours": try_divide(up_hours, col("outages")),
                "mean_down_hours": try_divide("down_hours", "outages"),
            }
        )
    )


def find_highest_loss_units(
    valid_reports: DataFrame, profiles: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` units by loss rate for each ISP, with the ISP's overall loss rate."""
    unit_totals = (
        _with_packet_counts(valid_reports)
        .groupBy("unit_id")
        .agg(*_packet_sums())
        .filter(is_observed())
    )
    unit_loss = unit_totals.join(profiles, "unit_id", "left").select(
        "isp", "unit_id", "sent", "lost", packet_loss_rate().alias("loss_rate")
    )
    isp_loss = unit_loss.groupBy("isp").agg(
        (F.sum("lost") / F.sum("sent")).alias("isp_loss_rate")
    )
    worst_units = top_n_per_group(
        unit_loss, ["isp"], [desc("loss_rate"), asc("unit_id")], places
    )
    return join_on(worst_units, isp_loss, ["isp"], nulls_match=True).select(
        "isp", "place", "unit_id", "sent", "lost", "loss_rate", "isp_loss_rate"
    )


def compute_rolling_24h_loss(hourly_loss: DataFrame) -> DataFrame:
    """Compute rolling 24-hour packet counts, loss rate and down hours per unit, including the current hour."""
    window_24h = (
        Window.partitionBy("unit_id").orderBy("hour_start").rangeBetween(-23 * HOUR, 0)
    )
    rolling_totals = hourly_loss.withColumn("down", is_down()).withColumns(
        {
            "hours_seen": count("*").over(window_24h),
            "sent_24h": F.sum("sent").over(window_24h),
            "lost_24h": F.sum("lost").over(window_24h),
            "down_hours": count_if("down").over(window_24h),
        }
    )
    loss = try_divide("lost_24h", "sent_24h").alias("loss_24h")
    return rolling_totals.select(
        "unit_id",
        "hour_start",
        "hours_seen",
        "sent_24h",
        "lost_24h",
        loss,
        "down_hours",
    )


def load_unit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly loss per unit from ``data_dir``."""
    return unit_hours(load_valid_reports(spark, data_dir))


def load_profiled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly loss per unit from ``data_dir``, enriched with unit profiles."""
    return with_profiles(
        load_unit_hours(spark, data_dir), load_current_profiles(spark, data_dir)
    )


@query
def unit_hourly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packets sent, packets lost and loss rate per unit and hour."""
    return write_dataset(
        load_unit_hours(spark, data_dir), scratch.create_scratch_dir(spark), HOURLY_LOSS
    )


@query
def hourly_loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unit-hours per loss bucket, with the cumulative share at or above each bucket."""
    return write_dataset(
        count_loss_levels(load_unit_hours(spark, data_dir)),
        scratch.create_scratch_dir(spark),
        LOSS_COUNTS,
    )


@query
def hourly_loss_with_unit_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's hourly loss with its ISP, technology and location."""
    return write_dataset(
        load_profiled_hours(spark, data_dir),
        scratch.create_scratch_dir(spark),
        PROFILED_LOSS,
    )


@query
def isp_hourly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ISP's hourly loss and number of failing units."""
    return write_dataset(
        aggregate_provider_hours(load_profiled_hours(spark, data_dir)),
        scratch.create_scratch_dir(spark),
        PROVIDER_LOSS,
    )


@query
def isp_peak_loss(
    spark: SparkSession, data_dir: str, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Compute each ISP's hourly loss during its units' local evening peak."""
    peak_loss = aggregate_provider_peak_hours(
        load_profiled_hours(spark, data_dir), peak_hours
    )
    return write_dataset(
        peak_loss, scratch.create_scratch_dir(spark), PROVIDER_PEAK_LOSS
    )


@query
def isp_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line availability, mean time between failures and mean downtime per ISP and technology."""
    return compute_line_reliability(
        load_unit_hours(spark, data_dir), load_current_profiles(spark, data_dir)
    )


@query
def worst_units_per_isp(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the units with the highest packet loss for each ISP."""
    return find_highest_loss_units(
        load_valid_reports(spark, data_dir),
        load_current_profiles(spark, data_dir),
        places,
    )


@query
def rolling_unit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's loss and down hours over the trailing 24 hours."""
    return compute_rolling_24h_loss(load_unit_hours(spark, data_dir))

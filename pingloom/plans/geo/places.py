"""Failure, loss and latency metrics by location, geolocating probe public IPs with the latest database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    try_divide,
    when,
)

from pingloom import scratch
from pingloom.functions.loss import is_failed_ping, is_valid_ping, loss_rate
from pingloom.functions.numbers import great_circle_km
from pingloom.functions.results import PING, is_type, is_valid_rtt
from pingloom.operators.joins import lookup
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.archive import read_archive
from pingloom.sources.locations import (
    build_ipv4_index,
    get_latest_database,
    geolocate,
    read_ranges,
)
from pingloom.sources.tables import load

# Minimum distance range (max - min) required to fit a regression line.
MIN_SPREAD_KM = 1.0

_LOCATION_COLUMNS = ("country_code", "region_name", "city")


def count_failures_by_country(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count results, probes, valid pings and failed pings per country; unknown locations share one row."""
    source_counts = results.groupBy("origin", "prb_id").agg(
        count("*").alias("results"),
        count_if(is_valid_ping()).alias("judged"),
        count_if(is_failed_ping()).alias("failures"),
    )
    return (
        geolocate(
            source_counts,
            build_ipv4_index(get_latest_database(ranges), "country_code"),
            "origin",
            "prb_id",
        )
        .groupBy(col("country_code").alias("cc"))
        .agg(
            F.sum("results").alias("results"),
            count_distinct("prb_id").alias("probes"),
            F.sum("judged").alias("judged"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("failure_rate", try_divide("failures", "judged"))
    )


def rollup_loss_by_location(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Roll up packet loss for valid pings at the city, region, country and world levels."""
    source_counts = (
        results.filter(is_valid_ping())
        .groupBy("origin", "prb_id")
        .agg(
            count("*").alias("pings"),
            count_if(is_failed_ping()).alias("failures"),
            F.sum("sent").alias("sent"),
            F.sum("rcvd").alias("rcvd"),
        )
    )
    level = lit(["city", "region", "country", "world"])[bit_count(grouping_id())]
    return (
        geolocate(
            source_counts,
            build_ipv4_index(get_latest_database(ranges), *_LOCATION_COLUMNS),
            "origin",
            "prb_id",
        )
        .rollup(*_LOCATION_COLUMNS)
        .agg(
            level.alias("place_level"),
            F.sum("pings").alias("pings"),
            F.sum("failures").alias("failures"),
            count_distinct("prb_id").alias("probes"),
            loss_rate(F.sum("sent"), F.sum("rcvd")).alias("loss_rate"),
        )
        .select(
            "place_level",
            *_LOCATION_COLUMNS,
            "pings",
            "failures",
            "probes",
            "loss_rate"
        )
    )


def fit_delay_to_distance(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fit a least-squares regression of minimum ping RTT on distance for each source country."""
    paths = (
        results.filter(is_type(PING) & is_valid_rtt(col("rtt_min")))
        .groupBy("origin", "dst_addr")
        .agg(count("*").alias("pings"), F.sum("rtt_min").alias("rtt_sum"))
    )
    index = build_ipv4_index(
        get_latest_database(ranges), "country_code", "latitude", "longitude"
    )
    dst_renames = {"latitude": "far_latitude", "longitude": "far_longitude"}
    dst_index = index.drop("country_code").withColumnsRenamed(dst_renames)
    coordinate_cols = [*dst_renames, *dst_renames.values()]
    points = scratch.materialize(
        geolocate(
            geolocate(scratch.materialize(paths), index, "origin", "dst_addr"),
            dst_index,
            "dst_addr",
            "origin",
        )
        .dropna(subset=coordinate_cols)
        .select(
            "country_code",
            "pings",
            "rtt_sum",
            great_circle_km(*map(col, coordinate_cols)).alias("km"),
        )
    )
    # Centre distances on the country mean to avoid catastrophic cancellation in the sums of squares.
    pings, km = col("pings"), col("km")
    means = points.groupBy("country_code").agg(
        (F.sum(pings * km) / F.sum(pings)).alias("mean_km")
    )
    with_means = lookup(
        points,
        scratch.materialize(means),
        ["country_code"],
        "km",
        "inner",
        nulls_match=True,
    )
    delta_km = km - col("mean_km")
    mean_rtt = F.sum("rtt_sum") / F.sum(pings)
    slope = when(
        F.max(km) - F.min(km) >= MIN_SPREAD_KM,
        F.sum(delta_km * col("rtt_sum")) / F.sum(pings * delta_km * delta_km),
    )
    return with_means.groupBy("country_code").agg(
        F.sum(pings).alias("points"),
        mean_rtt.alias("mean_rtt"),
        (mean_rtt - slope * F.max("mean_km")).alias("base_ms"),
        slope.alias("ms_per_km"),
    )


@job
def run_failures_by_country(
    spark: SparkSession, results: str, ranges: str, output: str
) -> DataFrame:
    """Write ``failures_by_country`` from result files or an archive, using the latest geo database in ``ranges``."""
    results_df = read_archive(
        spark, results, "origin", "prb_id", "msm_type", "sent", "rcvd"
    )
    database = get_latest_database(read_ranges(spark, ranges), required=True)
    return write_dataset(
        count_failures_by_country(results_df, database), output, "failures_by_country"
    )


@query
def failures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived results and ping failures per country."""
    return count_failures_by_country(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "geo_ranges")
    )


@query
def loss_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping loss at the world, country, region and city levels in one drill-down table."""
    return rollup_loss_by_location(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "geo_ranges")
    )


@query
def rtt_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base latency and latency per kilometre for each source country."""
    return fit_delay_to_distance(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "geo_ranges")
    )

"""Detect outages and correlate failed pings with other paths, traceroutes and DNS lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, lit, when

from pingloom import scratch
from pingloom.functions.clock import HOUR, floor_to
from pingloom.functions.loss import is_failed_ping, is_valid_ping
from pingloom.functions.results import (
    DNS,
    SERIES_KEY,
    SERIES_POINT_KEY,
    TRACEROUTE,
    all_not_null,
    is_type,
    is_unanswered_lookup,
    last_element,
    present,
)
from pingloom.operators.joins import lookup
from pingloom.operators.ranking import keep_max_by
from pingloom.operators.series import (
    chunk_by_day,
    join_nearest_event,
    runs,
    sum_events_within_radius,
)
from pingloom.registry import query
from pingloom.sources.tables import load

LOOKUP_RADIUS_S = 300


def find_outages(results: DataFrame) -> DataFrame:
    """Find each run of consecutive failed pings in a series. A successful ping ends a run; a data gap does not."""
    valid_pings = results.filter(is_valid_ping() & all_not_null(*SERIES_POINT_KEY))
    flagged_pings = valid_pings.withColumns(
        {"failed": is_failed_ping(), "packets_lost": col("sent") - col("rcvd")}
    )
    deduplicated = keep_max_by(
        flagged_pings, SERIES_POINT_KEY, "result_id", ["failed", "packets_lost"]
    )
    outages = runs(
        chunk_by_day(deduplicated, "ts"),
        SERIES_KEY,
        ["ts"],
        "failed",
        sums=["packets_lost"],
    ).filter("failed")
    return outages.select(
        *SERIES_KEY,
        col("first_time").alias("start_ts"),
        col("last_time").alias("last_failed_ts"),
        col("next_time").alias("recovered_ts"),
        (col("next_time") - col("first_time")).alias("duration_s"),
        col("length").alias("failed_pings"),
        "packets_lost",
    )


def attribute_path_failures(results: DataFrame) -> DataFrame:
    """Identify the ``suspect`` endpoint for each probe, destination and hour where at least half the pings failed.

    An endpoint is suspect if at least half of its other paths were also failing in that hour.
    """
    paths = scratch.materialize(
        results.filter(is_valid_ping() & all_not_null("prb_id", "dst_addr", "ts"))
        .groupBy("prb_id", "dst_addr", floor_to(col("ts"), HOUR).alias("hour_start"))
        .agg((2 * count_if(is_failed_ping()) >= count("*")).alias("bad"))
    )

    def count_other_paths(endpoint_col: str, suffix: str) -> DataFrame:
        counts = paths.groupBy(endpoint_col, "hour_start").agg(
            (count("*") - 1).alias(f"other_{suffix}"),
            (count_if("bad") - 1).alias(f"bad_{suffix}"),
        )
        return counts.filter(col(f"bad_{suffix}") >= 0)

    def meets_failure_threshold(suffix: str) -> Column:
        return col(f"other_{suffix}").between(1, 2 * col(f"bad_{suffix}"))

    failing_paths = paths.filter("bad").drop("bad")
    failing_paths = lookup(
        failing_paths,
        count_other_paths("prb_id", "destinations"),
        ["prb_id", "hour_start"],
        spread_by="dst_addr",
    )
    failing_paths = lookup(
        failing_paths,
        count_other_paths("dst_addr", "probes"),
        ["dst_addr", "hour_start"],
        spread_by="prb_id",
    )
    is_probe_suspect = meets_failure_threshold("destinations")
    is_dst_suspect = meets_failure_threshold("probes")
    suspect = (
        when(is_probe_suspect & is_dst_suspect, "both")
        .when(is_probe_suspect, "probe")
        .when(is_dst_suspect, "destination")
    )
    return failing_paths.withColumn("suspect", suspect.otherwise("neither"))


def match_traceroutes(results: DataFrame) -> DataFrame:
    """Find each failed ping's nearest-in-time traceroute for the same probe and destination, and its last responder."""
    join_keys = ["prb_id", "dst_addr"]
    failed_pings = results.filter(is_failed_ping()).select(
        "result_id", *join_keys, "ts"
    )
    responding_hops = F.filter(
        "hops", lambda hop: array_max(hop["replies"]["addr"]).isNotNull()
    )
    traceroutes = (
        results.filter(is_type(TRACEROUTE))
        .withColumn("furthest", last_element(responding_hops))
        .select(
            *join_keys,
            "ts",
            col("result_id").alias("trace_id"),
            last_element(present(col("furthest.replies.addr"))).alias("last_responder"),
            col("furthest.hop").alias("last_hop"),
        )
    )
    offset = (col("nearest.ts") - col("ts")).alias("offset_s")
    matched = join_nearest_event(failed_pings, traceroutes, join_keys, "ts")
    return matched.select(
        "result_id",
        "nearest.trace_id",
        offset,
        "nearest.last_responder",
        "nearest.last_hop",
    )


def count_nearby_lookups(
    results: DataFrame, radius_s: int = LOOKUP_RADIUS_S
) -> DataFrame:
    """Count the same probe's total and unanswered DNS lookups within ``radius_s`` seconds of each failed ping."""
    valid_results = results.filter(all_not_null("prb_id", "ts"))
    failed_pings = valid_results.filter(is_failed_ping()).select(
        "result_id", "prb_id", "ts"
    )
    metrics = {"lookups": lit(1), "unanswered": is_unanswered_lookup()}
    counts = sum_events_within_radius(
        failed_pings,
        valid_results.filter(is_type(DNS)),
        ["prb_id"],
        "ts",
        radius_s,
        metrics,
    )
    return counts.select(*failed_pings.columns, *metrics)


@query
def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed pings into outages with a start time, recovery time and duration."""
    return find_outages(load(spark, data_dir, "probe_results"))


@query
def failure_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each failing path to the probe's connection, the destination, both or neither."""
    return attribute_path_failures(load(spark, data_dir, "probe_results"))


@query
def failed_ping_nearest_traceroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-in-time traceroute on each failed ping's path and its last responding router."""
    return match_traceroutes(load(spark, data_dir, "probe_results"))


@query
def dns_around_ping_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and unanswered DNS lookups within five minutes of each failed ping."""
    return count_nearby_lookups(load(spark, data_dir, "probe_results"))

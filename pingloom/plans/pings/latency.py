"""Ping round-trip time (RTT) statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    percentile_approx,
    try_divide,
    when,
)

from pingloom import scratch
from pingloom.functions.addresses import is_dotted_quad, prefix16
from pingloom.functions.clock import utc_day
from pingloom.functions.loss import is_valid_ping, loss_rate
from pingloom.functions.results import (
    PING,
    SERIES_KEY,
    SERIES_POINT_KEY,
    all_not_null,
    is_duplicate,
    is_type,
    is_valid_rtt,
)
from pingloom.operators.joins import lookup
from pingloom.operators.quantiles import compute_exact_quantiles
from pingloom.operators.ranking import keep_max_by
from pingloom.registry import query
from pingloom.sources.catalog import enrich_with_catalog
from pingloom.sources.tables import load

# Minimum pings per series to establish a baseline, and the anomaly threshold in MADs above the median.
MIN_SERIES_LENGTH = 10
ANOMALY_THRESHOLD = 10

_SKETCH_ACCURACY = 1_000


def extract_rtt_samples(pings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the keys and ``rtt`` of each packet, excluding invalid RTTs and duplicate replies."""
    packet_arrays = pings.select(*keys, "packets.rtt", "packets.dup")
    packets = packet_arrays.select(
        *packet_arrays.columns[: len(keys)], inline(arrays_zip("rtt", "dup"))
    )
    return packets.filter(is_valid_rtt(col("rtt")) & ~is_duplicate(col("dup"))).drop(
        "dup"
    )


def compute_daily_rtt(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count, mean and exact percentiles of packet RTTs per target, address family and day."""
    pings = enrich_with_catalog(
        results.filter(is_type(PING) & col("ts").isNotNull()), catalog
    )
    samples = extract_rtt_samples(
        pings, "target", "af", utc_day(col("ts")).alias("utc_day")
    )
    aggregates = [count("*").alias("samples"), avg("rtt").alias("mean_rtt")]
    return compute_exact_quantiles(
        samples,
        ["target", "af", "utc_day"],
        "rtt",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        aggregates,
    )


def sketch_prefix_rtt(results: DataFrame) -> DataFrame:
    """Estimate median and tail packet RTTs per /16 network, with a rank error of at most 0.1%."""
    pings = results.filter(is_type(PING) & is_dotted_quad(col("origin")))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    prefix_stats = (
        extract_rtt_samples(pings, prefix16(col("origin")).alias("prefix"))
        .groupBy("prefix")
        .agg(
            count("*").alias("samples"),
            percentile_approx("rtt", list(quantiles.values()), _SKETCH_ACCURACY).alias(
                "found"
            ),
        )
    )
    return prefix_stats.select(
        "prefix",
        "samples",
        *(col("found")[index].alias(name) for index, name in enumerate(quantiles)),
    )


def compare_address_families(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare IPv4 and IPv6 ping count, loss rate and median RTT for probe-target pairs that used both."""
    valid_pings = results.filter(is_valid_ping() & col("af").isin(4, 6))
    pings = enrich_with_catalog(valid_pings, catalog).filter(
        all_not_null("prb_id", "target")
    )
    family_stats = compute_exact_quantiles(
        pings.withColumn(
            "valid_rtt", when(is_valid_rtt(col("rtt_avg")), col("rtt_avg"))
        ),
        ["prb_id", "target", "af"],
        "valid_rtt",
        {"rtt": 0.5},
        [
            count("*").alias("pings"),
            loss_rate(F.sum("sent"), F.sum("rcvd")).alias("loss"),
        ],
    )

    def pivot_metric(metric: str, family: int) -> Column:
        return F.max(when(col("af") == family, col(metric))).alias(
            f"{metric}_v{family}"
        )

    return (
        family_stats.groupBy("prb_id", "target")
        .agg(
            *(
                pivot_metric(metric, family)
                for metric in ("pings", "loss", "rtt")
                for family in (4, 6)
            )
        )
        .filter(all_not_null("pings_v4", "pings_v6"))
        .withColumn("rtt_ratio", try_divide("rtt_v6", "rtt_v4"))
    )


def find_slow_pings(
    results: DataFrame,
    min_series_length: int = MIN_SERIES_LENGTH,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return pings with an RTT over ``threshold`` median absolute deviations (``mad``) above their series median."""
    valid_pings = results.filter(
        is_type(PING) & is_valid_rtt(col("rtt_avg")) & all_not_null(*SERIES_POINT_KEY)
    )
    pings = scratch.materialize(
        keep_max_by(
            valid_pings, SERIES_POINT_KEY, "result_id", ["result_id", "rtt_avg"]
        )
    )

    def join_to_pings(series_stats: DataFrame) -> DataFrame:
        return lookup(
            pings,
            scratch.materialize(series_stats),
            SERIES_KEY,
            spread_by="result_id",
            how="inner",
        )

    residual = col("rtt_avg") - col("median_rtt")
    medians = compute_exact_quantiles(
        pings, SERIES_KEY, "rtt_avg", {"median_rtt": 0.5}, [count("*").alias("length")]
    )
    deviations = join_to_pings(
        medians.filter(col("length") >= min_series_length)
    ).withColumn("deviation", F.abs(residual))
    baselines = compute_exact_quantiles(
        deviations,
        SERIES_KEY,
        "deviation",
        {"mad": 0.5},
        [F.max("median_rtt").alias("median_rtt")],
    )
    scored = join_to_pings(baselines).withColumn(
        "score", try_divide(residual, col("mad"))
    )
    return scored.filter(col("score") > threshold).select(
        "result_id", *SERIES_POINT_KEY, "rtt_avg", "median_rtt", "mad", "score"
    )


@query
def target_daily_rtt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of packet RTTs per target and address family."""
    return compute_daily_rtt(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "msm_catalog")
    )


@query
def approx_rtt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail RTTs per IPv4 /16 network."""
    return sketch_prefix_rtt(load(spark, data_dir, "probe_results"))


@query
def dual_stack_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IPv4 and IPv6 packet loss and RTT from the same probe to the same target."""
    return compare_address_families(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "msm_catalog")
    )


@query
def rtt_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pings with an abnormally high RTT for their probe and measurement."""
    return find_slow_pings(load(spark, data_dir, "probe_results"))

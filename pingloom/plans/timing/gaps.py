"""Gaps (inter-arrival times) between consecutive measurements.

All statistics use pre-aggregated counts: results per second, then gaps per duration. Individual gaps
are never stored, so a burst of simultaneous results takes only one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.functions.results import MAIN_TYPES, all_not_null
from pingloom.operators.quantiles import interpolate_quantile
from pingloom.operators.series import with_previous_row, with_running_total
from pingloom.plans.summaries.by_key import run_compound_summary
from pingloom.plans.summaries.saved import SUMMARY_JSON, read_summary
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.archive import read_archive
from pingloom.sources.tables import load, require_one_source, get_table_paths

PERCENTILES = (10, 20, 25, 50, 75, 90)
RANKED_GAP_S = 30
PER_PROBE = ("prb_id",)

_SKETCH_ACCURACY = 10_000
_SKETCH_STEPS = 2_000


def count_measurements_per_second(
    results: DataFrame, series: Sequence[str] = PER_PROBE
) -> DataFrame:
    """Count pings, DNS lookups and traceroutes per series and second."""
    valid_results = results.filter(
        col("msm_type").isin(*MAIN_TYPES) & all_not_null(*series, "ts")
    )
    return valid_results.groupBy(*series, "ts").agg(count("*").alias("measurements"))


def count_per_second_from_summaries(summaries: DataFrame) -> DataFrame:
    """Count measurements per probe and second from saved probe-timestamp summaries."""
    return (
        summaries.filter(all_not_null("probe_id", "timestamp"))
        .groupBy(col("probe_id").alias("prb_id"), col("timestamp").alias("ts"))
        .agg(F.sum(sum(col(msm_type) for msm_type in MAIN_TYPES)).alias("measurements"))
        .filter(col("measurements") > 0)
    )


def count_gaps(
    counts_per_second: DataFrame, series: Sequence[str] = PER_PROBE
) -> DataFrame:
    """Count occurrences of each ``gap_s`` across all series, with its earliest start time as ``first_start``."""

    def build_gap_struct(
        duration: Column, occurrences: Column, start: Column
    ) -> Column:
        return struct(
            duration.alias("gap_s"), occurrences.alias("gaps"), start.alias("start")
        )

    current_ts = col("ts")
    previous_ts = col("previous.ts")
    since_previous = build_gap_struct(
        current_ts - previous_ts, previous_ts.isNotNull().cast("bigint"), previous_ts
    )
    within_second = build_gap_struct(
        lit(0).cast("bigint"), col("measurements") - 1, current_ts
    )
    return (
        with_previous_row(counts_per_second, series, "ts")
        .select(inline(array(since_previous, within_second)))
        .filter(col("gaps") > 0)
        .groupBy("gap_s")
        .agg(F.sum("gaps").alias("gaps"), F.min("start").alias("first_start"))
    )


def with_cdf(gap_counts: DataFrame) -> DataFrame:
    """Add the count (``cumulative``) and fraction (``cdf``) of gaps less than or equal to each ``gap_s``."""
    running_totals = with_running_total(gap_counts, "gap_s", "gaps")
    return running_totals.withColumn("cdf", col("cumulative") / col("total")).drop(
        "total"
    )


def build_one_second_histogram(gap_counts: DataFrame) -> DataFrame:
    """Bucket gaps into one-second bins, omitting empty bins. The last bin includes its upper bound."""
    last_bin_start = gap_counts.agg(
        greatest(F.max("gap_s") - 1, F.min("gap_s"))
    ).scalar()
    binned = gap_counts.withColumn("bin_start", least("gap_s", last_bin_start)).groupBy(
        "bin_start"
    )
    return binned.agg(
        (col("bin_start") + 1).alias("bin_end"), F.sum("gaps").alias("gaps")
    )


def describe_gaps(
    gap_counts: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    score: int = RANKED_GAP_S,
) -> DataFrame:
    """Return one row with the gap count, exact percentiles, mode, and percentile rank of ``score``."""
    gap, frequency = col("gap_s"), col("gaps")
    quantile_args = (gap, gap, frequency, col("cumulative"), col("total"))
    # Twice the mean rank of the gaps equal to the score, or twice the count below it if none match.
    doubled_rank = F.sum(
        when(gap < score, 2 * frequency).when(gap == score, frequency + 1).otherwise(0)
    )
    return with_running_total(gap_counts, "gap_s", "gaps").agg(
        zeroifnull(F.sum(frequency)).alias("gaps"),
        *(
            interpolate_quantile(percentile / 100, *quantile_args).alias(
                f"p{percentile}"
            )
            for percentile in percentiles
        ),
        min_by(gap, struct(-frequency, gap)).alias("mode_gap"),
        F.max(frequency).alias("mode_count"),
        (doubled_rank * 50.0 / F.sum(frequency)).alias(f"rank_of_{score}"),
    )


def sketch_gaps(
    counts_per_second: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate percentiles of the pooled per-probe gaps with a mergeable sketch (rank error at most 0.001).

    The sketch does not support weights, so zero-length gaps are counted separately and offset the requested ranks.
    """
    gap = col("ts") - col("previous.ts")
    fractions_sql = ", ".join(
        f"{step / _SKETCH_STEPS}D" for step in range(_SKETCH_STEPS + 1)
    )
    sketch = with_previous_row(counts_per_second, PER_PROBE, "ts").agg(
        F.sum(col("measurements") - 1).alias("zeros"),
        count(gap).alias("others"),
        percentile_approx(gap, expr(f"array({fractions_sql})"), _SKETCH_ACCURACY).alias(
            "steps"
        ),
    )
    total_gaps = col("zeros") + col("others")
    nonzero_rank = total_gaps * col("pct") / 100 - col("zeros")
    step_index = F.round(try_divide(nonzero_rank, col("others")) * _SKETCH_STEPS).cast(
        "int"
    )
    return (
        sketch.filter(total_gaps > 0)
        .withColumn("pct", explode(lit(list(percentiles))))
        .select(
            "pct",
            total_gaps.alias("gaps"),
            when(nonzero_rank > 0, get("steps", step_index))
            .otherwise(0)
            .alias("gap_s"),
        )
    )


@job
def run_gap_analysis(
    spark: SparkSession,
    output: str,
    archive: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Write ``gap_cdf``, ``gap_histogram`` and ``gap_statistics`` for the gaps between a probe's measurements.

    The input is either an archive or a saved probe-timestamp summary, whose path may be a glob.
    """
    require_one_source(archive=archive, summary=summary)
    if summary is not None:
        counts_per_second = count_per_second_from_summaries(
            read_summary(spark, summary, "probe_id", "timestamp")
        )
    else:
        counts_per_second = count_measurements_per_second(
            read_archive(spark, archive, "prb_id", "ts", "msm_type")
        )
    gap_counts = scratch.materialize(count_gaps(counts_per_second).drop("first_start"))
    write_dataset(with_cdf(gap_counts), output, "gap_cdf")
    write_dataset(build_one_second_histogram(gap_counts), output, "gap_histogram")
    return write_dataset(describe_gaps(gap_counts), output, "gap_statistics")


def _materialize_gap_counts(
    spark: SparkSession, data_dir: str, series: Sequence[str] = PER_PROBE
) -> DataFrame:
    counts_per_second = count_measurements_per_second(
        load(spark, data_dir, "probe_results"), series
    )
    return scratch.materialize(count_gaps(counts_per_second, series))


@query
def gap_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of the gaps between a probe's consecutive measurements."""
    return with_cdf(_materialize_gap_counts(spark, data_dir)).drop("first_start")


@query
def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gaps between a probe's consecutive measurements in one-second bins."""
    return build_one_second_histogram(_materialize_gap_counts(spark, data_dir))


@query
def gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the mode of per-probe gaps, and the percentile rank of a 30 s gap."""
    return describe_gaps(_materialize_gap_counts(spark, data_dir))


@query
def gap_statistics_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap statistics for newly downloaded results via their saved probe-timestamp summary."""
    downloads_path, catalog_path = get_table_paths(
        data_dir, "result_lines", "msm_catalog"
    )
    output = scratch.create_scratch_dir(spark)
    run_compound_summary(
        spark, downloads_path, catalog_path, output, "probe_id", "timestamp"
    )
    return run_gap_analysis(spark, output, summary=files.join(output, SUMMARY_JSON))


@query
def all_probe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap CDF with all probes as one series. Long gaps indicate platform-wide inactivity."""
    return with_cdf(_materialize_gap_counts(spark, data_dir, series=())).drop(
        "cumulative"
    )


@query
def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the gaps between a probe's measurements."""
    return sketch_gaps(
        count_measurements_per_second(load(spark, data_dir, "probe_results"))
    )

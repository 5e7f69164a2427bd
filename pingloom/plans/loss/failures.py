"""Flag and count failed measurement results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide, when

from pingloom import scratch
from pingloom.functions.loss import is_failure, is_valid_ping, loss_rate
from pingloom.functions.results import (
    DNS,
    MAIN_TYPES,
    PING,
    TRACEROUTE,
    is_type,
    is_unanswered_lookup,
    probe_key,
    reached_destination,
    time_key,
)
from pingloom.registry import job, query
from pingloom.sinks.datasets import recipe, stage, write_dataset
from pingloom.sources.records import read_records
from pingloom.sources.tables import load, get_table_path

FLAGGED_RECORDS = "flagged_records"
FAILURE_COUNTS = "failure_counts"


def with_failure_flags(results: DataFrame) -> DataFrame:
    """Add probe and time keys to every result, plus packet loss and a failure flag for pings."""
    return results.select(
        "*",
        probe_key(),
        time_key(),
        when(is_type(PING), col("sent") - col("rcvd")).alias("packets_lost"),
        when(is_type(PING), loss_rate()).alias("loss_rate"),
    ).withColumn("is_failure", is_failure(col("loss_rate")))


def count_failures(flagged: DataFrame) -> DataFrame:
    """Count measurements and failures per probe and second."""
    return flagged.groupBy("probe_key", "time_key").agg(
        count("*").alias("measurements"), count_if("is_failure").alias("failures")
    )


def compute_failure_rates(results: DataFrame) -> DataFrame:
    """Compute the failure rate per probe and measurement type, over results with a known outcome.

    A ping fails based on its loss rate, a DNS lookup when no resolver responds, and a traceroute
    when the destination does not respond at the final hop.
    """
    failed = (
        when(is_valid_ping(), is_failure(loss_rate()))
        .when(is_type(DNS), is_unanswered_lookup())
        .when(is_type(TRACEROUTE) & col("dst_addr").isNotNull(), ~reached_destination())
    )
    return (
        results.filter(col("msm_type").isin(*MAIN_TYPES))
        .withColumn("failed", failed)
        .groupBy("prb_id", "msm_type")
        .agg(
            count("*").alias("results"),
            count("failed").alias("judged"),
            count_if("failed").alias("failures"),
        )
        .withColumn("failure_rate", try_divide("failures", "judged"))
    )


def _read_flagged_records(spark: SparkSession, downloads: str) -> DataFrame:
    records = read_records(
        spark, downloads, "prb_id", "ts", "msm_type", "sent", "rcvd", "record_text"
    )
    return with_failure_flags(records).select(
        "line_id",
        "probe_key",
        "time_key",
        "msm_type",
        "packets_lost",
        "loss_rate",
        "is_failure",
        "record_text",
    )


@job
def run_failure_flags(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write ``flagged_records``: every complete record with its keys and failure flag."""
    return write_dataset(
        _read_flagged_records(spark, downloads), output, FLAGGED_RECORDS
    )


@job
def run_failure_analysis(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write ``flagged_records``, then ``failure_counts``; a rerun on the same input reuses completed stages."""
    fingerprint = recipe(spark, downloads)
    flagged = stage(
        spark,
        output,
        fingerprint,
        FLAGGED_RECORDS,
        lambda: _read_flagged_records(spark, downloads),
    )
    return stage(
        spark, output, fingerprint, FAILURE_COUNTS, lambda: count_failures(flagged)
    )


@query
def flag_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded record's probe and time keys, plus packet loss and a failure flag for pings."""
    return run_failure_flags(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    ).drop("record_text")


@query
def failure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements and failed pings per probe and second in the raw downloads."""
    return run_failure_analysis(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )


@query
def failure_rates_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe's failure rate for pings, DNS lookups and traceroutes."""
    return compute_failure_rates(load(spark, data_dir, "probe_results"))

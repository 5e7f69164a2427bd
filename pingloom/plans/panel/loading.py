"""Validate panel reports and deduplicate yearly profiles to the latest one per unit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    struct,
    trim,
    when,
)

from pingloom import scratch
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset, write_with_quarantine
from pingloom.sources.panel import read_reports, read_unit_entries
from pingloom.sources.tables import load, get_table_path

FIRST_YEAR, LAST_YEAR = 2011, 2013
REPORTS, PROFILES = "reports", "unit_profiles"

_PROFILE_COLUMNS = (
    "entry_id",
    "info_year",
    "isp",
    "technology",
    "state_code",
    "census_block",
    "utc_offset",
    "down_mbps",
)


def _has_unit() -> Column:
    return col("unit_id").isNotNull()


def _is_in_study_period() -> Column:
    start, end = (
        lit(f"{year}-01-01").cast("timestamp_ntz")
        for year in (FIRST_YEAR, LAST_YEAR + 1)
    )
    return (col("dtime") >= start) & (col("dtime") < end)


def _has_valid_counts() -> Column:
    return (col("successes") >= 0) & (col("failures") >= 0)


def is_valid_report() -> Column:
    """Return whether a report has a unit ID, a timestamp in the study period and non-negative packet counts."""
    return _has_unit() & _is_in_study_period() & _has_valid_counts()


def with_status(reports: DataFrame) -> DataFrame:
    """Add ``status``: ``loaded`` if valid, else the first failed check (``no_unit``, ``bad_time``, ``bad_counts``)."""
    status = (
        when(is_valid_report(), "loaded")
        .when(_has_unit() & _is_in_study_period(), "bad_counts")
        .when(_has_unit(), "bad_time")
        .otherwise("no_unit")
    )
    return reports.withColumn("status", status)


def get_latest_profiles(entries: DataFrame) -> DataFrame:
    """Return each unit's latest entry in full, with a normalised ISP name and counts of entries and distinct ISPs."""
    cleaned = entries.filter(_has_unit()).withColumns(
        {
            "isp": nullif(lower(trim("isp")), lit("")),
            "info_year": regexp_extract(
                "info_file", r"\Aunits\.([0-9]{4})\.json\z", 1
            ).try_cast("int"),
        }
    )
    units = cleaned.groupBy("unit_id").agg(
        max_by(struct(*_PROFILE_COLUMNS), "entry_id").alias("latest"),
        count("*").alias("entries"),
        count_distinct("isp").alias("providers"),
    )
    return units.select("unit_id", "latest.*", "entries", "providers")


def load_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid reports from ``data_dir``."""
    return load(spark, data_dir, "udp_latency").filter(is_valid_report())


def load_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest profile for each unit from ``data_dir``."""
    return get_latest_profiles(load(spark, data_dir, "unit_info"))


@job
def run_report_load(
    spark: SparkSession,
    reports: str,
    output: str,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """Write ``reports``, quarantine invalid rows with their status, and return counts by status and day."""
    write_result = write_with_quarantine(
        with_status(read_reports(spark, reports, delimiter, header)),
        is_valid_report(),
        output,
        REPORTS,
    )
    return (
        write_result.accepted.unionByName(
            write_result.quarantine.drop("successes", "failures"),
            allowMissingColumns=True,
        )
        .groupBy("status", col("dtime").cast("date").alias("report_day"))
        .agg(
            count("*").alias("reports"),
            count_distinct("unit_id").alias("units"),
            F.sum("successes").alias("successes"),
            F.sum("failures").alias("failures"),
        )
    )


@job
def run_profile_load(spark: SparkSession, units: str, output: str) -> DataFrame:
    """Write ``unit_profiles``, one per unit, and ``entries_without_unit``."""
    entries = read_unit_entries(spark, units)
    write_dataset(entries.filter(~_has_unit()), output, "entries_without_unit")
    return write_dataset(get_latest_profiles(entries), output, PROFILES)


@query
def load_udp_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and quarantined panel reports by status and day."""
    return run_report_load(
        spark,
        get_table_path(data_dir, "udp_latency"),
        scratch.create_scratch_dir(spark),
    )


@query
def load_unit_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each unit."""
    return run_profile_load(
        spark, get_table_path(data_dir, "unit_info"), scratch.create_scratch_dir(spark)
    )

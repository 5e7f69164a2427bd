"""Profile and audit the downloads and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    size,
    substring_index,
    when,
)

from pingloom import files
from pingloom.functions.clock import utc_day
from pingloom.functions.loss import has_packet_counts
from pingloom.functions.results import (
    PING,
    SERIES_POINT_KEY,
    all_not_null,
    first_reply_rtts,
    is_type,
    present,
)
from pingloom.operators.joins import lookup
from pingloom.operators.ranking import top_n_per_group
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.archive import SLICE_KEY, get_slice_files
from pingloom.sources.catalog import read_catalog
from pingloom.sources.listing import list_files
from pingloom.sources.records import IS_RECORD, parse_lines, read_lines
from pingloom.sources.tables import is_table, load, get_table_path

# Placeholder shown in previews for a result without a type.
TYPE_NOT_SPECIFIED = "not_specified"


def describe_files(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each file's line and record counts and the measurement of its first record.

    ``foreign_records`` counts the file's records that belong to other measurements.
    """
    is_record = col("status") == IS_RECORD
    measurement_stats = (
        parse_lines(lines, "msm_id")
        .groupBy("file_name", "msm_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_record).alias("records"),
            F.min(when(is_record, col("line_id"))).alias("first_record"),
        )
    )
    file_stats = measurement_stats.groupBy("file_name").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("records").alias("records"),
        min_by("msm_id", "first_record").alias("msm_id"),
        min_by("records", "first_record").alias("own_records"),
        F.sum(when(col("msm_id").isNotNull(), col("records"))).alias(
            "identified_records"
        ),
    )
    foreign_count = when(col("msm_id").isNull(), 0).otherwise(
        col("identified_records") - col("own_records")
    )
    return lookup(
        file_stats, catalog, ["msm_id"], spread_by="file_name", compute_once=True
    ).select(
        "file_name",
        "line_count",
        "records",
        "msm_id",
        col("msm_kind.name").alias("type_name"),
        col("dst_name").alias("target"),
        foreign_count.alias("foreign_records"),
    )


def get_earliest_results(results: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` results per measurement, with all columns and their rank in ``place``."""
    sort_order = [asc_nulls_last(column) for column in ("ts", "prb_id", "result_id")]
    return top_n_per_group(
        results.filter(col("msm_id").isNotNull()), ["msm_id"], sort_order, limit
    )


def select_common_headers(results: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the fields common to all result types."""
    return results.select(
        *leading_columns,
        "result_id",
        "ts",
        col("prb_id").alias("probe_id"),
        col("fw").alias("firmware"),
        "origin",
        coalesce("msm_type", lit(TYPE_NOT_SPECIFIED)).alias("msm_type"),
    )


def audit_by_firmware(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total results and violations of each data quality check per firmware version."""
    reply_count = size(present(first_reply_rtts()))
    violations = {
        "missing_keys": ~all_not_null(*SERIES_POINT_KEY),
        "no_origin": col("origin").isNull() | (col("origin") == ""),
        # Counts every row with a complete key; first occurrences are subtracted below, leaving the duplicates.
        "surplus_copies": all_not_null(*SERIES_POINT_KEY),
        "type_mismatch": col("msm_type") != col("msm_kind.name"),
        "outside_lifetime": (col("ts") < col("start_time"))
        | (col("ts") > col("stop_time")),
        "missing_counts": is_type(PING) & ~has_packet_counts(),
        "count_mismatch": is_type(PING)
        & col("packets").isNotNull()
        & (col("rcvd") != reply_count),
    }
    enriched = lookup(
        results,
        catalog.select("msm_id", "msm_kind", "start_time", "stop_time"),
        ["msm_id"],
        "result_id",
    )
    counts = enriched.groupBy("fw").agg(
        count("*").alias("results"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    first_occurrences = (
        results.filter(all_not_null(*SERIES_POINT_KEY))
        .groupBy(*SERIES_POINT_KEY)
        .agg(min_by("fw", "result_id").alias("fw"))
        .select("fw", lit(-1).alias("surplus_copies"))
    )
    combined = counts.unionByName(first_occurrences, allowMissingColumns=True)
    return combined.groupBy("fw").agg(
        *(F.sum(name).alias(name) for name in ("results", *violations))
    )


def reconcile_listing(results: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile results against the file listing, returning a ``finding`` for each measurement and day in either.

    Backfill planning treats a day as landed if it has any file. ``empty_file`` and ``no_results``
    flag gaps that this hides, and ``no_file`` flags days that would be downloaded again.
    """
    result_counts = results.groupBy(
        "msm_id", utc_day(col("ts")).alias("slice_day")
    ).agg(count("*").alias("results"))
    file_stats = (
        get_slice_files(listing)
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
    finding = (
        when(col("files") == 0, "no_file")
        .when(col("size_bytes") == 0, "empty_file")
        .when(col("results") == 0, "no_results")
        .when(col("files") > 1, "several_files")
        .otherwise("consistent")
    )
    return (
        result_counts.dropna()
        .join(file_stats, list(SLICE_KEY), "full")
        .fillna(0)
        .withColumn("finding", finding)
    )


@job
def run_file_inventory(
    spark: SparkSession, downloads: str, catalog: str, output: str
) -> DataFrame:
    """Write statistics for every downloaded file, including zero-byte files, to ``file_inventory``."""
    inventory = describe_files(
        read_lines(spark, downloads), read_catalog(spark, catalog)
    )
    if not is_table(downloads):
        # Spark's readers skip empty files, so add them from the file listing.
        empty_files = list_files(spark, files.glob(spark, downloads)).filter(
            col("size_bytes") == 0
        )
        zero_counts = (
            col("size_bytes").alias(name)
            for name in ("line_count", "records", "foreign_records")
        )
        empty_file_stats = empty_files.select(
            substring_index("file_path", "/", -1).alias("file_name"), *zero_counts
        )
        inventory = inventory.unionByName(empty_file_stats, allowMissingColumns=True)
    return write_dataset(inventory, output, "file_inventory")


@query
def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded file's measurement, record count and number of records from other measurements."""
    return describe_files(
        read_lines(spark, get_table_path(data_dir, "result_lines")),
        load(spark, data_dir, "msm_catalog"),
    )


@query
def first_results_per_measurement(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Preview the archive by returning the common fields of each measurement's earliest results."""
    return select_common_headers(
        get_earliest_results(load(spark, data_dir, "probe_results"), limit),
        "msm_id",
        "place",
    )


@query
def result_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, duplicates, catalog mismatches and invalid packet counts per firmware version."""
    return audit_by_firmware(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "msm_catalog")
    )


@query
def archive_listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's results against its file listing, per measurement and day."""
    return reconcile_listing(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "landed_files")
    )

"""Land downloads as slices: one JSON Lines file per measurement and UTC day, partitioned by year and month."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    month,
    regexp_replace,
    when,
    year,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.functions.clock import beyond_calendar, utc_day
from pingloom.functions.results import all_not_null
from pingloom.operators.joins import lookup
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.named_files import write_files
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.sources.archive import (
    SLICE_KEY,
    ArchiveTree,
    get_landed_slices,
    read_listing,
    build_relative_slice_path,
)
from pingloom.sources.catalog import file_name_msm_type, read_catalog
from pingloom.sources.records import parse_lines, read_lines
from pingloom.sources.tables import get_table_paths

# Quarantine status for records with a timestamp outside the years 1 to 9999.
OUT_OF_RANGE_DATES = "beyond_calendar"


def read_unlanded_lines(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the quarantine table of lines that are not records or lack a measurement ID or valid timestamp."""
    schema = "file_name string, status string, line_text string"
    return SnapshotTable(
        spark, files.join(output, "quarantine", "lines"), schema, "status"
    )


def plan_slices(
    records: DataFrame, catalog: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return one row per slice in ``records``, with its measurement type and whether to land or skip it."""
    return (
        records.groupBy(*SLICE_KEY)
        .agg(count("*").alias("records"))
        .join(catalog, "msm_id", "left")
        .join(
            get_landed_slices(listing).withColumn("listed", lit(True)),
            list(SLICE_KEY),
            "left",
        )
        .select(
            *SLICE_KEY,
            year("slice_day").alias("slice_year"),
            month("slice_day").alias("slice_month"),
            file_name_msm_type().alias("msm_type"),
            when(col("listed"), "skipped").otherwise("landed").alias("action"),
            "records",
        )
    )


def land_slices(records: DataFrame, slices: DataFrame, root: str) -> DataFrame:
    """Write the planned slices missing from ``root`` and report each planned slice's line count as ``stored``.

    Slice files are written atomically, so a rerun after an interruption writes only those still missing.
    """
    is_planned = col("action") == "landed"
    tree = ArchiveTree(root, slices.filter(is_planned))
    missing_slices = slices.filter(is_planned).join(
        get_landed_slices(tree.listing()), list(SLICE_KEY), "left_anti"
    )
    paths = scratch.materialize(
        missing_slices.select(
            *SLICE_KEY, build_relative_slice_path(col("msm_type")).alias("file_path")
        )
    )
    slice_counts = slices.withColumnRenamed("records", "count")
    new_records = lookup(
        records,
        paths,
        SLICE_KEY,
        spread_by="line_id",
        how="inner",
        key_counts=slice_counts,
    )
    # A string-encoded record may contain line breaks between its JSON fields.
    line = concat(regexp_replace("record_text", r"[\r\n]", " "), lit("\n"))
    write_files(
        new_records.select("file_path", "line_id", line.alias("text")),
        root,
        order=["line_id"],
    )
    line_counts = tree.lines().groupBy(*SLICE_KEY).agg(count("*").alias("stored"))
    stored_count = zeroifnull(when(is_planned, col("stored")))
    return slices.join(line_counts, list(SLICE_KEY), "left").withColumn(
        "stored", stored_count
    )


@job
def run_landing(
    spark: SparkSession, downloads: str, catalog: str, listing: str, output: str
) -> DataFrame:
    """Write slices to ``results/YYYY/MM`` unless they already exist in the archive listing or the output.

    Lines without a slice key go to ``quarantine/lines``. Out-of-range timestamps also log a warning.
    """
    parsed = parse_lines(
        read_lines(spark, downloads), "msm_id", "ts", "record_text"
    ).select(
        "line_id",
        "file_name",
        when(beyond_calendar(col("ts")), OUT_OF_RANGE_DATES)
        .otherwise(col("status"))
        .alias("status"),
        "msm_id",
        utc_day(col("ts")).alias("slice_day"),
        coalesce("record_text", "line_text").alias("line_text"),
    )
    with scratch.working_folder(spark) as working_dir:
        lines = write_dataset(parsed, working_dir, "lines")
        if out_of_range_count := lines.filter(
            col("status") == OUT_OF_RANGE_DATES
        ).count():
            logging.getLogger(__name__).warning(
                "%d records lie beyond the calendar and are quarantined",
                out_of_range_count,
            )
        read_unlanded_lines(spark, output).append_missing(
            lines.filter(~all_not_null(*SLICE_KEY))
        )
        records = lines.filter(all_not_null(*SLICE_KEY)).withColumnRenamed(
            "line_text", "record_text"
        )
        slices = scratch.materialize(
            plan_slices(
                records, read_catalog(spark, catalog), read_listing(spark, listing)
            )
        )
        return land_slices(records, slices, files.join(output, "results"))


@query
def land_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing action and stored record count for each measurement and day in the new downloads."""
    downloads, catalog, listing = get_table_paths(
        data_dir, "result_lines", "msm_catalog", "landed_files"
    )
    return run_landing(
        spark, downloads, catalog, listing, scratch.create_scratch_dir(spark)
    )

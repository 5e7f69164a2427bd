"""Keep the measurement catalog complete and up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, year

from pingloom import scratch
from pingloom.functions.clock import partition_day
from pingloom.functions.strict_json import parse_object_entries
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.exports import export_text
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import (
    get_latest_summaries,
    read_catalog,
    read_summary_files,
)
from pingloom.sources.records import read_records
from pingloom.sources.schemas import MEASUREMENT_SUMMARY
from pingloom.sources.tables import get_snapshot_table, get_table_path, get_table_paths


def upsert_summaries(catalog: DataFrame, summary_files: DataFrame) -> DataFrame:
    """Upsert each measurement's latest saved summary into the catalog, replacing any existing entry in full."""
    summary = struct(*MEASUREMENT_SUMMARY)
    old, new = col("old"), col("new")
    joined = catalog.select("msm_id", summary.alias("old")).join(
        get_latest_summaries(summary_files).select(
            "msm_id", summary.alias("new"), "file_id"
        ),
        "msm_id",
        "full",
    )
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    return joined.withColumn("winner", coalesce(new, old)).select(
        "msm_id", "winner.*", action.alias("action"), "file_id"
    )


def find_uncatalogued_measurements(
    archived: DataFrame, downloaded: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return measurements that have results but no catalog entry, with their result counts and time range."""
    all_results = archived.select(
        "msm_id", "ts", lit(True).alias("in_archive")
    ).unionByName(downloaded.select("msm_id", "ts", lit(False).alias("in_archive")))
    return (
        all_results.filter(col("msm_id").isNotNull())
        .groupBy("msm_id")
        .agg(
            count_if("in_archive").alias("archived"),
            count_if(~col("in_archive")).alias("downloaded"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(catalog, "msm_id", "left_anti")
    )


@job
def run_catalog_upsert(
    spark: SparkSession, summaries: str, output: str, seed_catalog: str | None = None
) -> DataFrame:
    """Merge saved summaries into ``msm_catalog.parquet``, which starts out as ``seed_catalog`` or empty.

    Files whose body is not one JSON object are listed in ``unreadable_summaries``.
    """
    table = get_snapshot_table(
        spark, get_table_path(output, "msm_catalog"), "msm_catalog"
    )
    table.resume()
    current_catalog = (
        table.read()
        if seed_catalog is None or table.partitions()
        else read_catalog(spark, seed_catalog)
    )
    summary_files = read_summary_files(spark, summaries)
    write_dataset(
        summary_files.filter(parse_object_entries("body").isNull()),
        output,
        "unreadable_summaries",
    )
    updated_catalog = scratch.materialize(
        upsert_summaries(current_catalog, summary_files)
    )
    table.replace(
        updated_catalog.withColumn("start_year", year(partition_day(col("start_time"))))
    )
    return updated_catalog


@job
def run_catalog_misses(
    spark: SparkSession, archive: str, downloads: str, catalog: str, output: str
) -> DataFrame:
    """Write the IDs of measurements with results but no summary to ``summaries_to_fetch``, one per line."""
    archived = read_archive(spark, archive, "msm_id", "ts")
    downloaded = read_records(spark, downloads, "msm_id", "ts")
    uncatalogued = scratch.materialize(
        find_uncatalogued_measurements(
            archived, downloaded, read_catalog(spark, catalog)
        )
    )
    export_text(
        uncatalogued.select(col("msm_id").cast("string")), output, "summaries_to_fetch"
    )
    return uncatalogued


@query
def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after upserting the saved summary files, with the provenance of each entry."""
    summaries, catalog = get_table_paths(data_dir, "summary_files", "msm_catalog")
    return run_catalog_upsert(
        spark, summaries, scratch.create_scratch_dir(spark), seed_catalog=catalog
    ).select(
        "msm_id",
        col("msm_kind.name").alias("type_name"),
        "dst_name",
        "start_time",
        "stop_time",
        col("msm_status.name").alias("status_name"),
        "action",
        "file_id",
    )


@query
def catalog_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements in the archive or new downloads whose summary has yet to be fetched."""
    archive, downloads, catalog = get_table_paths(
        data_dir, "probe_results", "result_lines", "msm_catalog"
    )
    return run_catalog_misses(
        spark, archive, downloads, catalog, scratch.create_scratch_dir(spark)
    )

"""Export the typed archive back to raw JSON Lines files for tools that do not support Spark or Parquet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    inline,
    json_array_length,
    lit,
    when,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.functions.clock import utc_day
from pingloom.functions.json_text import to_json_object
from pingloom.functions.results import all_not_null
from pingloom.operators.joins import lookup
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_and_count, write_dataset
from pingloom.sinks.named_files import write_files
from pingloom.sources.archive import (
    SLICE_KEY,
    ArchiveTree,
    read_archive,
    get_slice_files,
    build_relative_slice_path,
)
from pingloom.sources.catalog import file_name_msm_type, read_catalog
from pingloom.sources.schemas import RECORD
from pingloom.sources.tables import get_table_paths


def result_lines(results: DataFrame, slices: DataFrame) -> DataFrame:
    """Serialize each result as a JSON line in ``text`` and add the ``file_path`` of its slice."""
    lines = results.select(
        *SLICE_KEY,
        "ts",
        "result_id",
        concat(to_json_object(RECORD), lit("\n")).alias("text"),
    )
    return lookup(
        lines,
        slices.select(*SLICE_KEY, "file_path"),
        SLICE_KEY,
        "result_id",
        "inner",
        key_counts=slices,
    )


def describe_slice_files(lines: DataFrame) -> DataFrame:
    """Return the record count, probe count, time range and number of result ``entries`` for each archive file."""
    json_schema = (
        "prb_id bigint, timestamp bigint, result string, resultset array<string>"
    )
    result_entry_count = when(col("result").startswith("{"), 1).otherwise(
        json_array_length("result")
    )
    return (
        lines.select(
            "file_path", *SLICE_KEY, inline(array(from_json("line_text", json_schema)))
        )
        .groupBy("file_path", *SLICE_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct("prb_id").alias("probes"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.sum(
                zeroifnull(result_entry_count) + zeroifnull(array_size("resultset"))
            ).alias("entries"),
        )
    )


@job
def run_archive_publish(
    spark: SparkSession, archive: str, catalog: str, root: str, output: str
) -> DataFrame:
    """Write each measurement day to ``root/YYYY/MM/YYYY-MM-DD_TYPE.ID`` and file statistics to ``published_files``.

    Lines are sorted by ascending timestamp. A rerun overwrites each file in full. Results without a measurement ID or
    valid timestamp go to ``quarantine/unpublished``. Files that cover a published day under another name (e.g. after
    a type change) are not deleted: they are listed in ``superseded_files`` and a warning is logged.
    """
    results = read_archive(spark, archive).withColumn("slice_day", utc_day(col("ts")))
    write_dataset(
        results.filter(~all_not_null(*SLICE_KEY)).drop("slice_day"),
        output,
        "quarantine/unpublished",
    )
    valid_results = results.filter(all_not_null(*SLICE_KEY))
    slice_counts = (
        valid_results.groupBy(*SLICE_KEY)
        .count()
        .join(read_catalog(spark, catalog), "msm_id", "left")
    )
    slices = scratch.materialize(
        slice_counts.select(
            *SLICE_KEY,
            "count",
            build_relative_slice_path(file_name_msm_type()).alias("file_path"),
        )
    )
    write_files(result_lines(valid_results, slices), root, order=["ts", "result_id"])

    tree = ArchiveTree(root, slices)
    superseded_files = (
        get_slice_files(tree.listing())
        .join(slices, list(SLICE_KEY), "left_semi")
        .join(slices, "file_path", "left_anti")
    )
    if superseded_count := write_and_count(
        superseded_files, output, "superseded_files"
    ):
        logging.getLogger(__name__).warning(
            "%d other files hold a published day; see superseded_files",
            superseded_count,
        )
    published_files = describe_slice_files(tree.lines()).join(
        slices, "file_path", "left_semi"
    )
    return write_dataset(published_files, output, "published_files")


@query
def publish_archive_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as one JSON Lines file per measurement and day, and return per-file statistics."""
    output = scratch.create_scratch_dir(spark)
    archive, catalog = get_table_paths(data_dir, "probe_results", "msm_catalog")
    return run_archive_publish(
        spark, archive, catalog, files.join(output, "results"), output
    )

"""Incrementally update a per-probe summary from downloads without rescanning the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    lit,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.operators.joins import lookup
from pingloom.plans.summaries.facets import ORIGIN, TARGET, count_facets
from pingloom.registry import job, query
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog, count_with_catalog
from pingloom.sources.records import parse_records, read_lines
from pingloom.sources.tables import get_table_paths

# Rows with this facet track the files already ingested into the summary, by content fingerprint and path.
ADDED_FILE = "added_file"

_KEY_COLUMNS = ("prb_id", "facet", "facet_value")
_REQUIRED_COLUMNS = ("msm_id", "prb_id", "msm_type", "origin")


def read_saved_summary(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the long-format summary table; ``added`` is the latest merge's contribution to each ``total``."""
    schema = (
        "prb_id bigint, facet string, facet_value string, added bigint, total bigint"
    )
    return SnapshotTable(spark, files.join(output, "probe_summary"), schema, "facet")


def merge_counts(saved_summary: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add the long-format counts of new results to a saved summary."""
    combined = saved_summary.select(*_KEY_COLUMNS, "total").unionByName(
        new_counts.select(
            *_KEY_COLUMNS, col("results").alias("added"), col("results").alias("total")
        ),
        allowMissingColumns=True,
    )
    return combined.groupBy(*_KEY_COLUMNS).agg(
        zeroifnull(F.sum("added")).alias("added"), F.sum("total").alias("total")
    )


def find_new_files(lines: DataFrame, saved_summary: DataFrame) -> DataFrame:
    """Return each ``source`` file not yet in the saved summary, with its tracking ``entry`` and line ``count``."""
    fingerprint = F.sum(xxhash64("line_text").cast("decimal(20,0)")).cast("string")
    incoming_files = lines.groupBy("source").agg(
        concat_ws(" ", fingerprint, "source").alias("entry"), count("*").alias("count")
    )
    ingested_files = saved_summary.filter(col("facet") == ADDED_FILE).select(
        get(split("facet_value", " ", 2), 1).alias("source"),
        col("facet_value").alias("known_as"),
    )
    changed_path = F.min(when(col("known_as") != col("entry"), col("source")))
    joined, metrics = scratch.materialize_with_metrics(
        incoming_files.join(ingested_files, "source", "left"), changed=changed_path
    )
    if metrics["changed"]:
        raise ValueError(
            f"{metrics['changed']} has changed since it was added; deliver new results under a new path"
        )
    return joined.filter(col("known_as").isNull())


@job
def run_summary_merge(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    seed_archive: str | None = None,
) -> DataFrame:
    """Merge downloads into the saved ``probe_summary``, which starts empty or is seeded from ``seed_archive``.

    The paths and fingerprints of ingested files are saved together with their counts. Already ingested
    files are skipped, so a retry never double-counts a download. An ingested path whose content has changed
    is rejected, because its earlier counts cannot be rolled back.
    """
    table = read_saved_summary(spark, output)
    catalog_df = read_catalog(spark, catalog)

    def count_by_probe(results: DataFrame) -> DataFrame:
        return count_facets(
            count_with_catalog(results, catalog_df, *_REQUIRED_COLUMNS),
            ["prb_id"],
            [ORIGIN, TARGET],
        )

    table.resume()
    if seed_archive is not None and not table.partitions():
        table.replace(
            merge_counts(
                table.read(),
                count_by_probe(read_archive(spark, seed_archive, *_REQUIRED_COLUMNS)),
            )
        )

    saved_summary = table.read()
    incoming_lines = read_lines(spark, downloads, with_source=True)
    new_files = find_new_files(incoming_lines, saved_summary)
    new_lines = lookup(
        incoming_lines,
        new_files.select("source"),
        ["source"],
        "line_id",
        "left_semi",
        key_counts=new_files,
    )
    file_entries = new_files.select(lit(ADDED_FILE), "entry", "count").toDF(
        "facet", "facet_value", "results"
    )
    new_counts = count_by_probe(
        parse_records(new_lines, *_REQUIRED_COLUMNS)
    ).unionByName(file_entries, allowMissingColumns=True)
    table.replace(merge_counts(saved_summary, new_counts))
    return table.read()


@query
def merge_saved_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each probe's results per origin and target, merging the saved archive summary with new downloads."""
    downloads, catalog, archive = get_table_paths(
        data_dir, "result_lines", "msm_catalog", "probe_results"
    )
    merged = run_summary_merge(
        spark,
        downloads,
        catalog,
        scratch.create_scratch_dir(spark),
        seed_archive=archive,
    )
    saved_count = (col("total") - col("added")).alias("saved")
    return merged.filter(col("facet").isin(ORIGIN, TARGET)).select(
        *_KEY_COLUMNS, saved_count, "added", "total"
    )

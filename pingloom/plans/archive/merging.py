"""Upsert downloads into a deduplicated archive of results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from pingloom import files, scratch
from pingloom.functions.clock import partition_day
from pingloom.functions.results import RESULT_KEY, SERIES_POINT_KEY, all_not_null
from pingloom.operators.joins import join_on
from pingloom.operators.sizing import compute_task_count
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.sources.records import parse_records, read_lines
from pingloom.sources.schemas import RECORD, TABLE_SCHEMAS
from pingloom.sources.tables import (
    get_snapshot_table,
    read_table,
    get_table_path,
    get_table_paths,
)

_CONTENT_COLUMNS = (
    "file_name",
    "fetched_at",
    *(column for column in RECORD if column not in RESULT_KEY),
)
# Each merge saves the maximum result ID as a high-water mark, so the next merge avoids a full archive scan.
_MAX_ID_NAME = "HIGHEST_ID"
# Target number of rows sorted per task, regardless of archive size.
COPIES_PER_TASK = 250_000
# Expected occurrences in the hot-key sample of a key with enough rows to fill a task.
_SAMPLES_PER_TASK = 100
_SORT_COLUMNS = ("day", *RESULT_KEY)


def merge_results(
    existing: DataFrame, incoming: DataFrame, id_offset: int
) -> DataFrame:
    """Return one row per result key: the latest incoming record or, if there is none, the latest existing row.

    ``winner_id`` is the selected row's line ID or result ID. Existing results keep their
    ``result_id``; new results get their line ID plus ``id_offset``.

    The output is ordered by ``day`` and result key, so a single shuffle both co-locates duplicates and determines the
    archive's file layout. Both inputs are read more than once, so they should be materialized tables.
    """
    copies = existing.select(*RESULT_KEY, *_CONTENT_COLUMNS, "result_id").unionByName(
        incoming.select(*RESULT_KEY, *_CONTENT_COLUMNS, "download_order", "line_id"),
        allowMissingColumns=True,
    )
    copies = copies.withColumns({"day": partition_day(col("ts")), "copies": lit(1)})
    if (row_count := copies.count()) > COPIES_PER_TASK:
        copies = _preaggregate_hot_keys(copies)
    merged = _deduplicate(
        copies.repartitionByRange(
            compute_task_count(copies.sparkSession, row_count, COPIES_PER_TASK),
            *_SORT_COLUMNS,
        )
    )
    line_id = col("line_id")
    result_id = col("result_id")
    return merged.select(
        coalesce(result_id, line_id + id_offset).alias("result_id"),
        *RESULT_KEY,
        *_CONTENT_COLUMNS,
        when(line_id.isNull(), "kept")
        .when(result_id.isNull(), "inserted")
        .otherwise("replaced")
        .alias("action"),
        coalesce(line_id, result_id).alias("winner_id"),
        "copies",
        "day",
    )


def _deduplicate(copies: DataFrame) -> DataFrame:
    """Deduplicate by result key, keeping the latest content and download, maximum result ID and total copy count."""
    deduplicated = copies.groupBy(*_SORT_COLUMNS).agg(
        max_by(
            struct(*_CONTENT_COLUMNS), struct("download_order", "line_id", "result_id")
        ).alias("winner"),
        F.max(struct("download_order", "line_id")).alias("download"),
        F.max("result_id").alias("result_id"),
        F.sum("copies").alias("copies"),
    )
    return deduplicated.select(
        *_SORT_COLUMNS, "winner.*", "download.*", "result_id", "copies"
    )


def _preaggregate_hot_keys(copies: DataFrame) -> DataFrame:
    """Deduplicate hot keys that could fill a task using map-side aggregation. Other rows pass through unchanged."""
    sample = copies.select(*RESULT_KEY).sample(
        min(1.0, _SAMPLES_PER_TASK / COPIES_PER_TASK), seed=0
    )
    hot_key_counts = (
        sample.groupBy(*RESULT_KEY).count().filter(col("count") > _SAMPLES_PER_TASK / 2)
    )
    hot_keys, metrics = scratch.materialize_with_metrics(
        hot_key_counts.drop("count"), identities=count("*")
    )
    if not metrics["identities"]:
        return copies
    hot_rows, other_rows = (
        join_on(copies, broadcast(hot_keys), RESULT_KEY, how, nulls_match=True)
        for how in ("semi", "anti")
    )
    return other_rows.unionByName(_deduplicate(hot_rows))


def read_unidentified_results(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table of rows quarantined by a merge for lacking a measurement ID, probe ID or timestamp."""
    schema = f"{TABLE_SCHEMAS['probe_results']}, fetched_on date"
    return SnapshotTable(
        spark, files.join(output, "quarantine", "results"), schema, "fetched_on"
    )


@job
def run_archive_merge(
    spark: SparkSession, downloads: str, output: str, seed_archive: str | None = None
) -> DataFrame:
    """Merge downloads into ``probe_results.parquet``; the first merge also takes in ``seed_archive``.

    Of several downloaded copies, that of the file written last wins. Later merges read and rewrite only
    the days that the downloads touch. They are staged first, so a stopped merge leaves the archive
    readable and the next one completes it. Rows without an identity go to ``quarantine/results``.
    """
    table = get_snapshot_table(
        spark, get_table_path(output, "probe_results"), "probe_results"
    )
    table.resume()
    day = partition_day(col("ts"))
    has_key = all_not_null(*SERIES_POINT_KEY)
    with scratch.working_folder(spark) as working_dir:
        parsed = parse_records(
            read_lines(spark, downloads, with_source=True), *RECORD
        ).drop("source")
        incoming = write_dataset(parsed.withColumn("day", day), working_dir, "records")
        if seed_archive is not None and not table.partitions():
            affected_days, existing = None, read_table(
                spark, seed_archive, "probe_results"
            )
            max_result_id = _get_max_result_id(existing)
        else:
            affected_days = table.partitions_of(incoming)
            existing = table.read(affected_days)
            max_result_id = int(
                files.read_text_file(spark, table.note(_MAX_ID_NAME))
                or _get_max_result_id(table.read())
            )
        id_offset = max_result_id + 1 - (incoming.agg(F.min("line_id")).first()[0] or 0)

        combined = existing.unionByName(
            incoming.withColumnRenamed("line_id", "result_id"), allowMissingColumns=True
        )
        invalid_rows = combined.filter(~has_key).withColumn(
            "fetched_on", col("fetched_at").cast("date")
        )
        read_unidentified_results(spark, output).append_missing(invalid_rows)
        merged = merge_results(
            existing.filter(has_key), incoming.filter(has_key), id_offset
        )
        table.replace(merged, affected_days, in_order=True)
    files.write_text_file(
        spark,
        table.note(_MAX_ID_NAME),
        str(max(max_result_id, _get_max_result_id(table.read(affected_days)))),
    )
    return table.read()


def _get_max_result_id(results: DataFrame) -> int:
    return results.agg(F.max("result_id")).first()[0] or 0


@query
def merge_downloads_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive and new downloads, with each result's source row and merge action."""
    downloads, archive = get_table_paths(data_dir, "result_lines", "probe_results")
    merged = run_archive_merge(
        spark, downloads, scratch.create_scratch_dir(spark), seed_archive=archive
    )
    return merged.select(
        *RESULT_KEY, "action", "winner_id", "copies", "msm_type", "lts", "sent", "rcvd"
    )

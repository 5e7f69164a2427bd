"""Download the files in a work list in parallel on the executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    substr,
    when,
)

from pingloom import files
from pingloom.registry import job
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.id_lists import read_requests, explode_requested_ids
from pingloom.sources.service import Downloader, DownloadResult
from pingloom.sources.tables import source_modified_at, source_name

DOWNLOAD_LOG = "download_log"

# Measurement service endpoints, prefixed with its base URL. Open-ended time ranges omit the stop parameter.
_RESULTS_URL_TEMPLATE = "%s/measurement/%d/result/?start=%d%s&format=txt"
_STOP_PARAM = "&stop="
_SUMMARY_URL_TEMPLATE = "%s/measurement/%d"

_OUTCOME_SCHEMA = "status string, attempts int, size_bytes bigint, error string"


def download_files(
    download_requests: DataFrame, downloader: Downloader, connections: int
) -> DataFrame:
    """Download each row's ``url`` to its ``file_path`` using ``connections`` tasks, and append the result columns.

    A download that exhausts its retries is reported as failed and does not abort the others.
    """
    result_types = (pa.string(), pa.int32(), pa.int64(), pa.string())

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(
                    downloader.download,
                    batch["url"].to_pylist(),
                    batch["destination"].to_pylist(),
                )
            )
            for name, dtype in zip(DownloadResult._fields, result_types):
                batch = batch.append_column(
                    name, pa.array([getattr(result, name) for result in results], dtype)
                )
            yield batch

    resolved_requests = download_requests.withColumn(
        "destination", _qualify_path(download_requests.sparkSession, col("file_path"))
    )
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in resolved_requests.dtypes),
            _OUTCOME_SCHEMA,
        ]
    )
    return resolved_requests.repartition(connections, "destination").mapInArrow(
        download_batches, schema
    )


def _qualify_path(spark: SparkSession, path: Column) -> Column:
    """Resolve a path without a scheme against Spark's default file system, so executors do not treat it as local.

    File names include a type supplied by the service, so paths with a non-leading ``..`` segment become null to
    prevent path traversal.
    """
    root_dir, current_dir = (
        files.join(files.qualify_path(spark, directory), "") for directory in ("/", ".")
    )
    return (
        when(regexp_replace(path, r"\A(\.\./)+", "").contains("/../"), None)
        .when(path.rlike(r"\A[A-Za-z][\w+.-]*:/"), path)
        .when(path.startswith("/"), concat(lit(root_dir), substr(path, lit(2))))
        .otherwise(concat(lit(current_dir), path))
    )


def build_results_url(service: str) -> Column:
    """Build the results URL for a work list row's measurement and time range."""
    stop_param = coalesce(
        concat(lit(_STOP_PARAM), col("last_second").cast("string")), lit("")
    )
    return format_string(
        _RESULTS_URL_TEMPLATE,
        lit(service.rstrip("/")),
        "msm_id",
        "first_second",
        stop_param,
    )


def download_slices(
    work_list: DataFrame,
    service: str,
    output: str,
    connections: int = 16,
    downloader: Downloader = Downloader(),
) -> DataFrame:
    """Download every slice in a work list and write ``download_log``; a rerun fetches only missing files."""
    download_requests = work_list.select(
        "msm_id",
        "first_second",
        "last_second",
        "file_path",
        build_results_url(service).alias("url"),
    )
    return write_dataset(
        download_files(download_requests, downloader, connections), output, DOWNLOAD_LOG
    )


@job
def run_download(
    spark: SparkSession,
    work_list: str,
    service: str,
    output: str,
    connections: int = 16,
) -> DataFrame:
    """Download the slices in a planning job's ``work_list`` from the base URL ``service``."""
    return download_slices(
        spark.read.parquet(str(work_list)), service, output, connections
    )


@job
def run_summary_download(
    spark: SparkSession, ids: str, service: str, output: str, connections: int = 16
) -> DataFrame:
    """Download the summary of each measurement in the ID lists and combine them into ``summaries.parquet``.

    The table can be used directly as input to the catalog upsert.
    """
    summaries_dir = files.join(output, "summaries")
    download_requests = explode_requested_ids(read_requests(spark, ids)).select(
        "msm_id",
        format_string("%s/%d", lit(summaries_dir), "msm_id").alias("file_path"),
        format_string(_SUMMARY_URL_TEMPLATE, lit(service.rstrip("/")), "msm_id").alias(
            "url"
        ),
    )
    download_log = write_dataset(
        download_files(
            download_requests.distinct(), Downloader(one_document=True), connections
        ),
        output,
        DOWNLOAD_LOG,
    )
    if files.exists(spark, summaries_dir):
        summary_files = spark.read.text(summaries_dir, wholetext=True).select(
            source_name().cast("bigint").alias("file_id"),
            source_modified_at().alias("saved_at"),
            format_string('{"%s": %s}', source_name(), "value").alias("body"),
        )
        write_dataset(summary_files, output, "summaries.parquet")
    return download_log

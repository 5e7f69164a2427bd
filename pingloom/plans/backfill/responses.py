"""Process a work list using responses recorded elsewhere, e.g. by a gateway with network access."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.functions.clock import utc_day
from pingloom.operators.ranking import top_n_per_group
from pingloom.plans.backfill.downloading import DOWNLOAD_LOG
from pingloom.plans.backfill.planning import run_window_plan
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_and_count, write_dataset
from pingloom.sinks.named_files import write_files
from pingloom.sources.archive import SLICE_KEY, ArchiveTree, build_relative_slice_path
from pingloom.sources.catalog import file_name_msm_type, read_catalog
from pingloom.sources.service import FAILED, Downloader
from pingloom.sources.tables import load, read_table, get_table_paths

FETCHED = "fetched"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
INCOMPLETE = "incomplete"

_REQUEST_KEY = ["msm_id", "first_second"]


def response_error() -> Column:
    """Return a response's error type, or null for a 2xx of the declared length. A null body counts as empty."""
    status = col("http_status")
    return (
        when(status.isNull(), NO_RESPONSE)
        .when(~status.between(200, 299), HTTP_ERROR)
        .when(zeroifnull(octet_length("body")) != col("content_length"), INCOMPLETE)
    )


def evaluate_attempts(
    slices: DataFrame, responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Add each slice's ``attempts`` count and either its first successful ``response_id`` or its last ``error``.

    An unrecorded attempt counts as no response. Response bodies are not shuffled.
    """
    classified = responses.select(
        "msm_id",
        col("slice_start").alias("first_second"),
        "response_id",
        response_error().alias("fault"),
    )
    outcomes = (
        top_n_per_group(classified, _REQUEST_KEY, [asc("response_id")], max_attempts)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.min(when(col("fault").isNull(), struct("place", "response_id"))).alias(
                "success"
            ),
            F.max(when(col("place") == max_attempts, col("fault"))).alias("last_fault"),
        )
    )
    return slices.join(outcomes, _REQUEST_KEY, "left").select(
        *slices.columns,
        "success.response_id",
        coalesce("success.place", lit(max_attempts)).alias("attempts"),
        when(col("success").isNull(), coalesce("last_fault", lit(NO_RESPONSE))).alias(
            "error"
        ),
    )


def finalize_downloads(
    work_list: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    root: str,
    output: str,
    max_attempts: int = Downloader.attempts,
) -> DataFrame:
    """Save each slice's first successful response under ``root``, and write ``download_log`` and ``failed_slices``.

    Existing files are skipped, so a rerun resumes the previous run. Logged sizes are read back from the files.
    """
    dated_slices = work_list.select(
        *_REQUEST_KEY, utc_day(col("first_second")).alias("slice_day")
    )
    slices = dated_slices.join(catalog, "msm_id", "left").select(
        *dated_slices.columns,
        build_relative_slice_path(file_name_msm_type()).alias("file_path"),
    )
    has_succeeded = col("error").isNull()
    outcomes = scratch.materialize(
        evaluate_attempts(slices, responses, max_attempts).withColumn(
            "file_path", when(has_succeeded, col("file_path"))
        )
    )

    tree = ArchiveTree(root, outcomes)
    missing_files = outcomes.filter(has_succeeded).join(
        tree.listing(), "file_path", "left_anti"
    )
    files_to_write = scratch.materialize(
        missing_files.select("response_id", "file_path")
    )
    write_files(
        responses.join(files_to_write, "response_id").withColumn(
            "text", coalesce("body", lit(""))
        ),
        root,
    )

    fetched = outcomes.filter(has_succeeded).withColumn("status", lit(FETCHED))
    failed = outcomes.filter(~has_succeeded).withColumn("status", lit(FAILED))
    if failure_count := write_and_count(
        failed.select(*SLICE_KEY, "error"), output, "failed_slices"
    ):
        logging.getLogger(__name__).warning(
            "%d slices failed %d times; see failed_slices", failure_count, max_attempts
        )
    download_log = fetched.join(tree.listing(), "file_path", "left").unionByName(
        failed, allowMissingColumns=True
    )
    return write_dataset(
        download_log.select(
            *SLICE_KEY, "status", "attempts", "size_bytes", "error", "file_path"
        ),
        output,
        DOWNLOAD_LOG,
    )


@job
def run_recorded_download(
    spark: SparkSession,
    work_list: str,
    catalog: str,
    responses: str,
    root: str,
    output: str,
) -> DataFrame:
    """Backfill the days in ``work_list`` into the archive at ``root`` from a table of recorded service responses."""
    responses_df = read_table(spark, responses, "service_responses")
    return finalize_downloads(
        spark.read.parquet(str(work_list)),
        read_catalog(spark, catalog),
        responses_df,
        root,
        output,
    )


@query
def download_missing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned slice's download outcome, based on the service's response to each attempt."""
    output = scratch.create_scratch_dir(spark)
    work_list = run_window_plan(
        spark,
        *get_table_paths(data_dir, "fetch_requests", "msm_catalog", "landed_files"),
        output,
    )
    catalog, responses = (
        load(spark, data_dir, name) for name in ("msm_catalog", "service_responses")
    )
    return finalize_downloads(
        work_list, catalog, responses, files.join(output, "results"), output
    )

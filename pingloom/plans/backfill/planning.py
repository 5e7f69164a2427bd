"""Build work lists of the slices that still need to be downloaded."""

import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    when,
)

from pingloom import files, scratch
from pingloom.functions.clock import (
    DAY,
    beyond_calendar,
    utc_date_range,
    first_second,
    last_second,
    minute_stamp,
    utc_day,
)
from pingloom.operators.joins import lookup
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_and_count, write_dataset
from pingloom.sources.archive import (
    ARCHIVE_ROOT,
    SLICE_KEY,
    get_landed_slices,
    read_listing,
    build_slice_file_name,
    build_slice_path,
)
from pingloom.sources.catalog import file_name_msm_type, read_catalog
from pingloom.sources.id_lists import (
    parse_id_list_lines,
    read_requests,
    create_request,
    explode_requested_ids,
)
from pingloom.sources.tables import is_table, load, require_one_source, get_table_paths

WORK_LIST = "work_list"
# Dataset of measurements and requests that cannot be split into days because a timestamp is outside years 1 to 9999.
OUT_OF_RANGE_DATES = "beyond_calendar"
# Open-ended windows end the day before ``today``, which defaults to this variable's date, then the current UTC date.
TODAY_ENV_VAR = "PINGLOOM_TODAY"
# ID list validation reports a plain ID line with more digits as unreadable. The planners accept any bigint.
MAX_ID_DIGITS = 18


def plan_windows(
    requested_ids: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    today: date | None = None,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Return the requested but unarchived days within each measurement's lifetime, with a ``requests`` count."""
    windows = (
        _clip_windows_to_lifetimes(requested_ids, catalog, today)
        .groupBy("msm_id", "msm_type", "since", "until")
        .count()
    )
    days = (
        windows.withColumn(
            "slice_day", explode(utc_date_range(col("since"), col("until")))
        )
        .groupBy(*SLICE_KEY, "msm_type")
        .agg(F.sum("count").alias("requests"))
    )
    return _filter_unlanded_days(days, listing, root)


def plan_lifetimes(
    catalog: DataFrame,
    listing: DataFrame,
    today: date | None = None,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Return the days in each catalogued measurement's lifetime that are missing from the archive."""
    lifetime_dates = utc_date_range(
        col("start_time"), _default_to_yesterday("stop_time", today)
    )
    days = catalog.select(
        "msm_id",
        explode(lifetime_dates).alias("slice_day"),
        file_name_msm_type().alias("msm_type"),
    )
    return _filter_unlanded_days(days, listing, root)


def plan_full_downloads(
    requested_ids: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Plan one full-lifetime download per requested measurement, stored under its start date."""
    spans = (
        requested_ids.select("msm_id")
        .distinct()
        .join(catalog, "msm_id", "left")
        .withColumn("slice_day", utc_day(col("start_time")))
        .join(
            get_landed_slices(listing).withColumn("landed", lit(True)),
            list(SLICE_KEY),
            "left",
        )
    )
    action = (
        when(col("start_time").isNull(), "no_summary")
        .when(col("landed"), "skip")
        .otherwise("fetch")
    )
    return spans.select(
        "msm_id",
        col("start_time").alias("span_start"),
        col("stop_time").alias("span_stop"),
        action.alias("action"),
        when(
            action == "fetch",
            build_slice_path(col("slice_day"), file_name_msm_type(), root),
        ).alias("file_path"),
    )


def split_windows(
    requested_ids: DataFrame, catalog: DataFrame, today: date | None = None
) -> DataFrame:
    """Split each request window into full-day slices per measurement, keeping windows of up to a day as they are."""
    start = col("start_time")
    end = _default_to_yesterday("end_time", today)
    day = col("day")
    slices = (
        lookup(
            requested_ids,
            catalog.select("msm_id", "msm_kind"),
            ["msm_id"],
            spread_by="request_id",
        )
        .filter(~beyond_calendar(start, end))
        .withColumn(
            "day", explode_outer(when(end - start > DAY, utc_date_range(start, end)))
        )
        .withColumn("slice_start", coalesce(first_second(day), start))
    )
    return slices.select(
        "request_id",
        "msm_id",
        "slice_start",
        coalesce(last_second(day), end).alias("slice_stop"),
        build_slice_file_name(
            minute_stamp(col("slice_start")), file_name_msm_type()
        ).alias("file_name"),
    )


def _clip_windows_to_lifetimes(
    requested_ids: DataFrame, catalog: DataFrame, today: date | None
) -> DataFrame:
    """Clip each request window to each measurement's lifetime, returning the bounds as ``since`` and ``until``."""
    lifetimes = catalog.filter(col("start_time").isNotNull()).select(
        "msm_id", "msm_kind", col("start_time").alias("born"), "stop_time"
    )
    return lookup(
        requested_ids, lifetimes, ["msm_id"], spread_by="request_id", how="inner"
    ).select(
        "request_id",
        "msm_id",
        file_name_msm_type().alias("msm_type"),
        greatest("start_time", "born").alias("since"),
        least(_default_to_yesterday("end_time", today), "stop_time").alias("until"),
    )


def _default_to_yesterday(end: str, today: date | None) -> Column:
    today = today or date.fromisoformat(
        os.environ.get(TODAY_ENV_VAR) or datetime.now(UTC).date().isoformat()
    )
    return coalesce(
        end, last_second(lit((today - timedelta(days=1)).isoformat()).cast("date"))
    )


def _report_out_of_range_dates(
    spans: DataFrame, key_cols: Sequence[str], time_cols: Sequence[str], output: str
) -> None:
    out_of_range = spans.filter(beyond_calendar(*map(col, time_cols))).select(
        *key_cols, *time_cols
    )
    if count := write_and_count(out_of_range, output, OUT_OF_RANGE_DATES):
        path = files.join(output, OUT_OF_RANGE_DATES)
        logging.getLogger(__name__).warning(
            "%d spans reach beyond the calendar and are not planned: %s", count, path
        )


def _filter_unlanded_days(days: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    day = col("slice_day")
    return (
        days.join(get_landed_slices(listing), list(SLICE_KEY), "left_anti")
        .withColumns(
            {"first_second": first_second(day), "last_second": last_second(day)}
        )
        .withColumn("file_path", build_slice_path(day, col("msm_type"), root))
        .drop("msm_type")
    )


def _read_windows(
    spark: SparkSession,
    requests: str | None,
    ids: Sequence[int] | None,
    start: int | None,
    end: int | None,
) -> DataFrame:
    require_one_source(requests=requests, ids=ids)
    if is_table(requests) == (start is not None):
        raise ValueError(
            "Give a start for ids or id list files, and none for a table of orders, which has its own"
        )
    return (
        read_requests(spark, requests, start, end)
        if ids is None
        else create_request(spark, ids, start, end)
    )


@job
def run_request_check(
    spark: SparkSession, requests: str, catalog: str, output: str
) -> DataFrame:
    """List the measurement IDs in each request and write unparseable lines to ``unreadable_lines``."""
    requests_df = read_requests(spark, requests)
    invalid_lines = parse_id_list_lines(requests_df, MAX_ID_DIGITS).filter(
        "NOT readable"
    )
    write_dataset(
        invalid_lines.select("request_id", "line_no", "line_text"),
        output,
        "unreadable_lines",
    )
    catalog_ids = read_catalog(spark, catalog).select(
        "msm_id", lit(True).alias("in_catalog")
    )
    checked_ids = lookup(
        explode_requested_ids(requests_df, MAX_ID_DIGITS),
        catalog_ids,
        ["msm_id"],
        spread_by="request_id",
    )
    return checked_ids.select("request_id", "msm_id", "mentions", "in_catalog").fillna(
        False
    )


@job
def run_window_plan(
    spark: SparkSession,
    requests: str | None,
    catalog: str,
    listing: str,
    output: str,
    today: date | None = None,
    start: int | None = None,
    end: int | None = None,
    root: str = ARCHIVE_ROOT,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the ``work_list`` for download orders, and ``ids_without_summary`` for ids it had to leave out.

    ``start`` and ``end`` give the window when the orders are plain id list files, or ``ids`` in their place.
    """
    requested_ids = scratch.materialize(
        explode_requested_ids(_read_windows(spark, requests, ids, start, end))
    )
    catalog_df = read_catalog(spark, catalog)
    valid_ids = catalog_df.filter(col("start_time").isNotNull()).select("msm_id")
    unmatched_ids = lookup(
        requested_ids, valid_ids, ["msm_id"], spread_by="request_id", how="left_anti"
    )
    write_dataset(
        unmatched_ids.select("request_id", "msm_id"), output, "ids_without_summary"
    )
    windows = _clip_windows_to_lifetimes(requested_ids, catalog_df, today)
    _report_out_of_range_dates(
        windows, ["request_id", "msm_id"], ["since", "until"], output
    )
    plan = plan_windows(
        requested_ids, catalog_df, read_listing(spark, listing), today, root
    )
    return write_dataset(plan, output, WORK_LIST)


@job
def run_lifetime_plan(
    spark: SparkSession,
    catalog: str,
    listing: str,
    output: str,
    today: date | None = None,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Write a ``work_list`` of all measurement days missing from the archive."""
    catalog_df = read_catalog(spark, catalog)
    _report_out_of_range_dates(
        catalog_df, ["msm_id"], ["start_time", "stop_time"], output
    )
    plan = plan_lifetimes(catalog_df, read_listing(spark, listing), today, root)
    return write_dataset(plan, output, WORK_LIST)


@job
def run_whole_span_plan(
    spark: SparkSession,
    requests: str | None,
    catalog: str,
    listing: str,
    output: str,
    root: str = ARCHIVE_ROOT,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write a ``work_list`` with one download per measurement in ``requests`` or ``ids``, keeping null end times."""
    require_one_source(requests=requests, ids=ids)
    requested_ids = explode_requested_ids(
        read_requests(spark, requests) if ids is None else create_request(spark, ids)
    )
    spans = plan_full_downloads(
        requested_ids, read_catalog(spark, catalog), read_listing(spark, listing), root
    )
    spans = scratch.materialize(spans)
    _report_out_of_range_dates(spans, ["msm_id"], ["span_start"], output)
    spans_to_fetch = spans.filter(col("file_path").isNotNull()).drop("action")
    write_dataset(
        spans_to_fetch.toDF("msm_id", "first_second", "last_second", "file_path"),
        output,
        WORK_LIST,
    )
    return spans


@job
def run_slice_plan(
    spark: SparkSession,
    requests: str | None,
    catalog: str,
    output: str,
    folder: str,
    today: date | None = None,
    start: int | None = None,
    end: int | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write a ``work_list`` for downloading the request windows into ``folder``, even if already archived."""
    requests_df = _read_windows(spark, requests, ids, start, end)
    windows = requests_df.select("request_id", "start_time", "end_time").distinct()
    _report_out_of_range_dates(
        windows, ["request_id"], ["start_time", "end_time"], output
    )
    slices = split_windows(
        explode_requested_ids(requests_df), read_catalog(spark, catalog), today
    )
    # Windows that start in the same minute share a file name, so merge them into one download.
    work_list = slices.groupBy(
        "msm_id", concat(lit(f"{folder.rstrip('/')}/"), "file_name").alias("file_path")
    ).agg(
        F.min("slice_start").alias("first_second"),
        F.max("slice_stop").alias("last_second"),
    )
    return write_dataset(work_list, output, WORK_LIST)


def _get_planning_table_paths(data_dir: str) -> list[str]:
    return get_table_paths(data_dir, "fetch_requests", "msm_catalog", "landed_files")


@query
def requested_measurement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement IDs in each download request and whether they are in the catalog."""
    requests, catalog, _ = _get_planning_table_paths(data_dir)
    return run_request_check(
        spark, requests, catalog, scratch.create_scratch_dir(spark)
    )


@query
def backfill_window_plan(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the requested measurement days that are missing from the archive."""
    plan = run_window_plan(
        spark,
        *_get_planning_table_paths(data_dir),
        scratch.create_scratch_dir(spark),
        today,
    )
    return plan.select(*SLICE_KEY, "first_second", "last_second", "requests")


@query
def backfill_lifetime_plan(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the unarchived days in each catalogued measurement's lifetime, with their target paths."""
    _, catalog, listing = _get_planning_table_paths(data_dir)
    return run_lifetime_plan(
        spark, catalog, listing, scratch.create_scratch_dir(spark), today
    )


@query
def whole_span_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether to fetch each requested measurement's full lifetime as a single file."""
    return run_whole_span_plan(
        spark, *_get_planning_table_paths(data_dir), scratch.create_scratch_dir(spark)
    )


@query
def slice_request_windows(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Split each download request into slices and return them with their file names."""
    requests_df = load(spark, data_dir, "fetch_requests")
    _report_out_of_range_dates(
        requests_df,
        ["request_id"],
        ["start_time", "end_time"],
        scratch.create_scratch_dir(spark),
    )
    return split_windows(
        explode_requested_ids(requests_df), load(spark, data_dir, "msm_catalog"), today
    )

"""Readers for the results archive: its typed table and its directory tree of downloaded files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
)

from pingloom import files
from pingloom.session import create_empty_df
from pingloom.sources.listing import list_files
from pingloom.sources.records import read_records
from pingloom.sources.schemas import RECORD
from pingloom.sources.tables import is_table, read_table, source_path

ARCHIVE_ROOT = "/data/results"
SLICE_KEY = ("msm_id", "slice_day")

_MONTH_DIR_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]"
# A slice's file is named YYYY-MM-DD_TYPE.ID or YYYY-MM-DD-HH-MM_TYPE.ID, where TYPE is any text.
_SLICE_FILE_PATTERN = (
    r"/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:-[0-9]{2}-[0-9]{2})?_[^/]*\.(-?[0-9]+)\z"
)


def read_archive(
    spark: SparkSession, path: str, *columns: str, probe_id: int | None = None
) -> DataFrame:
    """Read ``result_id``, ``file_name`` and the given columns (all by default), optionally filtered by probe.

    ``path`` is an archive table, or a directory or glob of result files.
    """
    columns = columns or tuple(RECORD)
    if is_table(path):
        results = read_table(spark, path, "probe_results")
        if probe_id is not None:
            results = results.filter(col("prb_id") == probe_id)
    else:
        results = read_records(
            spark, path, *columns, probe_id=probe_id
        ).withColumnRenamed("line_id", "result_id")
    return results.select("result_id", "file_name", *columns)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """List the archive's files from a saved listing or from its ``YYYY/MM`` directories, which may be missing.

    Empty files are included, because a day without results is landed as an empty file.
    """
    if is_table(path):
        return read_table(spark, path, "landed_files")
    return list_files(spark, files.glob(spark, files.join(path, _MONTH_DIR_GLOB)))


class ArchiveTree:
    """The ``root/YYYY/MM/`` directories covering the given slices' days. File paths are relative to the root."""

    def __init__(self, root: str, slices: DataFrame):
        self.spark = slices.sparkSession
        self.days = slices.agg(collect_set(col("slice_day").cast("string"))).first()[0]
        months = {tuple(day.split("-")[:2]) for day in self.days}
        self.folders = sorted(
            files.join(files.qualify_path(self.spark, root), *month) for month in months
        )

    def listing(self) -> DataFrame:
        """Lazily list the files in the month directories, as of when the DataFrame is evaluated."""
        return list_files(self.spark, self.folders).withColumn(
            "file_path", _relative_path(col("file_path"))
        )

    def lines(self) -> DataFrame:
        """Read the selected days' files as rows of ``line_text``, with ``file_path`` and the slice key."""
        month_dirs = [
            directory
            for directory in self.folders
            if files.exists(self.spark, directory)
        ]
        if not month_dirs:
            return _add_slice_key(
                create_empty_df(self.spark, "file_path string, line_text string")
            )
        is_selected_day = substring("_metadata.file_name", 1, len("YYYY-MM-DD")).isin(
            self.days
        )
        lines = (
            self.spark.read.text(month_dirs)
            .filter(is_selected_day)
            .select(_relative_path(source_path()), "value")
        )
        return _add_slice_key(lines.toDF("file_path", "line_text"))


def get_slice_files(listing: DataFrame) -> DataFrame:
    """Deduplicate slice files by path, keeping the maximum listed size and adding the measurement ID and day."""
    return _add_slice_key(
        listing.groupBy("file_path").agg(F.max("size_bytes").alias("size_bytes"))
    )


def get_landed_slices(listing: DataFrame) -> DataFrame:
    """Return the distinct (measurement, day) pairs that have a file of any type or size."""
    return _add_slice_key(listing).select(*SLICE_KEY).distinct()


def build_slice_path(day: Column, msm_type: Column, root: str = ARCHIVE_ROOT) -> Column:
    """Build the path ``root/YYYY/MM/YYYY-MM-DD_TYPE.ID`` for the row's measurement and the given day."""
    date = day.cast("string")
    year_and_month = replace(substring(date, 1, len("YYYY-MM-")), lit("-"), lit("/"))
    return concat(
        lit(files.join(root, "")), year_and_month, build_slice_file_name(date, msm_type)
    )


def build_relative_slice_path(msm_type: Column) -> Column:
    """Build the row's slice path relative to the archive root, replacing invalid file name characters with ``_``."""
    return _relative_path(
        build_slice_path(
            col("slice_day"), regexp_replace(msm_type, r"[/:\p{Cntrl}]", "_")
        )
    )


def build_slice_file_name(date_prefix: Column, msm_type: Column) -> Column:
    """Build the file name for the row's measurement from a date or minute-precision timestamp prefix."""
    return concat(
        date_prefix, lit("_"), msm_type, lit("."), col("msm_id").cast("string")
    )


def _relative_path(path: Column) -> Column:
    return substring_index(path, "/", -3)


def _add_slice_key(listing: DataFrame) -> DataFrame:
    day, msm_id = (
        regexp_extract("file_path", _SLICE_FILE_PATTERN, group) for group in (1, 2)
    )
    keyed_df = listing.withColumns(
        {"msm_id": msm_id.try_cast("bigint"), "slice_day": day.try_cast("date")}
    )
    return keyed_df.dropna(subset=list(SLICE_KEY))

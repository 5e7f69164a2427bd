"""Geolocation databases: IP address ranges from files named ``NAME.Y-M-D.dat``. Other files are ignored."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    from_csv,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from pingloom import scratch
from pingloom.functions.addresses import IPV4_MAX, ipv4_value
from pingloom.operators.ranges import build_disjoint_segments, join_segments
from pingloom.sources.schemas import TABLE_SCHEMAS
from pingloom.sources.tables import is_table, read_table, read_text, source_name

# The schema of a line in a range file. Files may start with a header row.
RANGE_FIELDS = TABLE_SCHEMAS["geo_ranges"].removeprefix(
    "range_id bigint, db_file string, "
)

_DATABASE_FILE_PATTERN = r"(?s)\A.+\.([0-9]{1,4})-([0-9]{1,2}-[0-9]{1,2})\.dat\z"


def read_range_lines(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read ranges from a table, or a directory or glob of delimited files, keeping malformed lines in ``unreadable``.

    Lines get increasing IDs within each file, so the earlier range takes precedence when ranges overlap.
    """
    if is_table(path):
        return read_table(spark, path, "geo_ranges").withColumn(
            "unreadable", lit(None).cast("string")
        )
    column_names = [field.split()[0] for field in RANGE_FIELDS.split(", ")]
    options = {
        "sep": delimiter,
        "escape": '"',
        "columnNameOfCorruptRecord": "unreadable",
    }
    lines = read_text(spark, path).filter(
        col("value").rlike(r"\S") & (col("value") != delimiter.join(column_names))
    )
    parsed_df = lines.select(
        monotonically_increasing_id().alias("range_id"),
        source_name().alias("db_file"),
        from_csv("value", f"{RANGE_FIELDS}, unreadable string", options).alias("range"),
    )
    # Materialize to keep the generated IDs stable, since later steps use them as a join key.
    return scratch.materialize(parsed_df.select("range_id", "db_file", "range.*"))


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read ranges from a table or CSV files, raising ``ValueError`` if a database file has malformed lines."""
    lines = read_range_lines(spark, path)
    if malformed_row := lines.filter(
        col("unreadable").isNotNull() & parse_database_date().isNotNull()
    ).first():
        raise ValueError(
            f"{malformed_row['db_file']} has unreadable lines; the job range_load sets those aside"
        )
    return lines.drop("unreadable")


def parse_database_date() -> Column:
    """Parse the date from ``db_file``; null if it is not a valid database file name."""
    year, month_day = (
        regexp_extract("db_file", _DATABASE_FILE_PATTERN, group) for group in (1, 2)
    )
    return concat_ws("-", lpad(year, 4, "0"), month_day).try_cast("date")


def get_database_files_by_date(
    ranges: DataFrame, required: bool = False
) -> dict[date, list[str]]:
    """Return database file names keyed by date, in ascending order. Files with the same date form one database.

    Only the file names are collected to the driver, regardless of the number of ranges.
    """
    grouped = (
        ranges.select("db_file")
        .distinct()
        .groupBy(parse_database_date().alias("db_date"))
    )
    file_names_df = grouped.agg(
        collect_list(when(parse_database_date().isNotNull(), col("db_file")))
    )
    files_by_date = dict(
        sorted((day, names) for day, names in file_names_df.collect() if names)
    )
    if required and not files_by_date:
        raise ValueError(
            "No location database found: no db_file is named NAME.Y-M-D.dat with a valid date"
        )
    return files_by_date


def get_latest_database(ranges: DataFrame, required: bool = False) -> DataFrame:
    """Return the latest database's ranges. If there is no database, return no rows, or raise if ``required``."""
    files_by_date = get_database_files_by_date(ranges, required)
    return ranges.filter(
        col("db_file").isin(files_by_date[max(files_by_date)] if files_by_date else [])
    )


def build_ipv4_index(
    ranges: DataFrame, *columns: str, per: str | None = None
) -> DataFrame:
    """Build the range index that :func:`geolocate` uses to look up the given columns.

    If ``per`` is set, each value of that column is indexed as a separate database.
    """
    keys = [per] if per else []
    clamped_df = ranges.select(
        *keys,
        "range_id",
        greatest("lo", lit(0)).alias("lo"),
        least("hi", lit(IPV4_MAX)).alias("hi"),
    )
    segments = build_disjoint_segments(clamped_df, keys)
    enriched_df = segments.join(ranges.drop(*keys), "range_id")
    return scratch.materialize(
        enriched_df.select(*segments.drop("range_id").columns, *columns)
    )


def geolocate(
    df: DataFrame,
    index: DataFrame,
    address_col: str,
    spread_by: str,
    per: str | None = None,
) -> DataFrame:
    """Add the index columns of the range containing each row's address. Only dotted-quad IPv4 addresses match."""
    return join_segments(
        df, index, ipv4_value(col(address_col)), spread_by, [per] if per else []
    )

"""Readers for the panel of home measurement units: hourly UDP latency reports and yearly profile files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    zeroifnull,
)

from pingloom.sources.schemas import TABLE_SCHEMAS
from pingloom.sources.tables import is_table, read_table, source_name


def read_reports(
    spark: SparkSession, path: str, delimiter: str = ",", header: bool = True
) -> DataFrame:
    """Read reports from a table, or from delimited files matching a glob such as ``panel/201[1-3]/*/*latency*.gz``.

    Files may use any compression codec that Spark supports. Values that do not match their column's type become null,
    and a header whose column names or order differ from the schema raises an error.
    """
    if is_table(path):
        return read_table(spark, path, "udp_latency")
    return spark.read.schema(TABLE_SCHEMAS["udp_latency"]).csv(
        str(path), sep=delimiter, header=header, enforceSchema=False
    )


def read_unit_entries(spark: SparkSession, path: str) -> DataFrame:
    """Profile entries from a table, or from JSON-lines files by a glob such as ``panel/units.201*.json``.

    An entry without an ``entry_id`` gets one that orders it by its file's year and then its line.
    """
    if is_table(path):
        return read_table(spark, path, "unit_info")
    year = zeroifnull(regexp_extract(source_name(), "[0-9]{4}", 0).try_cast("bigint"))
    generated_id = shiftleft(year, 48) + monotonically_increasing_id()
    entries = spark.read.schema(TABLE_SCHEMAS["unit_info"]).json(str(path))
    return entries.withColumns(
        {"info_file": source_name(), "entry_id": coalesce("entry_id", generated_id)}
    )

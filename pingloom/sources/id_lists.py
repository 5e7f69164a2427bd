"""Download requests and their lists of measurement IDs.

Each line of a list is an ID, or a JSON object such as ``{"measurements": [1, 2]}``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from pingloom.functions.strict_json import fields, parse_object
from pingloom.functions.text import strip, parse_unsigned_integer
from pingloom.sources.records import add_line_numbers, read_lines
from pingloom.sources.schemas import TABLE_SCHEMAS
from pingloom.sources.tables import is_table, read_table


def read_requests(
    spark: SparkSession, path: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Read download requests from a table, or build one request per ID list file for the given time window.

    Files can be arbitrarily long, so their requests have one row per line, with the line offset in ``lines_before``.
    """
    if is_table(path):
        return read_table(spark, path, "fetch_requests")
    return add_line_numbers(read_lines(spark, path, with_source=True)).select(
        xxhash64("source").alias("request_id"),
        lit(start).cast("bigint").alias("start_time"),
        lit(end).cast("bigint").alias("end_time"),
        col("line_text").alias("id_list"),
        (col("line_no") - 1).alias("lines_before"),
    )


def create_request(
    spark: SparkSession,
    ids: Sequence[int],
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Create a single download request for the given measurements and time window."""
    return spark.createDataFrame(
        [(0, start, end, "\n".join(map(str, ids)))], TABLE_SCHEMAS["fetch_requests"]
    )


def parse_id_list_lines(
    requests: DataFrame, max_digits: int | None = None
) -> DataFrame:
    """Return one row per non-blank request line, with its parsed ``ids`` and a ``readable`` flag."""
    line = col("line_text")
    plain_id = col("plain_id")
    lines = requests.select(
        "*", posexplode(split("id_list", "\n")).alias("line_no", "line_text")
    ).drop("id_list")
    if "lines_before" in requests.columns:
        lines = lines.withColumn("line_no", col("lines_before") + col("line_no"))
    parsed_df = (
        lines.withColumn("line_text", strip(line))
        .filter(line != "")
        .withColumn("plain_id", parse_unsigned_integer(line, max_digits))
        .withColumn(
            "listing",
            when(
                line.startswith("{"),
                parse_object("line_text", fields(measurements=["bigint"])),
            ),
        )
    )
    return parsed_df.withColumns(
        {
            "ids": when(plain_id.isNotNull(), array(plain_id)).otherwise(
                array_compact("listing.measurements")
            ),
            "readable": plain_id.isNotNull() | col("listing").isNotNull(),
        }
    ).drop("plain_id", "listing")


def explode_requested_ids(
    requests: DataFrame, max_digits: int | None = None
) -> DataFrame:
    """Return one row per request and measurement ID, with the time window and the ID's ``mentions`` count."""
    exploded_df = parse_id_list_lines(requests, max_digits).select(
        "request_id", "start_time", "end_time", explode_outer("ids").alias("msm_id")
    )
    return (
        exploded_df.dropna(subset="msm_id")
        .groupBy(*exploded_df.columns)
        .agg(count("*").alias("mentions"))
    )

"""Tab-separated packet counts written by map tasks: key, packets sent, packets received."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    regexp_extract,
    split,
    struct,
    substring_index,
)

from pingloom.functions.text import strip
from pingloom.sources.tables import is_table, read_table, read_text, source_path

_COUNT_PATTERN = r"\A\s*([+-]?[0-9]{1,12})\s*\z"


def read_packet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a table, or from a directory or glob of text files whose parent directory is the job name."""
    if is_table(path):
        return read_table(spark, path, "packet_lines")
    return read_text(spark, path).select(
        substring_index(source_path(), "/", -2).alias("task_file"),
        col("value").alias("line_text"),
    )


def parse_packet_lines(lines: DataFrame) -> DataFrame:
    """Parse ``job_name``, ``key_text``, ``sent`` and ``rcvd``, dropping lines that are not a key and two integers."""

    def parse_count(position: int) -> Column:
        return regexp_extract(get("fields", position), _COUNT_PATTERN, 1).try_cast(
            "bigint"
        )

    split_df = lines.withColumn("fields", split(strip("line_text"), "\t", 3))
    row = struct(
        substring_index("task_file", "/", 1).alias("job_name"),
        get("fields", 0).alias("key_text"),
        parse_count(1).alias("sent"),
        parse_count(2).alias("rcvd"),
    )
    # The generator blocks filter pushdown, which would parse every line twice.
    return split_df.select(inline(array(row))).dropna(subset=["sent", "rcvd"])

"""Text exports under a job's output directory. Each is a directory of part files, overwritten on every write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat_ws

from pingloom import files, scratch
from pingloom.functions.text import NULL_TEXT, to_display_string
from pingloom.operators.sizing import compute_sort_task_count
from pingloom.session import clone_session

# RFC 4180 quoting, with values written verbatim.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep splits small: a task buffers all rows it writes to a wide shuffle, and stored lines expand 20x or more on read.
_STORED_BYTES_PER_TASK = 8 << 20


def export_csv(df: DataFrame, output: str, name: str) -> None:
    """Write CSV with a header row and ``None`` for null."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(files.join(output, name))


def export_json(df: DataFrame, output: str, name: str) -> None:
    """Write one JSON object per row, including null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(
        files.join(output, name)
    )


def export_tsv(df: DataFrame, output: str, name: str) -> None:
    """Write tab-separated values with no header or quoting, using ``None`` for null."""
    export_text(
        df.select(
            concat_ws("\t", *(to_display_string(df[column]) for column in df.columns))
        ),
        output,
        name,
    )


def export_text(lines: DataFrame, output: str, name: str) -> None:
    """Write a single string column as lines."""
    lines.write.mode("overwrite").text(files.join(output, name))


def export_sorted_text(
    df: DataFrame,
    sort_columns: Sequence[str],
    sort_bytes: Column,
    output: str,
    name: str,
) -> None:
    """Write the ``line`` column in sorted order, scaling the number of tasks and part files with the data size.

    ``sort_bytes`` comes from :func:`pingloom.operators.sizing.estimate_sort_bytes`. ``df`` is computed only once.
    """
    spark = df.sparkSession
    observation = Observation()
    with scratch.working_folder(spark) as staging_dir:
        writer = df.observe(observation, sort_bytes.alias("bytes")).write.mode("append")
        writer.option("parquet.block.size", _STORED_BYTES_PER_TASK).parquet(staging_dir)
        small_split_session = clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": str(_STORED_BYTES_PER_TASK)}
        )
        staged = small_split_session.read.schema(df.schema).parquet(staging_dir)
        range_partitioned = staged.repartitionByRange(
            compute_sort_task_count(spark, observation.get["bytes"]), *sort_columns
        )
        export_text(
            range_partitioned.sortWithinPartitions(*sort_columns).select("line"),
            output,
            name,
        )

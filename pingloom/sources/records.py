"""Read downloaded JSON Lines result files and parse them into typed records.

A *record* is a line containing exactly one JSON object, which may be encoded as a JSON string one or
more times. Fields that are missing, null or do not match the declared JSON type are parsed as null.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    asc,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from pingloom import files, scratch
from pingloom.functions.results import PING, TRACEROUTE
from pingloom.functions.strict_json import (
    ObjectShape,
    fields,
    parse_object,
    unwrap_json_string,
)
from pingloom.operators.ranking import top_n_per_group
from pingloom.operators.sizing import (
    estimate_sort_bytes,
    compute_sort_task_count,
    spread,
)
from pingloom.sources.schemas import HOP, PACKET, RECORD
from pingloom.sources.tables import (
    is_table,
    read_table,
    read_text,
    source_modified_at,
    source_name,
    source_path,
)

IS_RECORD = "record"
IS_BLANK = "blank"
IS_CORRUPT = "corrupt"

# The result field can hold a packet list, a hop list or a DNS result, so this shape covers all three.
_GENERIC_RESULT_SHAPE = fields(
    msm_type=RECORD["msm_type"],
    items=("result", [PACKET | HOP]),
    dns_result=RECORD["dns_result"],
)
_LINES_PER_CHUNK = 1 << 17


def read_lines(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """Read raw lines from a directory (non-recursive), a glob of result files or a ``result_lines`` table.

    ``line_id`` is unique and increases within a file; ``fetched_at`` is the file's modification time.
    ``with_source`` adds ``source`` (the full file path) and ``download_order`` (greater for later files).
    For table input, ``source`` is the file name under the table path, and files are ordered by line ID only.
    """
    if is_table(path):
        lines_df = read_table(spark, path, "result_lines").withColumn(
            "fetched_at", source_modified_at()
        )
        source = concat(
            lit(files.join(files.qualify_path(spark, path), "")), "file_name"
        )
        lines_df = lines_df.withColumns({"source": source, "download_order": lit(0)})
    else:
        lines_df = read_text(spark, path).select(
            monotonically_increasing_id().alias("line_id"),
            source_name().alias("file_name"),
            col("value").alias("line_text"),
            source_modified_at().alias("fetched_at"),
            source_path().alias("source"),
        )
        lines_df = lines_df.withColumn("download_order", struct("fetched_at", "source"))
    return spread(
        lines_df if with_source else lines_df.drop("source", "download_order"),
        "line_id",
    )


def add_line_numbers(lines_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` per ``source``, optionally keeping only the first ``limit`` lines of each.

    Without a limit, chunk offsets are computed eagerly, and the task count for numbering scales with the text size.
    """
    if limit is not None:
        return top_n_per_group(
            lines_df, ["source"], [asc("line_id")], limit
        ).withColumnRenamed("place", "line_no")
    chunked_df = lines_df.withColumn("chunk", floor(col("line_id") / _LINES_PER_CHUNK))
    chunk_offset = F.sum("count").over(
        Window.partitionBy("source").orderBy("chunk")
    ) - col("count")
    chunk_sizes_df = chunked_df.groupBy("source", "chunk").agg(
        count("*").alias("count"),
        estimate_sort_bytes("source", "file_name", "line_text").alias("bytes"),
    )
    offsets_df, metrics = scratch.materialize_with_metrics(
        chunk_sizes_df.withColumn("earlier", chunk_offset), bytes=F.sum("bytes")
    )
    repartitioned_df = chunked_df.repartition(
        compute_sort_task_count(lines_df.sparkSession, metrics["bytes"]),
        "source",
        "chunk",
    )
    chunk_row_number = row_number().over(
        Window.partitionBy("source", "chunk").orderBy("line_id")
    )
    numbered_df = repartitioned_df.join(offsets_df, ["source", "chunk"]).withColumn(
        "line_no", col("earlier") + chunk_row_number
    )
    return numbered_df.drop("chunk", "count", "bytes", "earlier")


def parse_lines(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Parse each line, adding its ``status`` (record, blank or corrupt) and the requested columns.

    The parser keeps only the fields those columns need and is not re-evaluated by downstream operations.
    In addition to the declared fields, callers can request ``record_text`` (the record without string
    encoding), ``result_entries`` (the result length) and ``items`` (the result list for any measurement type).
    """
    column_specs = {column: _get_column_spec(column) for column in columns}
    shape = {
        name: field
        for required_fields, _ in column_specs.values()
        for name, field in required_fields.items()
    }
    # explode() blocks predicate pushdown, which would inline the parser into later filters and re-evaluate it.
    parsed_df = lines_df.withColumn(
        "record", explode(array(parse_object("line_text", shape, maybe_encoded=True)))
    )
    status = when(col("record").isNotNull(), IS_RECORD).when(
        col("line_text").rlike(r"\S"), IS_CORRUPT
    )
    column_exprs = (
        build_expr().alias(column) for column, (_, build_expr) in column_specs.items()
    )
    return parsed_df.select(
        *lines_df.columns, status.otherwise(IS_BLANK).alias("status"), *column_exprs
    )


def parse_records(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Return only valid records, replacing the raw text with the requested columns."""
    return (
        parse_lines(lines_df, *columns)
        .filter(col("status") == IS_RECORD)
        .drop("status", "line_text")
    )


def read_records(
    spark: SparkSession, path: str, *columns: str, probe_id: int | None = None
) -> DataFrame:
    """Read records with the requested columns from a directory or glob, optionally filtered by ``probe_id``."""
    lines_df = read_lines(spark, path)
    if probe_id is None:
        return parse_records(lines_df, *columns)
    return parse_records(
        lines_df.filter(may_contain(str(probe_id))), "prb_id", *columns
    ).filter(col("prb_id") == probe_id)


def may_contain(substring: str) -> Column:
    """Return a cheap pre-parse filter for lines containing ``substring`` or a Unicode escape that could encode it."""
    return col("line_text").contains(substring) | col("line_text").contains("\\u")


def _get_column_spec(column: str) -> tuple[ObjectShape, Callable[[], Column]]:
    """Return the ``record`` fields that a column requires and a function that builds its expression."""
    match column:
        case "packets":
            return _GENERIC_RESULT_SHAPE, partial(_listed, PING, PACKET)
        case "hops":
            return _GENERIC_RESULT_SHAPE, partial(_listed, TRACEROUTE, HOP)
        case "dns_result" | "items":
            return _GENERIC_RESULT_SHAPE, lambda: col(f"record.{column}")
        case "result_entries":
            return _GENERIC_RESULT_SHAPE, lambda: when(
                isnull("record.dns_result"), array_size("record.items")
            ).otherwise(1)
        case "record_text":
            return {"msm_id": RECORD["msm_id"]}, lambda: when(
                col("record").isNotNull(), unwrap_json_string("line_text")
            )
    return {column: RECORD[column]}, lambda: col(f"record.{column}")


def _listed(owner: str, entry: ObjectShape) -> Column:
    """Return the result list projected to the ``entry`` fields if the measurement type is ``owner``, else null.

    A missing type is inferred as traceroute if the result has hop numbers, and as ping otherwise.
    """
    inferred_type = when(
        array_max("record.items.hop").isNotNull(), TRACEROUTE
    ).otherwise(PING)
    item_fields = ", ".join(f"item.{name}" for name in entry)
    projection_sql = f"transform(record.items, item -> if(item IS NULL, NULL, struct({item_fields})))"
    return when(
        coalesce(lower("record.msm_type"), inferred_type) == owner, expr(projection_sql)
    )

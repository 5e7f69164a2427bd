"""Render result files as a human-readable report, in file order and formatted by each file's measurement type."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from pingloom import scratch
from pingloom.functions.results import DNS, MAIN_TYPES, PING
from pingloom.operators.joins import lookup
from pingloom.operators.sizing import estimate_sort_bytes
from pingloom.plans.archive.inspection import TYPE_NOT_SPECIFIED
from pingloom.plans.dns.attempts import flatten_responses
from pingloom.plans.dns.messages import flatten_headers, flatten_sections
from pingloom.plans.pings.tables import flatten_packets, flatten_pings
from pingloom.plans.routes.traceroutes import flatten_hops, flatten_traceroutes
from pingloom.registry import job, query
from pingloom.session import session_settings
from pingloom.sinks.exports import export_sorted_text
from pingloom.sources.catalog import read_catalog
from pingloom.sources.records import (
    IS_RECORD,
    add_line_numbers,
    parse_lines,
    read_lines,
)
from pingloom.sources.schemas import RECORD
from pingloom.sources.tables import get_table_paths

REPORT_FILE = "report.txt"

# Sections that follow a record's header, as (line prefix, flatten function, sort columns).
_REPORT_SECTIONS = (
    ("  ping", flatten_pings, ()),
    ("    packet", flatten_packets, ("packet_no",)),
    ("  traceroute", flatten_traceroutes, ()),
    ("    hop", flatten_hops, ("hop_index",)),
    ("  response", flatten_responses, ("attempt",)),
    ("  message", flatten_headers, ("attempt",)),
    ("  entry", flatten_sections, ("attempt",)),
)
_HEADER_COLUMNS = (
    "file_name",
    "line_no",
    "shown_type",
    "probe_id",
    "firmware",
    "origin",
    "entries",
)
# If the file type lookup is too large to broadcast, the join sorts the records, which takes 10x their shuffle size.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def choose_layouts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``shown_type``, ``layout`` and an ``entries`` count based on the measurement of each file's first record."""
    file_types = (
        records.groupBy("source")
        .agg(min_by("msm_id", "line_id").alias("msm_id"))
        .join(catalog.filter(col("msm_kind.name").isin(*MAIN_TYPES)), "msm_id")
        .select("source", col("msm_kind.name").alias("file_type"))
    )
    shown_type = coalesce("file_type", "msm_type", lit(TYPE_NOT_SPECIFIED))
    layout = col("layout")
    fallback_layout = when(shown_type.isin(DNS, TYPE_NOT_SPECIFIED), DNS).otherwise(
        "header"
    )
    response_count = coalesce(
        array_size("resultset"), col("dns_result").isNotNull().cast("int")
    )
    # Compute the counts before the join to avoid shuffling arrays when only their sizes are needed.
    records_with_counts = records.withColumns(
        {
            "packet_count": zeroifnull(array_size("items")),
            "response_count": response_count,
        }
    )
    entry_count = when(layout == PING, col("packet_count")).when(
        layout == DNS, col("response_count")
    )
    return (
        lookup(
            records_with_counts, scratch.materialize(file_types), ["source"], "line_id"
        )
        .withColumns(
            {"shown_type": shown_type, "layout": coalesce("file_type", fallback_layout)}
        )
        .withColumn("entries", entry_count)
        .drop("packet_count", "response_count")
        .withColumns(
            {
                "line_no": col("line_no").cast("bigint"),
                "probe_id": col("prb_id"),
                "firmware": col("fw"),
            }
        )
    )


def render_report(records: DataFrame) -> DataFrame:
    """Return the report lines with their sort columns."""
    results = records.withColumns(
        {
            "result_id": struct("source", "line_no"),
            "msm_type": col("layout"),
            "packets": col("items"),
            "hops": col("items"),
        }
    )
    sections = [("record", results.select("result_id", *_HEADER_COLUMNS), ())]
    sections += [
        (label, flatten(results), sort_columns)
        for label, flatten, sort_columns in _REPORT_SECTIONS
    ]
    section_lines = (
        df.select(
            "result_id",
            array(lit(section_index), *sort_columns).alias("position"),
            _format_line(label, df).alias("line"),
        )
        for section_index, (label, df, sort_columns) in enumerate(sections)
    )
    return reduce(DataFrame.union, section_lines)


def _format_line(label: str, df: DataFrame) -> Column:
    """Format a row as a single line: ``label`` followed by ``name=value`` pairs for its non-null values."""
    pairs = (
        concat(lit(f"{name}="), col(name).cast("string"))
        for name in df.columns
        if name != "result_id"
    )
    return regexp_replace(concat_ws(" ", lit(label), *pairs), r"[\r\n]", " ")


@job
def run_report(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    limit: int | None = None,
) -> DataFrame:
    """Write the downloaded records to ``report.txt``, parsing only each file's first ``limit`` lines if given."""
    lines = add_line_numbers(read_lines(spark, downloads, with_source=True), limit)
    parsed = parse_lines(
        lines,
        "items",
        *(column for column in RECORD if column not in ("packets", "hops")),
    )
    records = choose_layouts(
        scratch.materialize(parsed.filter(col("status") == IS_RECORD)),
        read_catalog(spark, catalog),
    )
    report_lines = render_report(records)
    with session_settings(spark, _SMALL_PARTITION_CONF):
        export_sorted_text(
            report_lines,
            report_lines.columns,
            estimate_sort_bytes("result_id.source", "line"),
            output,
            REPORT_FILE,
        )
    return records.select(
        "line_id", *_HEADER_COLUMNS[:2], "layout", *_HEADER_COLUMNS[2:]
    )


@query
def explore_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report and return each downloaded record's line number and layout."""
    return run_report(
        spark,
        *get_table_paths(data_dir, "result_lines", "msm_catalog"),
        scratch.create_scratch_dir(spark),
    )

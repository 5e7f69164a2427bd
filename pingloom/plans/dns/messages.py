"""Decode the query and reply buffers of DNS attempts into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    inline,
    inline_outer,
    posexplode,
    posexplode_outer,
    unbase64,
    when,
)

from pingloom import scratch
from pingloom.functions.dns_records import (
    OPT,
    QUERY_TYPE_NAMES,
    RECORD_TYPE_NAMES,
    answer_text,
    edns_fields,
    header_fields,
    lower_hex,
    code_to_name,
    option_fields,
    record_fields,
)
from pingloom.functions.dns_wire import (
    ADDITIONAL,
    ANSWER,
    AUTHORITY,
    SECTIONS,
    question_types,
    decode_message,
)
from pingloom.plans.dns.attempts import ATTEMPT_FIELDS, explode_attempts
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_with_quarantine
from pingloom.sinks.exports import export_csv
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog, enrich_with_catalog
from pingloom.sources.records import may_contain, parse_records, read_lines
from pingloom.sources.tables import load, get_table_path, get_table_paths

# Maps the exported query type columns to their CSV headers.
CSV_HEADINGS = {
    "filename": "Filename",
    "measurement_id": "Measurement_ID",
    "qtype": "Qtype",
}

QUERY, REPLY = "qbuf", "abuf"

_MESSAGE_KEY_COLUMNS = ("result_id", "attempt", "buffer")
_ENTRY_COLUMNS = ("section", "entry_no", "owner", "type_code", "class_code", "ttl")


def explode_buffers(
    results: DataFrame,
    id_cols: Sequence[str],
    buffer_cols: Sequence[str] = (QUERY, REPLY),
    sections: Sequence[str] = SECTIONS,
    with_data: bool = True,
) -> DataFrame:
    """Return one row per attempt and non-null ``buffer``, with its ``base64`` text and decoded ``message``."""
    return (
        explode_attempts(results)
        .withColumn(REPLY, col("dns_result.abuf"))
        .unpivot([*id_cols, "attempt"], list(buffer_cols), "buffer", "base64")
        .filter(col("base64").isNotNull())
        .withColumn("message", decode_message(col("base64"), sections, with_data))
    )


def flatten_headers(results: DataFrame) -> DataFrame:
    """Extract each buffer's header and EDNS0 fields, which are all null if the buffer is malformed."""
    is_well_formed = col("message.well_formed")
    opt = col("opt")
    messages = explode_buffers(
        results, ["result_id"], sections=[ADDITIONAL], with_data=False
    ).withColumns(
        {
            "header": when(is_well_formed, unbase64("base64")),
            "opt": when(
                is_well_formed,
                get(
                    F.filter(
                        "message.entries", lambda entry: entry["type_code"] == OPT
                    ),
                    0,
                ),
            ),
        }
    )
    fields = header_fields(col("header")) | edns_fields(opt["class_code"], opt["ttl"])
    return messages.select(
        *_MESSAGE_KEY_COLUMNS,
        is_well_formed,
        *(value.alias(name) for name, value in fields.items()),
    )


def flatten_sections(results: DataFrame) -> DataFrame:
    """Return one row per question or record in well-formed buffers, plus one row per ``malformed`` buffer."""
    is_well_formed = col("message.well_formed")
    entries = explode_buffers(results, ["result_id"], with_data=False).select(
        *_MESSAGE_KEY_COLUMNS,
        when(~is_well_formed, col("base64")).alias("malformed"),
        inline_outer(when(is_well_formed, col("message.entries"))),
    )
    non_empty = entries.filter(
        col("malformed").isNotNull() | col("section").isNotNull()
    )
    return non_empty.select(
        *_MESSAGE_KEY_COLUMNS,
        *_ENTRY_COLUMNS,
        lower_hex(col("rdata")).alias("rdata_hex"),
        "malformed",
    )


def flatten_records(results: DataFrame) -> DataFrame:
    """Flatten the records of well-formed buffers into type-specific fields, with one row per option for OPT records."""
    messages = explode_buffers(
        results, ["result_id"], sections=[ANSWER, AUTHORITY, ADDITIONAL]
    )
    options = when(col("type_code") == OPT, col("parts"))
    records = (
        messages.filter("message.well_formed")
        .select(*_MESSAGE_KEY_COLUMNS, inline("message.entries"))
        .select("*", posexplode_outer(options).alias("option_no", "option"))
    )
    return records.select(
        *_MESSAGE_KEY_COLUMNS,
        *_ENTRY_COLUMNS,
        code_to_name(col("type_code"), RECORD_TYPE_NAMES).alias("type_name"),
        lower_hex(col("rdata")).alias("rdata_hex"),
        *(value.alias(name) for name, value in record_fields().items()),
        "option_no",
        *(value.alias(name) for name, value in option_fields(col("option")).items()),
    )


def count_answers(results: DataFrame) -> DataFrame:
    """Count the occurrences and distinct probes for each answer, per measurement."""
    replies = explode_buffers(results, ["msm_id", "prb_id"], [REPLY], [ANSWER]).filter(
        "message.well_formed"
    )
    return (
        replies.select("msm_id", "prb_id", inline("message.entries"))
        .withColumn("answer_text", answer_text())
        .groupBy("msm_id", "type_code", "answer_text")
        .agg(count("*").alias("answers"), count_distinct("prb_id").alias("probes"))
    )


def list_query_types(records: DataFrame) -> DataFrame:
    """Return the query type of each question in replies whose question section can be fully parsed."""
    replies = explode_attempts(records).select(
        "line_id",
        "attempt",
        "file_name",
        "msm_id",
        question_types(col("dns_result.abuf")).alias("types"),
    )
    questions = replies.select(
        "*", posexplode("types").alias("question_no", "type_code")
    )
    return questions.select(
        "line_id",
        "attempt",
        "question_no",
        col("file_name").alias("filename"),
        col("msm_id").alias("measurement_id"),
        code_to_name(col("type_code"), QUERY_TYPE_NAMES).alias("qtype"),
    )


@job
def run_query_type_export(
    spark: SparkSession, downloads: str, catalog: str, output: str
) -> DataFrame:
    """Write the query type of every question in the DNS replies of result files to ``qtypes.csv``."""
    lines = read_lines(spark, downloads).filter(may_contain("abuf"))
    records = parse_records(lines, "msm_id", "msm_type", "resultset", *ATTEMPT_FIELDS)
    enriched = enrich_with_catalog(
        records, read_catalog(spark, catalog), spread_by="line_id", compute_once=True
    )
    questions = scratch.materialize(list_query_types(enriched))
    export_csv(
        questions.select(*CSV_HEADINGS).toDF(*CSV_HEADINGS.values()),
        output,
        "qtypes.csv",
    )
    return questions


@job
def run_dns_sections(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write every question and record to ``dns_sections`` and quarantine malformed buffers."""
    entries = flatten_sections(
        read_archive(spark, archive, "msm_type", "resultset", *ATTEMPT_FIELDS)
    )
    return write_with_quarantine(
        entries, col("malformed").isNull(), output, "dns_sections"
    ).accepted.drop("malformed")


@query
def dns_qtypes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query type of every question in the newly downloaded DNS replies."""
    downloads, catalog = get_table_paths(data_dir, "result_lines", "msm_catalog")
    return run_query_type_export(
        spark, downloads, catalog, scratch.create_scratch_dir(spark)
    )


@query
def dns_message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and EDNS0 fields of every archived DNS buffer, flagging malformed buffers."""
    return flatten_headers(load(spark, data_dir, "probe_results"))


@query
def dns_message_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every question, answer, authority and additional record in the archive's well-formed DNS buffers."""
    return run_dns_sections(
        spark,
        get_table_path(data_dir, "probe_results"),
        scratch.create_scratch_dir(spark),
    )


@query
def dns_answer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses, names and text values in DNS answers, with the probe count for each."""
    return count_answers(load(spark, data_dir, "probe_results"))


@query
def dns_typed_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived DNS record and EDNS0 option into named fields (timers, keys, signatures, server IDs)."""
    return flatten_records(load(spark, data_dir, "probe_results"))

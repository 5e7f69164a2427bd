"""Packet loss by public IP, probe and network prefix, computed directly from downloaded result files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    regexp_replace,
    stack,
    struct,
    when,
)

from pingloom import files, scratch
from pingloom.functions.addresses import prefix16
from pingloom.functions.loss import has_packet_counts, loss_rate
from pingloom.functions.numbers import rounded_quotient
from pingloom.functions.results import PING, is_type
from pingloom.functions.text import to_display_string
from pingloom.registry import job, query
from pingloom.sinks.exports import export_text, export_tsv
from pingloom.sources.packet_lines import parse_packet_lines, read_packet_lines
from pingloom.sources.records import read_records
from pingloom.sources.tables import get_table_path

# Line templates for the text report. The braces and entries form a Python dict literal.
_REPORT_HEADER = "KEY_COUNT (before None-removal) = %d\n{"
_REPORT_ENTRY = "%s: {'packets_sent': %d, 'packets_received': %d, 'packets_lost': %d, 'loss_rate': %s},"
_REPORT_FOOTER = "}\nKEY_COUNT (after None-removal) = %d"


def sum_packets(results: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``packets_sent``, ``packets_received`` and ``loss_rate`` by key.

    Only results with both packet counts are summed; keys with no such results are kept with null metrics.
    """
    totals = results.groupBy(*keys).agg(
        F.sum(when(has_packet_counts(), col("sent"))).alias("packets_sent"),
        F.sum(when(has_packet_counts(), col("rcvd"))).alias("packets_received"),
    )
    return totals.withColumn("loss_rate", loss_rate("packets_sent", "packets_received"))


def compute_loss_by_origin(results: DataFrame) -> DataFrame:
    """Compute packets sent, received and lost, and the loss rate, per probe public IP."""
    lost = (col("packets_sent") - col("packets_received")).alias("packets_lost")
    return sum_packets(results, "origin").select(
        "origin", "packets_sent", "packets_received", lost, "loss_rate"
    )


def compute_loss_by_probe(results: DataFrame) -> DataFrame:
    """Compute ping loss per probe."""
    return sum_packets(results.filter(is_type(PING) & has_packet_counts()), "prb_id")


def compute_loss_by_prefix(results: DataFrame) -> DataFrame:
    """Compute IPv4 ping loss per /16 prefix of the public IP."""
    return sum_packets(
        results.filter(is_type(PING) & has_packet_counts() & _has_ipv4_prefix()),
        _prefix(),
    )


def format_packet_counts(results: DataFrame) -> DataFrame:
    """Format each ping as a tab-separated ``line_text`` (key, packets sent, packets received) per ``job_name``.

    ``by_probe`` includes all pings and ``by_prefix`` only IPv4 pings. Nulls are written as ``None``.
    """

    def format_line(job_name: str, key: Column) -> Column:
        text = concat_ws(
            "\t",
            *(to_display_string(value) for value in (key, col("sent"), col("rcvd")))
        )
        return struct(lit(job_name).alias("job_name"), text.alias("line_text"))

    by_probe = format_line("by_probe", col("prb_id"))
    by_prefix = format_line("by_prefix", _prefix())
    lines = when(_has_ipv4_prefix(), array(by_probe, by_prefix)).otherwise(
        array(by_probe)
    )
    return results.filter(is_type(PING)).select("line_id", inline(lines))


def _has_ipv4_prefix() -> Column:
    return (col("af") == 4) & col("origin").contains(".")


def _prefix() -> Column:
    return prefix16(col("origin")).alias("prefix")


@job
def run_loss_by_origin(
    spark: SparkSession, downloads: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Write packet loss per public IP to a new directory, optionally repartitioned into ``partitions`` files."""
    loss = compute_loss_by_origin(
        read_records(spark, downloads, "origin", "sent", "rcvd")
    )
    if partitions is not None:
        loss = loss.repartition(partitions, "origin")
    loss.write.mode("errorifexists").parquet(str(output))
    return spark.read.schema(loss.schema).parquet(str(output))


@job
def run_loss_report(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write ``loss_report``, a text report of packet loss for each public IP with packet counts.

    In filename order, the part files contain the total number of IPs, one entry per IP with
    packet counts, and the number of those entries.
    """
    has_counts = col("packets_sent").isNotNull()
    loss, metrics = scratch.materialize_with_metrics(
        compute_loss_by_origin(
            read_records(spark, downloads, "origin", "sent", "rcvd")
        ),
        keys_before=count("*"),
        keys_after=count_if(has_counts),
    )
    report = loss.filter(has_counts).withColumn(
        "loss_rate", rounded_quotient(col("packets_lost"), col("packets_sent"), 3)
    )
    export_text(_build_report_lines(report, **metrics), output, "loss_report")
    return report.withColumns(
        {
            name: lit(metrics[name]).cast("bigint")
            for name in ("keys_before", "keys_after")
        }
    )


def _build_report_lines(
    report: DataFrame, keys_before: int, keys_after: int
) -> DataFrame:
    quoted = concat(lit("'"), regexp_replace("origin", r"['\\]", r"\\$0"), lit("'"))
    rate = col("loss_rate").cast("decimal(38,3)")
    entry = format_string(
        _REPORT_ENTRY,
        to_display_string(quoted),
        "packets_sent",
        "packets_received",
        "packets_lost",
        to_display_string(rate),
    )
    header_footer = stack(
        lit(2),
        lit(0),
        lit(_REPORT_HEADER % keys_before),
        lit(2),
        lit(_REPORT_FOOTER % keys_after),
    )
    lines = report.select(lit(1).alias("section"), entry.alias("line"))
    return (
        lines.union(report.sparkSession.range(0, 1, 1, 1).select(header_footer))
        .orderBy("section", "line")
        .select("line")
    )


@job
def run_loss_by_probe(
    spark: SparkSession, downloads: str, output: str, with_rate: bool = True
) -> DataFrame:
    """Write ``loss_by_probe`` as TSV: probe, packets sent, packets received and loss rate."""
    records = read_records(spark, downloads, "prb_id", "msm_type", "sent", "rcvd")
    return _export_sums(
        compute_loss_by_probe(records), output, "loss_by_probe", with_rate
    )


@job
def run_loss_by_prefix(
    spark: SparkSession, downloads: str, output: str, with_rate: bool = True
) -> DataFrame:
    """Write ``loss_by_prefix`` as TSV: /16 prefix, packets sent, packets received and loss rate."""
    records = read_records(spark, downloads, "origin", "af", "msm_type", "sent", "rcvd")
    return _export_sums(
        compute_loss_by_prefix(records), output, "loss_by_prefix", with_rate
    )


@job
def run_packet_lines(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write each ping's packet counts as text to ``by_probe`` and ``by_prefix`` for downstream aggregation."""
    records = read_records(
        spark, downloads, "prb_id", "origin", "af", "msm_type", "sent", "rcvd"
    )
    lines = scratch.materialize(format_packet_counts(records))
    for job_name in ("by_probe", "by_prefix"):
        export_text(
            lines.filter(col("job_name") == job_name).select("line_text"),
            output,
            job_name,
        )
    return lines


@job
def run_packet_line_sums(
    spark: SparkSession, lines: str, output: str, with_rate: bool = True
) -> DataFrame:
    """Sum packet counts from TSV files by job and key, and write them to ``packet_sums``."""
    counts = parse_packet_lines(read_packet_lines(spark, lines))
    return _export_sums(
        sum_packets(counts, "job_name", "key_text"), output, "packet_sums", with_rate
    )


def _export_sums(
    totals: DataFrame, output: str, name: str, with_rate: bool
) -> DataFrame:
    totals = scratch.materialize(totals)
    export_tsv(totals if with_rate else totals.drop("loss_rate"), output, name)
    return totals


@query
def loss_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet loss per public source IP in the raw downloads."""
    output = files.join(scratch.create_scratch_dir(spark), "loss_by_origin")
    return run_loss_by_origin(spark, get_table_path(data_dir, "result_lines"), output)


@query
def loss_report_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss to three decimals per IP with packet counts, plus IP counts before and after filtering."""
    return run_loss_report(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )


@query
def loss_rate_by_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping loss per probe in the raw downloads."""
    return run_loss_by_probe(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )


@query
def loss_rate_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping loss per IPv4 /16 prefix in the raw downloads."""
    return run_loss_by_prefix(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )


@query
def map_packet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit tab-separated packet counts for each downloaded ping, keyed by probe and by /16 prefix."""
    return run_packet_lines(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )


@query
def reduce_packet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss per job and key from tab-separated packet counts, skipping malformed lines."""
    return run_packet_line_sums(
        spark,
        get_table_path(data_dir, "packet_lines"),
        scratch.create_scratch_dir(spark),
    )

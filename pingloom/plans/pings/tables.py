"""Flatten pings and their packets into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, posexplode, sort_array, when

from pingloom import scratch
from pingloom.functions.loss import loss_rate
from pingloom.functions.numbers import sorted_median
from pingloom.functions.results import (
    PING,
    first_reply_rtts,
    is_duplicate,
    is_type,
    is_valid_rtt,
    is_type_or_null,
    null_if_negative,
)
from pingloom.registry import job, query
from pingloom.sinks.exports import export_csv
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog, enrich_with_catalog
from pingloom.sources.records import read_records
from pingloom.sources.tables import load, get_table_paths

# Maps ping table columns to their headers in the CSV export.
CSV_HEADINGS = {
    "filename": "Filename",
    "measurement_id": "Measurement_ID",
    "probe_id": "Probe_ID",
    "ts": "Timestamp",
    "target": "Target",
    "loss_rate": "Loss_rate",
    "packets_sent": "Packets_sent",
    "packets_received": "Packets_received",
    "rtt_avg": "RTT_avg",
}

_REQUIRED_COLUMNS = ("msm_id", "prb_id", "ts", "msm_type", "sent", "rcvd", "rtt_avg")


def build_ping_table(
    results: DataFrame, catalog: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per ping with its target, loss rate, packet counts and mean round-trip time."""
    candidates = results.filter(is_type_or_null(PING)).select(
        id_column, "file_name", *_REQUIRED_COLUMNS
    )
    pings = enrich_with_catalog(
        candidates, catalog, spread_by=id_column, compute_once=True
    ).filter(is_type(PING))
    return pings.select(
        id_column,
        col("file_name").alias("filename"),
        col("msm_id").alias("measurement_id"),
        col("prb_id").alias("probe_id"),
        "ts",
        "target",
        loss_rate().alias("loss_rate"),
        col("sent").alias("packets_sent"),
        col("rcvd").alias("packets_received"),
        F.round(null_if_negative(col("rtt_avg")), 3).alias("rtt_avg"),
    )


def flatten_pings(results: DataFrame) -> DataFrame:
    """Select ping-level fields, replacing negative RTTs with null and adding the median packet RTT."""
    pings = results.filter(is_type(PING)).withColumn(
        "samples", sort_array(F.filter(first_reply_rtts(), is_valid_rtt))
    )
    return pings.select(
        "result_id",
        col("prb_id").alias("probe_id"),
        col("fw").alias("firmware"),
        "origin",
        "af",
        col("dup").alias("duplicates"),
        null_if_negative(col("rtt_avg")).alias("rtt_average"),
        sorted_median(col("samples")).alias("rtt_median"),
        null_if_negative(col("rtt_min")).alias("rtt_min"),
        null_if_negative(col("rtt_max")).alias("rtt_max"),
        col("sent").alias("packets_sent"),
        col("rcvd").alias("packets_received"),
        "packet_size",
        col("dst_name").alias("destination_name"),
        col("dst_addr").alias("destination_address"),
        "step",
    )


def flatten_packets(results: DataFrame) -> DataFrame:
    """Explode pings into one row per packet; a missing TTL or source address falls back to the ping's."""
    packet = col("packet")
    is_reply = is_valid_rtt(packet["rtt"])
    packets = results.filter(is_type(PING)).select(
        "result_id",
        "ttl",
        "src_addr",
        posexplode("packets").alias("packet_no", "packet"),
    )
    return packets.select(
        "result_id",
        "packet_no",
        when(is_reply, "reply")
        .when(packet["error"].isNotNull(), "error")
        .otherwise("lost")
        .alias("outcome"),
        when(is_reply, packet["rtt"]).alias("rtt"),
        packet["error"].alias("error_text"),
        is_duplicate(packet["dup"]).alias("is_duplicate"),
        when(is_reply, coalesce(packet["ttl"], "ttl")).alias("ttl"),
        coalesce(packet["srcaddr"], "src_addr").alias("source_address"),
    )


def find_busiest_probe(results: DataFrame) -> int | None:
    """Return the ID of the probe with the most results (lowest ID on ties), or None if no result has a probe ID."""
    counts = results.filter(col("prb_id").isNotNull()).groupBy("prb_id").count()
    busiest = counts.orderBy(desc("count"), "prb_id").first()
    return busiest["prb_id"] if busiest else None


@job
def run_ping_export(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    probe_id: int | None = None,
) -> DataFrame:
    """Export pings from result files to ``pings.csv``, or to ``pings.PROBE.csv`` when filtering by probe."""
    records = read_records(spark, downloads, *_REQUIRED_COLUMNS, probe_id=probe_id)
    return _export(
        build_ping_table(records, read_catalog(spark, catalog), "line_id"),
        output,
        probe_id,
    )


@job
def run_probe_ping_export(
    spark: SparkSession, archive: str, catalog: str, output: str, probe_id: int
) -> DataFrame:
    """Export one probe's pings from the full archive to ``pings.PROBE.csv``."""
    results = read_archive(spark, archive, *_REQUIRED_COLUMNS, probe_id=probe_id)
    return _export(
        build_ping_table(results, read_catalog(spark, catalog), "result_id"),
        output,
        probe_id,
    )


def _export(table: DataFrame, output: str, probe_id: int | None) -> DataFrame:
    table = scratch.materialize(table)
    file_name = "pings.csv" if probe_id is None else f"pings.{probe_id}.csv"
    export_csv(
        table.select(*CSV_HEADINGS).toDF(*CSV_HEADINGS.values()), output, file_name
    )
    return table


@query
def ping_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all newly downloaded pings to CSV and return them."""
    downloads, catalog = get_table_paths(data_dir, "result_lines", "msm_catalog")
    return run_ping_export(spark, downloads, catalog, scratch.create_scratch_dir(spark))


@query
def ping_table_for_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived pings of the probe with the most results to CSV and return them."""
    archive, catalog = get_table_paths(data_dir, "probe_results", "msm_catalog")
    results = read_archive(spark, archive, *_REQUIRED_COLUMNS)
    probe_id = find_busiest_probe(results)
    if probe_id is None:
        return build_ping_table(
            results.filter(col("prb_id").isNotNull()),
            read_catalog(spark, catalog),
            "result_id",
        )
    return run_probe_ping_export(
        spark, archive, catalog, scratch.create_scratch_dir(spark), probe_id
    )


@query
def ping_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail fields of every archived ping."""
    return flatten_pings(load(spark, data_dir, "probe_results"))


@query
def ping_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived ping packet, with its outcome."""
    return flatten_packets(load(spark, data_dir, "probe_results"))

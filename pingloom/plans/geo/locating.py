"""Enrich results and IP addresses with geolocation data."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    overlay,
    replace,
    struct,
    to_json,
    when,
)

from pingloom import scratch
from pingloom.functions.addresses import ipv6_hex
from pingloom.functions.clock import first_second
from pingloom.functions.strict_json import drop_json_key
from pingloom.operators.ranges import join_hex_ranges
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.exports import export_text
from pingloom.sources.locations import (
    parse_database_date,
    get_database_files_by_date,
    build_ipv4_index,
    get_latest_database,
    geolocate,
    read_ranges,
)
from pingloom.sources.records import read_records
from pingloom.sources.tables import load, get_table_paths

# Maps the database's eleven location columns to their keys in a record's "geo" object.
GEO_FIELDS = {
    "country_code": "cc",
    "country_name": "country",
    "region_code": "st",
    "region_name": "state",
    "city": "city",
    "postal_code": "postcode",
    "latitude": "lat",
    "longitude": "lng",
    "area_code": "areacode",
    "time_zone": "tz",
    "metro_code": "metrocode",
}


def locate_ipv6(origins: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``address_hex`` and the latest database's ``range_id`` and ``country_code`` to distinct origins."""
    hex_ranges = get_latest_database(ranges).select(
        "range_id",
        "country_code",
        ipv6_hex(col("lo_addr")).alias("lo"),
        ipv6_hex(col("hi_addr")).alias("hi"),
    )
    addresses = origins.withColumn("address_hex", ipv6_hex(col("origin")))
    return join_hex_ranges(addresses, hex_ranges, "address_hex", digits=32)


def locate_as_of(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Geolocate each result using the database closest in date, and add its country from the latest database."""
    db_dates = list(get_database_files_by_date(ranges))
    dated_ranges = ranges.withColumn("db_date", parse_database_date()).dropna(
        subset="db_date"
    )
    index = build_ipv4_index(dated_ranges, "country_code", "city", per="db_date")
    latest_index = index.filter(col("db_date").isin(db_dates[-1:])).drop(
        "db_date", "city"
    )
    geolocated = geolocate(
        results.withColumn("db_date", _closest_date(col("ts"), db_dates)),
        index,
        "origin",
        "result_id",
        "db_date",
    )
    return geolocate(
        geolocated,
        latest_index.withColumnRenamed("country_code", "latest_country_code"),
        "origin",
        "result_id",
    )


def _closest_date(epoch_seconds: Column, dates: Sequence[date]) -> Column:
    """Return the date closest to the timestamp's UTC date, or the later one on ties. ``dates`` must be ascending."""
    closest = when(epoch_seconds.isNull(), lit(None).cast("date"))
    for earlier, later in pairwise(dates):
        midpoint = later - timedelta(days=(later - earlier).days // 2)
        closest = closest.when(epoch_seconds < first_second(lit(midpoint)), earlier)
    return closest.otherwise(dates[-1] if dates else None)


def enrich_records(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each record's location from the latest database, as columns and as a trailing ``geo`` key in its JSON.

    ``geo`` omits null fields and replaces any existing ``geo`` key. Line breaks are removed;
    the rest of the JSON text is unchanged.
    """
    geo_json = to_json(struct(*GEO_FIELDS.values()), {"ignoreNullFields": "true"})
    database = (
        get_latest_database(ranges, required=True)
        .withColumnsRenamed(GEO_FIELDS)
        .withColumn("geo", geo_json)
    )
    geo_cols = ["range_id", *GEO_FIELDS.values()]
    without_geo = records.withColumn("record_text", drop_json_key("record_text", "geo"))
    geolocated = geolocate(
        without_geo, build_ipv4_index(database, *geo_cols, "geo"), "origin", "line_id"
    )

    record = col("record_text")
    geo_key = when(record.rlike(r"\A\{\s*\}"), '"geo":').otherwise(',"geo":')
    enriched_json = overlay(
        record, concat(geo_key, coalesce("geo", lit("{}")), lit("}")), length(record)
    )
    json_line = replace(replace(enriched_json, lit("\n")), lit("\r"))
    return geolocated.select(
        "line_id", "origin", *geo_cols, json_line.alias("record_text")
    )


@job
def run_geo_enrichment(
    spark: SparkSession, downloads: str, ranges: str, output: str
) -> DataFrame:
    """Write every whole record with its location to ``located_records`` and ``located_records.json``."""
    records = read_records(spark, downloads, "origin", "record_text")
    geolocated = write_dataset(
        enrich_records(records, read_ranges(spark, ranges)), output, "located_records"
    )
    export_text(geolocated.select("record_text"), output, "located_records.json")
    return geolocated.drop("record_text")


@query
def geo_enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each downloaded record's public IP address using the latest database."""
    downloads, ranges = get_table_paths(data_dir, "result_lines", "geo_ranges")
    return run_geo_enrichment(
        spark, downloads, ranges, scratch.create_scratch_dir(spark)
    )


@query
def geo_nearest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived result's location in the database closest in date, and its country in the latest one."""
    geolocated = locate_as_of(
        load(spark, data_dir, "probe_results"), load(spark, data_dir, "geo_ranges")
    )
    return geolocated.select(
        "result_id", "db_date", "country_code", "city", "latest_country_code"
    )


@query
def geo_locate_ipv6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country of every IPv6 origin in the archive, regardless of address notation."""
    ipv6_results = load(spark, data_dir, "probe_results").filter(
        col("origin").contains(":")
    )
    origins = ipv6_results.groupBy("origin").agg(count("*").alias("results"))
    geolocated = locate_ipv6(origins, load(spark, data_dir, "geo_ranges6"))
    return geolocated.select(
        "origin", "address_hex", "results", "range_id", "country_code"
    )

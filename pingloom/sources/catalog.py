"""The measurement catalog and the JSON summary dictionaries it is built from."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from pingloom import files
from pingloom.functions.strict_json import convert_marked_value, parse_object_entries
from pingloom.functions.text import parse_unsigned_integer
from pingloom.operators.joins import lookup
from pingloom.operators.ranking import keep_max_by
from pingloom.operators.sizing import can_broadcast
from pingloom.session import create_empty_df
from pingloom.sources.dictionaries import read_dictionaries
from pingloom.sources.schemas import MEASUREMENT_SUMMARY, TABLE_SCHEMAS
from pingloom.sources.tables import is_table, read_table

UNKNOWN_TYPE = "unknown"


def read_catalog(spark: SparkSession, path: str | None) -> DataFrame:
    """Read one row per measurement from a table or from JSON summary dictionaries.

    Returns an empty DataFrame if the catalog does not exist yet.
    """
    if path is None or not files.exists(spark, path):
        logging.getLogger(__name__).warning(
            "No catalog at %s; going on with an empty one", path
        )
        return create_empty_df(spark, TABLE_SCHEMAS["msm_catalog"])
    if is_table(path):
        return read_table(spark, path, "msm_catalog")
    return get_latest_summaries(read_summary_files(spark, path)).drop("file_id")


def read_summary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read summary dictionaries from a table or a JSON file, directory or glob. Large files are split into parts."""
    if is_table(path):
        return read_table(spark, path, "summary_files").withColumn("part", lit(0))
    return (
        read_dictionaries(spark, path)
        .drop("piece")
        .withColumn("file_id", xxhash64("source"))
    )


def get_latest_summaries(summary_files: DataFrame) -> DataFrame:
    """Return each measurement's most recently saved summary as a catalog row, with its ``file_id``.

    Only dictionary members with a numeric key and an object value are considered.
    """
    members = summary_files.select(
        "file_id", "saved_at", "part", posexplode(parse_object_entries("body"))
    )
    object_members = members.select("*", "col.*").filter(col("value").startswith("{"))
    entries = object_members.withColumn(
        "msm_id", parse_unsigned_integer(col("key"))
    ).dropna(subset="msm_id")
    latest_df = keep_max_by(
        entries,
        ["msm_id"],
        struct("saved_at", "file_id", "part", "pos"),
        ["value", "file_id"],
    )
    return latest_df.withColumn(
        "summary", convert_marked_value("value", MEASUREMENT_SUMMARY)
    ).select("msm_id", "summary.*", "file_id")


def enrich_with_catalog(
    results: DataFrame,
    catalog: DataFrame,
    spread_by: Column | str = "result_id",
    compute_once: bool = False,
) -> DataFrame:
    """Add each result's ``target``, and fill in a missing ``msm_type`` from its measurement.

    ``compute_once`` is for results that come from the parser; see :func:`pingloom.operators.joins.lookup`.
    """
    enriched_df = lookup(
        results,
        _select_type_and_target(catalog),
        ["msm_id"],
        spread_by,
        compute_once=compute_once,
    )
    return enriched_df.withColumn("msm_type", coalesce("msm_type", "listed_type")).drop(
        "listed_type"
    )


def count_with_catalog(
    results: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Apply :func:`enrich_with_catalog` to results that will only be counted by the given columns.

    Each output row has a partial count in ``results``. If the catalog is too large to broadcast, rows
    are pre-aggregated so that the join shuffles counts instead of individual results.
    """
    group_cols = list(dict.fromkeys(["msm_id", "msm_type", *columns]))
    if can_broadcast(_select_type_and_target(catalog)):
        counts_df = results.select(*group_cols, lit(1).alias("results"))
    else:
        counts_df = results.groupBy(*group_cols).agg(count("*").alias("results"))
    return enrich_with_catalog(
        counts_df, catalog, spread_by=struct(*group_cols), compute_once=True
    )


def file_name_msm_type() -> Column:
    """Return the measurement type used in file names."""
    return coalesce(col("msm_kind.name"), lit(UNKNOWN_TYPE))


def _select_type_and_target(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "msm_id",
        col("msm_kind.name").alias("listed_type"),
        col("dst_name").alias("target"),
    )

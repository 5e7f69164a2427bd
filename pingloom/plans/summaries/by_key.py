"""Summarise results by one or two attributes.

A skewed key such as ``packets_sent`` has nearly every origin under one value, so exports are chunked into one row per
key and ``piece``. Each chunk repeats the key's counts and holds the next ``piece_values`` sorted origins and targets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count_if, inline, lit, struct

from pingloom import scratch
from pingloom.functions.text import KEY_SEPARATOR, to_display_string
from pingloom.operators.sizing import spread
from pingloom.plans.summaries.attributes import ATTRIBUTES, attribute
from pingloom.plans.summaries.facets import (
    ORIGIN,
    VALUES_PER_CHUNK,
    TARGET,
    TYPE,
    TYPE_COUNTS,
    split_into_chunks,
    merge_chunks,
    build_long_summary,
    get_source_columns,
    type_name,
)
from pingloom.plans.summaries.saved import SUMMARY_JSON
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.exports import export_csv, export_json
from pingloom.sources.catalog import read_catalog, enrich_with_catalog
from pingloom.sources.records import read_records
from pingloom.sources.tables import load, get_table_path

SUMMARY_CSV = "summary.csv"
SUMMARY_FACETS = "summary_facets"

_ALL_FACETS = (TARGET, ORIGIN)


def summarise_by_each_attribute(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute summary counts for all nine attributes in a single pass, with each key cast to a string."""
    key_structs = (
        struct(
            lit(attr.name).alias("attribute"),
            attr.column().cast("string").alias("key_text"),
        )
        for attr in ATTRIBUTES
    )
    facet = col("facet")
    value = col("facet_value")
    exploded = enrich_with_catalog(results, catalog).select(
        type_name().alias(TYPE), *_ALL_FACETS, inline(array(*key_structs))
    )
    # Every result has exactly one origin row, even if its origin is null, so count types on those rows.
    value_counts = (
        exploded.unpivot(
            ["attribute", "key_text", TYPE], list(_ALL_FACETS), "facet", "facet_value"
        )
        .groupBy("attribute", "key_text", facet, value)
        .agg(
            *(
                count_if((facet == ORIGIN) & (col(TYPE) == name)).alias(name)
                for name in TYPE_COUNTS
            )
        )
    )
    return value_counts.groupBy("attribute", "key_text").agg(
        *(F.sum(name).alias(name) for name in TYPE_COUNTS),
        *(
            count_if((facet == name) & value.isNotNull()).alias(f"num_{name}s")
            for name in (ORIGIN, TARGET)
        ),
    )


def _read_long_summary(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    keys: Sequence[str],
    facets: Sequence[str],
    probe_id: int | None,
) -> DataFrame:
    columns_to_parse = (
        column for column in get_source_columns(keys, facets) if column != "file_name"
    )
    records = read_records(spark, downloads, *columns_to_parse, probe_id=probe_id)
    return build_long_summary(records, read_catalog(spark, catalog), keys, facets)


def _export(counts: DataFrame, output: str, piece_values: int) -> DataFrame:
    chunks = split_into_chunks(counts, _ALL_FACETS, piece_values)
    export_json(chunks.drop("targets_list", "origins_list"), output, SUMMARY_JSON)
    flat_chunks = chunks.drop("targets", "origins")
    export_csv(flat_chunks, output, SUMMARY_CSV)
    return flat_chunks


@job
def run_probe_summary(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    probe_id: int | None = None,
    piece_values: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Write each probe's counts by type, target and origin to ``summary.json`` and ``summary.csv``."""
    return _export(
        _read_long_summary(
            spark, downloads, catalog, ["probe_id"], _ALL_FACETS, probe_id
        ),
        output,
        piece_values,
    )


@job
def run_attribute_summary(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    key: str,
    probe_id: int | None = None,
    piece_values: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Write the summary by any one attribute to ``summary.json``, ``summary.csv`` and ``summary_facets``.

    The last is the long form, as Parquet.
    """
    counts = _read_long_summary(
        spark, downloads, catalog, [attribute(key).name], _ALL_FACETS, probe_id
    )
    return _export(write_dataset(counts, output, SUMMARY_FACETS), output, piece_values)


@job
def run_compound_summary(
    spark: SparkSession,
    downloads: str,
    catalog: str,
    output: str,
    first: str = "probe_id",
    second: str = "target",
    probe_id: int | None = None,
    piece_values: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Write the counts by type and origin per pair of two attributes to ``summary.json`` and ``summary.csv``."""
    key_parts = [attribute(first).name, attribute(second).name]
    keys = list(dict.fromkeys(key_parts))
    key_text = concat_ws(
        KEY_SEPARATOR, *(to_display_string(col(part)) for part in key_parts)
    )
    long_summary = _read_long_summary(
        spark, downloads, catalog, keys, [ORIGIN], probe_id
    )
    chunks = split_into_chunks(long_summary, [ORIGIN], piece_values).withColumn(
        "key_text", key_text
    )
    export_json(chunks.drop("origins_list"), output, SUMMARY_JSON)
    value_columns = (*TYPE_COUNTS, "num_origins", "origins_list", "piece", "pieces")
    export_csv(
        chunks.select(
            col("key_text").alias(KEY_SEPARATOR.join(key_parts)), *keys, *value_columns
        ),
        output,
        SUMMARY_CSV,
    )
    return chunks.select(*keys, "key_text", *value_columns)


def _folders(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        get_table_path(data_dir, "result_lines"),
        get_table_path(data_dir, "msm_catalog"),
        scratch.create_scratch_dir(spark),
    )


@query
def probe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each probe's newly downloaded results by type, and list the targets and public addresses seen."""
    return merge_chunks(run_probe_summary(spark, *_folders(spark, data_dir)))


@query
def probe_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly downloaded results by type per probe and target, and list the public addresses used."""
    return merge_chunks(
        run_compound_summary(spark, *_folders(spark, data_dir), "probe_id", "target")
    )


@query
def compound_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise newly downloaded results per probe and second, for use as input to the timing analysis."""
    summary = run_compound_summary(
        spark, *_folders(spark, data_dir), "probe_id", "timestamp"
    )
    return merge_chunks(summary).withColumnRenamed("timestamp", "ts")


@query
def summary_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived results by type, plus distinct origins and targets, for each value of the nine attributes."""
    results = spread(load(spark, data_dir, "probe_results"), "result_id")
    return summarise_by_each_attribute(results, load(spark, data_dir, "msm_catalog"))

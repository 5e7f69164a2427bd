"""Read saved summaries: JSON Lines written by the summary jobs, or external single-dictionary JSON files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bool_and,
    col,
    concat,
    count,
    create_map,
    explode_outer,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    nullif,
    posexplode_outer,
    raise_error,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pingloom import files, scratch
from pingloom.functions.results import MAIN_TYPES
from pingloom.functions.strict_json import parse_object_entries
from pingloom.functions.text import NULL_TEXT
from pingloom.operators.joins import lookup
from pingloom.operators.ranking import keep_max_by
from pingloom.plans.summaries.attributes import attribute
from pingloom.plans.summaries.facets import (
    ORIGIN,
    VALUES_PER_CHUNK,
    TARGET,
    TYPE,
    TYPE_COUNTS,
    split_into_chunks,
)
from pingloom.registry import job
from pingloom.session import create_empty_df
from pingloom.sinks.datasets import write_and_count
from pingloom.sinks.exports import export_json
from pingloom.sources.dictionaries import read_dictionaries
from pingloom.sources.listing import list_files

SUMMARY_JSON = "summary.json"
# Maximum origin and target entries per row. Dictionary values with more are split into chunks on read.
ENTRIES_PER_ROW = 256

_POSITION_COLUMNS = ("source", "part", "piece")


def read_summary(
    spark: SparkSession, path: str, *attributes: str, needs: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Read one row of counts per key from a JSON Lines summary. ``path`` may be a glob."""
    return (
        read_summary_chunks(spark, path, *attributes, needs=needs)
        .filter(col("piece") == 0)
        .drop("origins", "targets")
    )


def read_summary_chunks(
    spark: SparkSession, path: str, *attributes: str, needs: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Read all chunks of a saved summary with the given key attributes. A missing ``piece`` defaults to 0.

    The read fails if a line lacks one of these attributes or a required field listed in ``needs``.
    """
    required_fields = [*(attribute(name).name for name in attributes), *needs]
    missing_fields = array_except(lit(required_fields), json_object_keys("value"))
    error_message = concat(
        lit(f"The summary {path} lacks "), array_join(missing_fields, ", ")
    )
    validated_json = when(
        size(missing_fields) > 0, raise_error(error_message)
    ).otherwise(col("value"))
    lines = spark.read.text(str(path)).filter(col("value").rlike(r"\S"))
    schema = f"key_text string, {_build_member_schema(attributes)}, num_origins bigint, piece bigint"
    return lines.select(
        inline(array(from_json(validated_json, schema, {"mode": "FAILFAST"})))
    ).fillna(0, "piece")


def explode_origin_counts(chunks: DataFrame) -> DataFrame:
    """Explode to one ``results`` count per key and ``origin``. A key without origins gets a null origin and 0."""
    origin_chunks = chunks.filter((col("piece") == 0) | (size("origins") > 0))
    per_origin = origin_chunks.select(
        "*", explode_outer("origins").alias("origin", "results")
    )
    return per_origin.drop("origins", "targets", "piece").fillna(0, "results")


def parse_dictionary_counts(
    parts: DataFrame, attributes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse dictionaries mapping key text to counts. Return the long-format summary and each malformed ``source``.

    A single attribute is parsed from the key text; multiple attributes are read from the fields of the same name.
    Duplicate keys within a file keep their last value. Counts are summed across files.
    """
    members = when(
        parse_object_entries("body").isNotNull(),
        map_entries(from_json("body", "map<string, string>")),
    )
    schema = f"{_build_member_schema(attributes)}, misfit string"
    counts = from_json("col.value", schema, {"columnNameOfCorruptRecord": "misfit"})
    entries, metrics = scratch.materialize_with_metrics(
        parts.select(*_POSITION_COLUMNS, members.alias("members"))
        .select(
            *_POSITION_COLUMNS,
            isnotnull("members").alias("is_object"),
            posexplode_outer("members"),
        )
        .select(
            *_POSITION_COLUMNS,
            "pos",
            "is_object",
            col("col.key").alias("key_text"),
            counts.alias("counts"),
        ),
        pieces=count("piece"),
    )
    is_valid = (
        col("is_object")
        & isnull("counts.misfit")
        & (isnull("key_text") == isnull("counts"))
    )
    file_stats = scratch.materialize(
        entries.groupBy("source").agg(
            count("*").alias("count"), bool_and(is_valid).alias("is_sound")
        )
    )
    malformed_sources = file_stats.filter(~col("is_sound")).select("source")
    keyed_entries = entries.dropna(subset="key_text")
    valid_entries = lookup(
        keyed_entries,
        malformed_sources,
        ["source"],
        struct(*_POSITION_COLUMNS),
        "anti",
        key_counts=file_stats,
    )

    keys = [attribute(name) for name in attributes]
    if metrics["pieces"]:
        wide_summary = _keep_last_chunked_values(
            valid_entries, [key.name for key in keys]
        )
    else:
        wide_summary = _keep_last_values(valid_entries, "counts").select(
            "key_text", "counts.*"
        )
    if len(keys) == 1:
        wide_summary = wide_summary.withColumn(
            keys[0].name, nullif("key_text", lit(NULL_TEXT)).try_cast(keys[0].sql_type)
        )
    counts_by_type = create_map(
        *(column for name in TYPE_COUNTS for column in (lit(name), zeroifnull(name)))
    )
    facets = [
        _build_facet_rows(TYPE, counts_by_type),
        *(_build_facet_rows(name, col(f"{name}s")) for name in (ORIGIN, TARGET)),
    ]
    key_columns = ["key_text", *(key.name for key in keys)]
    long_summary = wide_summary.select(
        *key_columns, inline(flatten(array_compact(array(*facets))))
    )
    return (
        long_summary.groupBy(*key_columns, "facet", "facet_value").agg(
            F.sum("results").alias("results")
        ),
        malformed_sources,
    )


@job
def run_summary_import(
    spark: SparkSession,
    dictionaries: str,
    output: str,
    keys: Sequence[str],
    piece_values: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Rewrite summaries that were saved as one JSON dictionary, however large, to the lines of ``summary.json``.

    A missing, empty or unreadable file counts as an empty dictionary, and is listed in ``unreadable_dictionaries``.
    """
    if matched_paths := files.glob(spark, dictionaries):
        parts = read_dictionaries(spark, dictionaries, ENTRIES_PER_ROW)
        empty_or_missing = (
            list_files(spark, matched_paths)
            .filter(col("size_bytes") == 0)
            .select("file_path", lit("empty"))
        )
    else:
        parts = create_empty_df(
            spark, "source string, part bigint, piece bigint, body string"
        )
        empty_or_missing = spark.range(1, numPartitions=1).select(
            lit(str(dictionaries)), lit("missing")
        )
    counts, malformed_sources = parse_dictionary_counts(parts, keys)
    skipped_files = malformed_sources.withColumn("problem", lit("unreadable")).union(
        empty_or_missing
    )
    if skipped_count := write_and_count(
        skipped_files, output, "unreadable_dictionaries"
    ):
        logging.getLogger(__name__).warning(
            "%d files hold no summary; see unreadable_dictionaries", skipped_count
        )
    chunks = split_into_chunks(counts, [TARGET, ORIGIN], piece_values)
    export_json(chunks.drop("targets_list", "origins_list"), output, SUMMARY_JSON)
    scratch.release(chunks)
    return read_summary_chunks(spark, files.join(output, SUMMARY_JSON), *keys)


def _keep_last_values(entries: DataFrame, *columns: str) -> DataFrame:
    return keep_max_by(entries, ["source", "key_text"], struct("part", "pos"), columns)


def _keep_last_chunked_values(
    entries: DataFrame, key_names: Sequence[str]
) -> DataFrame:
    """Return the ``key_text`` and counts of each key's last value per file, with one row per chunk if chunked.

    A chunked value is reduced to one narrow row for deduplication; its key attributes are then joined to all its chunks.
    """
    chunks = entries.filter(col("piece").isNotNull())
    key = struct(*(F.max(col("counts")[name]).alias(name) for name in key_names))
    chunk_metadata = chunks.groupBy("source", "part", "pos", "key_text").agg(
        count("*").alias("count"), key.alias("key")
    )
    candidates = entries.filter(col("piece").isNull()).unionByName(
        chunk_metadata, allowMissingColumns=True
    )
    latest = scratch.materialize(
        _keep_last_values(candidates, "part", "count", "key", "counts")
    )
    latest_metadata = scratch.materialize(
        latest.filter(col("count").isNotNull()).select("source", "part", "count", "key")
    )
    latest_chunks = lookup(
        chunks,
        latest_metadata,
        ["source", "part"],
        "piece",
        "inner",
        key_counts=latest_metadata,
    )
    keyed_chunks = latest_chunks.select("key_text", "key", "counts.*").withColumns(
        {name: col("key")[name] for name in key_names}
    )
    return (
        latest.filter(col("count").isNull())
        .select("key_text", "counts.*")
        .unionByName(keyed_chunks.drop("key"))
    )


def _build_facet_rows(facet: str, counts: Column) -> Column:
    rows = transform(
        map_entries(counts), lambda entry: struct(lit(facet), entry.key, entry.value)
    )
    return rows.cast("array<struct<facet string, facet_value string, results bigint>>")


def _build_member_schema(attributes: Sequence[str]) -> str:
    key_fields = (f"{key.name} {key.sql_type}" for key in map(attribute, attributes))
    count_fields = (f"{name} bigint" for name in TYPE_COUNTS)
    return ", ".join(
        [
            *key_fields,
            *count_fields,
            "origins map<string, bigint>",
            "targets map<string, bigint>",
        ]
    )

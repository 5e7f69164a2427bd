"""Long and wide summary formats.

The long format has one row per key, facet (type, origin or target) and value, with its count in
``results``. Row size is bounded, and two summaries can be merged by summing their counts. The wide format has
one row per key for readability. It is split into chunks for export so that its row size is bounded too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from pingloom import scratch
from pingloom.functions.results import MAIN_TYPES
from pingloom.functions.text import LIST_SEPARATOR
from pingloom.operators.joins import join_on, lookup
from pingloom.operators.ranking import with_group_positions
from pingloom.plans.summaries.attributes import attribute
from pingloom.sources.catalog import count_with_catalog

TYPE, ORIGIN, TARGET = "type", "origin", "target"
TYPE_COUNTS = (*MAIN_TYPES, "other")
# Maximum number of values per facet in one chunk.
VALUES_PER_CHUNK = 100_000


def type_name() -> Column:
    """Map a result's measurement type to its category in ``TYPE_COUNTS``."""
    return when(col("msm_type").isin(*MAIN_TYPES), col("msm_type")).otherwise("other")


def count_facets(
    result_counts: DataFrame, keys: Sequence[str], facets: Sequence[str]
) -> DataFrame:
    """Roll up pre-aggregated counts into a long-format summary by type and the given facets, skipping null values."""
    facet_columns = {TYPE: type_name()} | {facet: col(facet) for facet in facets}
    facet_structs = (
        struct(lit(facet).alias("facet"), value.alias("facet_value"))
        for facet, value in facet_columns.items()
    )
    return (
        result_counts.select(*keys, "results", inline(array(*facet_structs)))
        .filter(col("facet_value").isNotNull())
        .groupBy(*keys, "facet", "facet_value")
        .agg(F.sum("results").alias("results"))
    )


def pivot_facets(counts: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Pivot to one row per key, with counts by type and three columns per facet.

    For origins these are ``num_origins``, the ``origins`` map of result counts per origin, and the sorted
    ``origins_list``. Spark builds the map and the list only if they are selected.
    """
    facet = col("facet")
    value = col("facet_value")
    results = col("results")
    aggregates = [
        F.sum(when((facet == TYPE) & (value == name), results).otherwise(0)).alias(name)
        for name in TYPE_COUNTS
    ]
    for name in facets:
        entries = sort_array(collect_list(when(facet == name, struct(value, results))))
        aggregates += [
            count_if(facet == name).alias(f"num_{name}s"),
            array_join(entries["facet_value"], LIST_SEPARATOR).alias(f"{name}s_list"),
            map_from_entries(entries).alias(f"{name}s"),
        ]
    return counts.groupBy(*_get_key_columns(counts)).agg(*aggregates)


def split_into_chunks(
    counts: DataFrame, facets: Sequence[str], chunk_size: int = VALUES_PER_CHUNK
) -> DataFrame:
    """Materialize the wide-format summary with each key split into ``pieces`` chunks, indexed by ``piece`` from 0.

    Each chunk repeats its key's counts and holds the next ``chunk_size`` values of each facet in code-point order.
    """
    if chunk_size < 1:
        raise ValueError(f"A piece must hold at least 1 value, not {chunk_size}")
    keys = _get_key_columns(counts)
    is_selected_facet = col("facet").isin(*facets)
    materialized, metrics = scratch.materialize_with_metrics(
        counts, values=count_if(is_selected_facet)
    )
    single_chunk_columns = {
        "piece": lit(0).cast("bigint"),
        "pieces": lit(1).cast("bigint"),
    }
    if metrics["values"] <= chunk_size:
        chunks = scratch.materialize(
            pivot_facets(materialized, facets).withColumns(single_chunk_columns)
        )
        scratch.release(materialized)
        return chunks

    count_columns = [*TYPE_COUNTS, *(f"num_{name}s" for name in facets)]
    facet_sizes = [col(f"num_{name}s") for name in facets]
    oversized_keys = scratch.materialize(
        pivot_facets(materialized, facets)
        .select(*keys, *count_columns, sum(facet_sizes).alias("count"))
        .withColumn("pieces", ceil(array_max(array(*facet_sizes)) / chunk_size))
        .filter(col("pieces") > 1)
    )
    oversized_key_rows, remaining_rows = (
        lookup(
            materialized,
            oversized_keys.select(*keys),
            keys,
            "facet_value",
            how,
            nulls_match=True,
            key_counts=oversized_keys,
        )
        for how in ("left_semi", "left_anti")
    )
    facet_values = scratch.materialize(oversized_key_rows.filter(is_selected_facet))
    numbered = with_group_positions(facet_values, [*keys, "facet"], ["facet_value"])
    pivoted = pivot_facets(
        numbered.select(*counts.columns, expr(f"position div {chunk_size} AS piece")),
        facets,
    )
    oversized_key_chunks = join_on(
        pivoted.drop(*count_columns),
        oversized_keys.drop("count"),
        keys,
        nulls_match=True,
    )
    chunks = scratch.materialize(
        pivot_facets(remaining_rows, facets)
        .withColumns(single_chunk_columns)
        .unionByName(oversized_key_chunks)
    )
    scratch.release(materialized, oversized_keys, facet_values, numbered)
    return chunks


def merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge chunks back into one row per key. The input must have no map columns; the merged lists are unbounded."""
    list_columns = [column for column in chunks.columns if column.endswith("_list")]
    group_columns = [
        column
        for column in chunks.columns
        if column not in (*list_columns, "piece", "pieces")
    ]

    def concat_lists(name: str) -> Column:
        # A facet with fewer values than another has empty trailing chunks. Only those can be empty, so skip them.
        chunk_entry = when(
            (col("piece") == 0) | (col(name) != ""), struct("piece", name)
        )
        return array_join(
            sort_array(collect_list(chunk_entry))[name], LIST_SEPARATOR
        ).alias(name)

    merged = (
        chunks.filter(col("pieces") > 1)
        .groupBy(*group_columns)
        .agg(*map(concat_lists, list_columns))
    )
    return chunks.filter(col("pieces") == 1).drop("piece", "pieces").unionByName(merged)


def build_long_summary(
    results: DataFrame,
    catalog: DataFrame,
    attributes: Sequence[str],
    facets: Sequence[str],
) -> DataFrame:
    """Build a long-format summary of results grouped by the named attributes."""
    keys = {key.name: key.column() for key in map(attribute, attributes)}
    result_counts = count_with_catalog(
        results, catalog, *get_source_columns(attributes, facets)
    )
    return count_facets(result_counts.withColumns(keys), list(keys), facets)


def build_wide_summary(
    results: DataFrame,
    catalog: DataFrame,
    attributes: Sequence[str],
    facets: Sequence[str],
) -> DataFrame:
    """Build a wide-format summary of results grouped by the named attributes."""
    return pivot_facets(
        build_long_summary(results, catalog, attributes, facets), facets
    )


def get_source_columns(attributes: Sequence[str], facets: Sequence[str]) -> list[str]:
    """Return the input columns required to compute a summary."""
    columns = [
        "msm_id",
        "msm_type",
        *(column for name in attributes for column in attribute(name).sources),
    ]
    return list(dict.fromkeys([*columns, ORIGIN] if ORIGIN in facets else columns))


def _get_key_columns(counts: DataFrame) -> list[str]:
    return [
        column
        for column in counts.columns
        if column not in ("facet", "facet_value", "results")
    ]

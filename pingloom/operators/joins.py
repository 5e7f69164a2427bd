"""Joins that handle key skew on the left side."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pingloom.operators.sizing import can_broadcast
from pingloom.scratch import materialize, materialize_with_metrics

# A key with more rows than this is hot, and is salted into buckets of about this size.
ROWS_PER_SALT_BUCKET = 500_000
# The hot key list is broadcast, so only the most frequent keys are kept; AQE handles any remaining skew.
MAX_HOT_KEYS = 100_000
# Streaming keys cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16
# Salt buckets per group when joining group aggregates back to the input rows.
GROUP_SALT_BUCKETS = 4096

_SALT, _SLICES = "_salt", "_slices"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns and an optional extra condition, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    ).drop(*right_keys.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    key_counts: DataFrame | None = None,
    broadcast_bytes: int = 0,
    compute_once: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key (inner, left, semi or anti join).

    ``table`` is broadcast if it fits within the broadcast threshold or ``broadcast_bytes``. Otherwise hot keys
    are detected by counting ``rows`` per key, unless ``key_counts`` already provides each key's ``count``.
    Hot keys are salted on ``spread_by``, a column that varies within a key, and their lookup rows are
    replicated to each salt bucket. Other keys are not replicated.

    Counting scans ``rows`` a second time. That is a single-column read for a materialized table, but a full
    recomputation for parsed text. Set ``compute_once`` to materialize ``rows`` first, in which case it
    should contain only the required columns.
    """
    if can_broadcast(table, broadcast_bytes):
        return join_on(rows, broadcast(table), keys, how, where, nulls_match)
    if rows.isStreaming:
        rows, table = (
            side.withColumn(_SLICES, lit(STREAM_SALT_BUCKETS)) for side in (rows, table)
        )
    else:
        rows = materialize(rows) if compute_once else rows
        counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
        hot_key_counts = (
            counts.filter(col("count") > ROWS_PER_SALT_BUCKET)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        num_buckets = (
            ceil(col("count") / ROWS_PER_SALT_BUCKET).cast("int").alias(_SLICES)
        )
        hot_keys, metrics = materialize_with_metrics(
            hot_key_counts.select(*keys, num_buckets), keys=count("*")
        )
        if not metrics["keys"]:
            return join_on(rows, table, keys, how, where, nulls_match)
        rows, table = (
            join_on(side, broadcast(hot_keys), keys, "left", nulls_match=True).fillna(
                1, _SLICES
            )
            for side in (rows, table)
        )
    replicated = table.withColumn(
        _SALT, explode(sequence(lit(0), col(_SLICES) - 1))
    ).drop(_SLICES)
    salted = rows.withColumn(_SALT, salt(spread_by, col(_SLICES))).drop(_SLICES)
    return join_on(salted, replicated, [*keys, _SALT], how, where, nulls_match).drop(
        _SALT
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    aggregates: Mapping[str, tuple[Callable[..., Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without shuffling a group into one task.

    Each aggregate is ``(function, value)``, where the function can merge its own partial results:
    sum, min or max. If the input is small enough, the aggregates are broadcast. Otherwise groups are
    pre-aggregated by salt bucket, a window merges up to ``GROUP_SALT_BUCKETS`` partial results per group,
    and the result is joined back on the salted key. ``rows`` is read twice, so it should be materialized.
    """
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    ]
    if can_broadcast(rows):
        return join_on(
            rows, broadcast(rows.groupBy(*keys).agg(*agg_exprs)), keys, nulls_match=True
        )
    salted = rows.withColumn(_SALT, salt(spread_by, GROUP_SALT_BUCKETS))
    partial_aggs = salted.groupBy(*keys, _SALT).agg(*agg_exprs)
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return join_on(salted, final_aggs, [*keys, _SALT], nulls_match=True).drop(_SALT)


def salt(spread_by: Column | str, num_buckets: Column | int) -> Column:
    """Return a deterministic salt in ``[0, num_buckets)``, so a retried task assigns rows to the same buckets."""
    return pmod(xxhash64(spread_by), lit(num_buckets)).cast("int")

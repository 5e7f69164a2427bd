"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    percentile,
    percentile_approx,
    raise_error,
    when,
)

from pingloom.operators.joins import join_on, lookup
from pingloom.scratch import materialize, materialize_with_metrics

# Spark's exact percentile holds a group's values in memory, so larger groups use rank-based selection instead.
MAX_IN_MEMORY_VALUES = 50_000

_SKETCH_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 2 / _SKETCH_ACCURACY


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    max_in_memory: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Group by ``keys`` and compute the named, linearly interpolated quantiles along with any other aggregates.

    Null values are ignored, and null keys form their own groups.
    """
    sizes = df.groupBy(*keys).agg(F.count(value_col).alias("_size"))
    large_groups, metrics = materialize_with_metrics(
        sizes.filter(col("_size") > max_in_memory), groups=F.count("*")
    )

    def aggregate_in_memory(input_df: DataFrame, values: Column) -> DataFrame:
        grouped = input_df.groupBy(*keys).agg(
            *aggregates, percentile(values, list(probabilities.values())).alias("_held")
        )
        return grouped.withColumns(
            {name: get("_held", index) for index, name in enumerate(probabilities)}
        ).drop("_held")

    if not metrics["groups"]:
        return aggregate_in_memory(df, col(value_col))
    flagged = lookup(df, large_groups, keys, spread_by=value_col, nulls_match=True)
    is_large = col("_size").isNotNull()
    large_group_quantiles = _select_quantiles_by_rank(
        flagged.filter(is_large & col(value_col).isNotNull()),
        keys,
        value_col,
        list(probabilities.values()),
    )
    joined = join_on(
        aggregate_in_memory(flagged, when(~is_large, col(value_col))),
        large_group_quantiles,
        keys,
        "left",
        nulls_match=True,
    )
    quantile_exprs = {
        name: coalesce(name, get("_selected", index))
        for index, name in enumerate(probabilities)
    }
    return joined.withColumns(quantile_exprs).drop("_selected")


def interpolate_quantile(
    probability: float,
    low: Column,
    high: Column,
    count: Column,
    cumulative: Column,
    total: Column,
) -> Column:
    """Return an aggregate expression that interpolates a quantile from sorted bins with cumulative counts.

    Each bin holds ``count`` values from ``low`` to ``high``. The two ranks used for interpolation
    must each fall in a bin of identical values or on a bin boundary.
    """
    position = (total - 1) * probability

    def get_value_at(rank: Column) -> Column:
        first_rank = cumulative - count
        last_rank = cumulative - 1
        rank_error = raise_error(
            lit("A quantile's rank lies inside a cell of unequal values")
        )
        value = (
            when((rank == first_rank) | (low == high), low)
            .when(rank == last_rank, high)
            .otherwise(rank_error)
        )
        return F.max(when(rank.between(first_rank, last_rank), value))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _select_quantiles_by_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles in two passes, without shuffling a whole group into one task.

    The first pass uses a mergeable sketch to bound each quantile by an interval whose width in rank
    is a few ten-thousandths of the group size. The second pass counts each distinct value inside
    these intervals, and collapses the values between two intervals into a single bin.
    """
    values = materialize(df.select(*keys, value_col))
    value = col(value_col)
    bound_probs = [
        min(1.0, max(0.0, p + sign * _RANK_ERROR_MARGIN))
        for p in probabilities
        for sign in (-1, 1)
    ]
    group_bounds = materialize(
        values.groupBy(*keys).agg(
            percentile_approx(value_col, bound_probs, _SKETCH_ACCURACY).alias("_ends")
        )
    )
    bounds = [
        (col("_ends")[2 * index], col("_ends")[2 * index + 1])
        for index in range(len(probabilities))
    ]
    intervals_below = reduce(add, ((value > high).cast("int") for _, high in bounds))
    in_interval = reduce(or_, (value.between(low, high) for low, high in bounds))
    bins = (
        lookup(
            values,
            group_bounds,
            keys,
            spread_by=value_col,
            how="inner",
            nulls_match=True,
        )
        .groupBy(
            *keys,
            intervals_below.alias("_stretch"),
            when(in_interval, value).alias("_exact"),
        )
        .agg(
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
            F.count("*").alias("_count"),
        )
    )
    window = Window.partitionBy(*keys)
    ranked = bins.withColumns(
        {
            "_cumulative": F.sum("_count").over(window.orderBy("_low")),
            "_total": F.sum("_count").over(window),
        }
    )
    bin_stats = [
        col(name) for name in ("_low", "_high", "_count", "_cumulative", "_total")
    ]
    quantiles = array(*(interpolate_quantile(p, *bin_stats) for p in probabilities))
    return ranked.groupBy(*keys).agg(quantiles.alias("_selected"))

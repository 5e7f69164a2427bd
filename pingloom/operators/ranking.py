"""Ranking within groups: top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from pingloom.operators.joins import lookup, salt
from pingloom.scratch import materialize, release

_SALT_BUCKETS = 256


def keep_max_by(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of the row with the largest ``order_by`` value in each group.

    Partial aggregation means each task shuffles only one row per group.
    """
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*columns), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based rank in ``place``.

    ``order_by`` must define a total order. Spark applies the limit before the shuffle, as long as it is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``. For larger limits, a salted first pass prunes each group.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")

    def keep_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(df, *keys, salt(struct(*df.columns), _SALT_BUCKETS))
    return keep_top_n(df, *keys)


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the ``group_size``, and materialize the result.

    Unlike a window, this does not force a group into one task: rows are range-partitioned and sorted, and only
    per-partition counts are combined. ``df`` must be materialized so that retried tasks break ties the same way.
    """
    sort_cols = [*keys, *order_by, "_serial"]
    partitioned = df.withColumn(
        "_serial", monotonically_increasing_id()
    ).repartitionByRange(*sort_cols)
    id_exprs = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(id_exprs)
    )

    window = Window.partitionBy(*keys)
    count = col("count")
    offsets = materialize(
        indexed.groupBy(*keys, "_range")
        .agg(F.count("*").alias("count"), F.min("_serial").alias("_first"))
        .withColumn(
            "_shift",
            F.sum(count).over(window.orderBy("_range")) - count - col("_first"),
        )
        .withColumn("group_size", F.sum(count).over(window))
    )
    joined = lookup(
        indexed,
        offsets.drop("count"),
        [*keys, "_range"],
        "_serial",
        nulls_match=True,
        key_counts=offsets,
    )
    position = (col("_serial") + col("_shift")).alias("position")
    numbered = materialize(joined.select(*df.columns, position, "group_size"))
    release(indexed, offsets)
    return numbered

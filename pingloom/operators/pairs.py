"""Pairwise comparison within groups, for outputs that have one row per pair."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, least, lit, sequence

from pingloom.operators.joins import salt, with_group_aggregates
from pingloom.scratch import materialize

TILE_SIZE = 256

# Takes a table of group members and the left and right row indices of each pair, and returns result rows.
PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    group_col: str,
    member_col: str,
    compare: PairComparator,
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``compare`` exactly once to each pair of rows in a group, with the smaller ``member_col`` first.

    Each group is hashed into tiles of about ``tile_size`` rows, and each tile pair gets its own grouping
    key. A task therefore holds at most two tiles at a time, and large groups are spread across all tasks.
    """

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by(member_col)
        left_idx, right_idx = np.triu_indices(tile_pair.num_rows, 1)
        if tile_pair["low_tile"][0] != tile_pair["high_tile"][0]:
            tile_ids = tile_pair["tile"].to_numpy()
            is_cross_tile = tile_ids[left_idx] != tile_ids[right_idx]
            left_idx = left_idx[is_cross_tile]
            right_idx = right_idx[is_cross_tile]
        return compare(tile_pair, left_idx, right_idx)

    with_size = with_group_aggregates(
        materialize(df), [group_col], member_col, {"size": (F.sum, lit(1))}
    )
    num_tiles = ceil(col("size") / tile_size).cast("int")
    tile_pair_keys = [group_col, "low_tile", "high_tile"]
    # Fix the partition count so AQE does not coalesce partitions: the input is small but expensive to process.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_size.withColumn("tile", salt(member_col, num_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
        .repartition(num_partitions, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(compare_tiles, schema)
    )

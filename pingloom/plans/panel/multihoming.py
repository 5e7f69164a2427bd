"""Availability gain from multihoming: a home that also uses a neighbour's line is down only when both lines are."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    floor,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from pingloom import scratch
from pingloom.functions.clock import HOUR
from pingloom.operators.pairs import TILE_SIZE, compare_in_tiles
from pingloom.plans.panel.hourly import is_down, is_observed, load_profiled_hours
from pingloom.registry import query
from pingloom.sinks.datasets import write_dataset

NEIGHBOUR_PAIRS = "neighbour_pairs"

_PAIR_COUNTS_SCHEMA = (
    "unit_a bigint, unit_b bigint, census_block string, same_isp boolean, "
    "shared_hours bigint, down_a bigint, down_b bigint, down_both bigint"
)


def _filter_observed_with_block(profiled_hours: DataFrame) -> DataFrame:
    return profiled_hours.filter(is_observed() & col("census_block").isNotNull())


def build_unit_bitmaps(profiled_hours: DataFrame) -> DataFrame:
    """Return one row per unit with a ``calendar`` array of ``seen`` and ``down`` bitmaps per 64-hour bucket.

    The three-year study period spans at most 412 buckets.
    """
    hour_index = floor(col("hour_start") / HOUR)
    hour_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (hour_index % 64).cast("int")
    )
    unit_keys = ["unit_id", "census_block", "isp"]
    return (
        _filter_observed_with_block(profiled_hours)
        .groupBy(*unit_keys, shiftright(hour_index, 6).alias("stretch"))
        .agg(
            bit_or(hour_mask).alias("seen"),
            bit_or(when(is_down(), hour_mask).otherwise(0)).alias("down"),
        )
        .groupBy(*unit_keys)
        .agg(collect_list(struct("stretch", "seen", "down")).alias("calendar"))
    )


def pair_neighbours(profiled_hours: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count shared hours and individual and joint downtime for each pair of units in a census block.

    Pairs are generated once from the bitmaps rather than once per hour. The output still has one row per
    pair; :func:`compute_block_availability` measures the same gain in time linear in the number of reports.
    """

    def count_overlaps(units: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        entries = units["calendar"].combine_chunks()
        unit_indices = entries.value_parent_indices().to_numpy()
        buckets, *bitmaps = (
            entries.flatten().field(name).to_numpy()
            for name in ("stretch", "seen", "down")
        )
        unique_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
        dense_bitmaps = np.zeros((2, len(unique_buckets), units.num_rows), np.int64)
        dense_bitmaps[:, bucket_indices, unit_indices] = bitmaps
        counts = np.zeros((4, len(a)), np.int64)
        for seen, down in zip(*dense_bitmaps.view(np.uint64)):
            counts += np.bitwise_count(
                [
                    seen[a] & seen[b],
                    down[a] & seen[b],
                    seen[a] & down[b],
                    down[a] & down[b],
                ]
            )
        pairs = {
            "unit_a": units["unit_id"].take(a),
            "unit_b": units["unit_id"].take(b),
            "census_block": units["census_block"].take(a),
            "same_isp": pc.equal(units["isp"].take(a), units["isp"].take(b)),
        }
        return pa.table(
            pairs | dict(zip(("shared_hours", "down_a", "down_b", "down_both"), counts))
        )

    unit_bitmaps = build_unit_bitmaps(profiled_hours)
    pairs = compare_in_tiles(
        unit_bitmaps,
        "census_block",
        "unit_id",
        count_overlaps,
        _PAIR_COUNTS_SCHEMA,
        tile_size,
    )
    availability = 1 - col("down_both") / col("shared_hours")
    return pairs.filter(col("shared_hours") > 0).withColumn(
        "availability", availability
    )


def compute_block_availability(profiled_hours: DataFrame) -> DataFrame:
    """Compute one-line and two-line availability per census block and ``same_isp`` without enumerating pairs.

    If n units are observed in an hour and d of them are down, there are n(n-1)/2 pairs, d(d-1)/2 of
    them with both lines down, and d(n-1) down lines among them. Computing these counts per provider, over all
    known providers and over all units gives the same-, different- and unknown-ISP pair counts by subtraction.
    """

    def count_pairs(num_units: Column, num_down: Column) -> list[Column]:
        return [
            shiftright(num_units * (num_units - 1), 1),
            num_down * (num_units - 1),
            shiftright(num_down * (num_down - 1), 1),
        ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    count_columns = ("pair_hours", "lines_down", "both_down")
    has_isp = col("isp").isNotNull()
    same_isp_counts = [
        F.sum(when(has_isp, count).otherwise(0))
        for count in count_pairs(col("units"), col("down"))
    ]
    known_isp_counts = count_pairs(sum_if("units", has_isp), sum_if("down", has_isp))
    all_counts = count_pairs(F.sum("units"), F.sum("down"))
    counts_by_same_isp = {
        True: same_isp_counts,
        False: [
            total - subset for total, subset in zip(known_isp_counts, same_isp_counts)
        ],
        None: [total - subset for total, subset in zip(all_counts, known_isp_counts)],
    }
    count_structs = (
        struct(
            lit(same_isp).cast("boolean").alias("same_isp"),
            *(count.alias(name) for name, count in zip(count_columns, counts)),
        )
        for same_isp, counts in counts_by_same_isp.items()
    )
    return (
        _filter_observed_with_block(profiled_hours)
        .groupBy("census_block", "hour_start", "isp")
        .agg(F.count("*").alias("units"), count_if(is_down()).alias("down"))
        .groupBy("census_block", "hour_start")
        .agg(array(*count_structs).alias("kinds"))
        .select("census_block", inline("kinds"))
        .filter(col("pair_hours") > 0)
        .groupBy("census_block", "same_isp")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            {
                "one_line_availability": 1
                - col("lines_down") / (2 * col("pair_hours")),
                "two_line_availability": 1 - col("both_down") / col("pair_hours"),
            }
        )
    )


@query
def multihoming_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined availability of each pair of neighbouring home lines."""
    return write_dataset(
        pair_neighbours(load_profiled_hours(spark, data_dir)),
        scratch.create_scratch_dir(spark),
        NEIGHBOUR_PAIRS,
    )


@query
def multihoming_gain_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the availability gain per census block from a second line with the same or a different provider."""
    return compute_block_availability(load_profiled_hours(spark, data_dir))

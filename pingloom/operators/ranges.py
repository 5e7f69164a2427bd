"""Range lookups implemented with equi-joins only. Where ranges overlap, the smallest ID takes precedence.

Ranges have the columns ``range_id``, ``lo`` and ``hi``. Both bounds are inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    concat,
    conv,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    lead,
    least,
    left,
    lit,
    lower,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substr,
    substring,
    when,
)

from pingloom.operators.joins import lookup
from pingloom.operators.sizing import can_broadcast
from pingloom.scratch import materialize_with_metrics

# 32-bit values are joined by block, or by a smaller cell if the block has over DENSE_BLOCK_THRESHOLD segments.
BLOCK_BITS = 16
CELL_BITS = 8
DENSE_BLOCK_THRESHOLD = 64
# The segment table does not grow with the input rows, so it is broadcast up to this size on disk.
MAX_BROADCAST_BYTES = 96 << 20


def build_disjoint_segments(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split 32-bit ranges into non-overlapping segments for :func:`join_segments`.

    Overlaps are resolved among ranges with the same ``keys``: each segment gets the smallest covering ``range_id``.
    """
    block_start = shiftleft("block", BLOCK_BITS)
    block_keys = [*keys, "block"]
    clipped_ranges = (
        ranges.filter(col("lo") <= col("hi"))
        .withColumn(
            "block", explode(sequence(_block_id(col("lo")), _block_id(col("hi"))))
        )
        .groupBy(
            *block_keys,
            greatest("lo", block_start).alias("start"),
            least(col("hi") + 1, block_start + 2**BLOCK_BITS).alias("stop"),
        )
        .agg(F.min("range_id").alias("range_id"))
    )
    # Range endpoints split a block into elementary intervals (slots); a range covers all slots between its endpoints.
    block_window = Window.partitionBy(*block_keys).orderBy("cut")
    slot = col("slot")
    first_slot = col("first")
    last_slot = col("last")
    segments = (
        clipped_ranges.select(
            *block_keys, "range_id", explode(array("start", "stop")).alias("cut")
        )
        .withColumn("slot", dense_rank().over(block_window))
        .groupBy(*block_keys, "range_id")
        .agg(
            F.min(slot).alias("first"),
            F.max(slot).alias("last"),
            F.min("cut").alias("start"),
            F.max("cut").alias("stop"),
        )
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .groupBy(*block_keys, "slot")
        .agg(
            F.min(when(slot < last_slot, col("range_id"))).alias("range_id"),
            F.max(
                when(slot == first_slot, col("start")).when(
                    slot == last_slot, col("stop")
                )
            ).alias("cut"),
        )
        .select(
            *block_keys,
            "range_id",
            col("cut").alias("segment_lo"),
            (lead("cut").over(block_window) - 1).alias("segment_hi"),
        )
        .dropna(subset="range_id")
    )
    cells = sequence(
        _cell_start(col("segment_lo")),
        _cell_start(col("segment_hi")),
        lit(2**CELL_BITS),
    )
    return (
        segments.withColumn(
            "crowded",
            count("*").over(Window.partitionBy(*block_keys)) > DENSE_BLOCK_THRESHOLD,
        )
        .withColumn("crowded", F.max("crowded").over(Window.partitionBy("block")))
        .withColumn("cell", explode(cells))
    )


def join_segments(
    rows: DataFrame,
    segments: DataFrame,
    value: Column,
    spread_by: Column | str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to the segment containing ``value``, adding the segment's attribute columns.

    Each value is compared with at most 256 segments. The join never duplicates rows, so no aggregation
    is needed afterwards and ``rows`` may be a streaming DataFrame. If the segments are too large to
    broadcast, rows with a null value bypass the shuffle.
    """
    # There are only 65,536 blocks, so the dense ones can always be broadcast.
    dense_blocks = broadcast(
        segments.filter("crowded").select("block", "crowded").distinct()
    )
    lookup_value = col("_value")
    lookup_table = segments.drop("block", "crowded")
    in_segment = lookup_value.between(col("segment_lo"), col("segment_hi"))

    def join_by_cell(df: DataFrame) -> DataFrame:
        with_block = df.withColumn("block", _block_id(lookup_value)).join(
            dense_blocks, "block", "left"
        )
        with_cell = with_block.withColumn("cell", _cell_start(lookup_value))
        joined = lookup(
            with_cell,
            lookup_table,
            [*keys, "cell"],
            spread_by,
            where=in_segment,
            broadcast_bytes=MAX_BROADCAST_BYTES,
        )
        return joined.drop("block", "crowded", "cell", "segment_lo", "segment_hi")

    rows = rows.withColumn("_value", value)
    if can_broadcast(lookup_table, MAX_BROADCAST_BYTES):
        return join_by_cell(rows).drop("_value")
    null_rows = rows.filter(lookup_value.isNull())
    return (
        join_by_cell(rows.filter(lookup_value.isNotNull()))
        .unionByName(null_rows, allowMissingColumns=True)
        .drop("_value")
    )


def join_hex_ranges(
    rows: DataFrame, ranges: DataFrame, value_col: str, digits: int
) -> DataFrame:
    """Left join each row to the range containing ``value_col``, adding the range's attribute columns.

    ``rows`` must be distinct. Values and bounds are fixed-length lowercase hex strings, a key space too
    large for fixed-size blocks. Each range is indexed under up to 16 prefixes, one digit longer than the
    common prefix of its bounds, and each value probes the index at every prefix length in use. At most
    two ranges can share a prefix without overlapping.
    """
    lo = col("lo")
    hi = col("hi")
    prefix_length = col("_length")
    common_length = size(
        F.filter(
            sequence(lit(1), lit(digits - 1)), lambda n: left(lo, n) == left(hi, n)
        )
    )
    first_digit, last_digit = (
        conv(substr(bound, prefix_length, lit(1)), 16, 10).cast("int")
        for bound in (lo, hi)
    )
    attributes = struct(
        *(column for column in ranges.columns if column not in ("lo", "hi"))
    )
    prefix_index = (
        ranges.groupBy(lo, hi)
        .agg(min_by(attributes, "range_id").alias("_range"))
        .filter(lo <= hi)
        .withColumn("_length", common_length + 1)
        .withColumn("_digit", explode(sequence(first_digit, last_digit)))
        .withColumn(
            "_prefix", concat(left(lo, prefix_length - 1), lower(F.hex("_digit")))
        )
    )
    prefix_index, metrics = materialize_with_metrics(
        prefix_index, lengths=bit_or(expr("shiftleft(1L, _length)"))
    )
    lengths = [
        n for n in range(1, digits + 1) if (metrics["lengths"] or 0) >> n & 1
    ] or [digits]
    prefixes = array(*(substring(value_col, 1, n) for n in lengths))
    probes = rows.withColumn("_prefix", explode(prefixes))
    candidates = lookup(
        probes,
        prefix_index,
        ["_prefix"],
        struct(*rows.columns),
        where=col(value_col).between(lo, hi),
    )
    best_matches = candidates.groupBy(*rows.columns).agg(
        min_by("_range", "_range.range_id").alias("_range")
    )
    return best_matches.select(*rows.columns, "_range.*")


def _block_id(value: Column) -> Column:
    return shiftright(value, BLOCK_BITS)


def _cell_start(value: Column) -> Column:
    """Return the lower bound of the cell containing ``value``. A block that is not dense is a single cell."""
    return value - value % when(col("crowded"), 2**CELL_BITS).otherwise(2**BLOCK_BITS)

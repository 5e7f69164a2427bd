"""Window operations on ordered series of any length.

A window over a whole series runs in a single task. These operators split each series into chunks,
process each chunk, and then handle chunk boundaries with a window over only one or two rows per chunk.
Series with at most one row per second are chunked by day, so a chunk holds at most 86,400 rows.
Keys and times must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pingloom.functions.clock import DAY, day_number
from pingloom.scratch import materialize

CHUNK_COLUMN = "_chunk"


def chunk_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Assign rows to daily chunks, for series with at most one row per second."""
    return df.withColumn(CHUNK_COLUMN, day_number(col(time_col)))


def chunk_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition series of any density into chunks of similar size. ``order_by`` must have no ties.

    Partition boundaries are sampled, so the result is materialized to keep chunk assignments stable.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            CHUNK_COLUMN, spark_partition_id()
        )
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time_col: str, lag_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's time and ``lag_cols``, null for the first row of a series.

    Each series must have at most one row per second.
    """
    day_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(time_col)
    previous_row = lag(struct(time_col, *lag_cols))
    flagged = (
        chunk_by_day(df, time_col)
        .withColumns(
            {
                "previous": previous_row.over(day_window),
                "_closes": lead(time_col).over(day_window).isNull(),
            }
        )
        .withColumn("_opens", col("previous").isNull())
    )
    boundary_rows = flagged.filter("_opens OR _closes")
    corrected = boundary_rows.withColumn(
        "previous", previous_row.over(Window.partitionBy(*keys).orderBy(time_col))
    )
    return (
        flagged.filter("NOT _opens")
        .unionByName(corrected.filter("_opens"))
        .drop(CHUNK_COLUMN, "_opens", "_closes")
    )


def with_running_total(df: DataFrame, position_col: str, amount_col: str) -> DataFrame:
    """Add the running sum (``cumulative``) and ``total`` of ``amount_col``. Positions must be distinct integers."""
    chunked = chunk_by_day(df, position_col)
    # This window is unpartitioned, but it processes only one row per 86,400 positions.
    global_window = Window.orderBy(CHUNK_COLUMN)
    offset = F.sum(amount_col).over(_cumulative_window(global_window)) - col(amount_col)
    total = F.sum(amount_col).over(
        global_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    chunk_totals = chunked.groupBy(CHUNK_COLUMN).agg(
        F.sum(amount_col).alias(amount_col)
    )
    offsets = chunk_totals.select(
        CHUNK_COLUMN, offset.alias("_offset"), total.alias("total")
    )
    chunk_cumsum = F.sum(amount_col).over(
        _cumulative_window(Window.partitionBy(CHUNK_COLUMN).orderBy(position_col))
    )
    return (
        chunked.join(offsets, CHUNK_COLUMN)
        .withColumn("cumulative", col("_offset") + chunk_cumsum)
        .drop(CHUNK_COLUMN, "_offset")
    )


def join_nearest_event(
    points: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``nearest``: the event in the same series that is closest in time, preferring the earlier one on ties.

    ``nearest`` is a struct of the event's time and other columns. Among simultaneous events, the smallest
    struct is used. It is null if the point has a null key or time, or if its series has no events.
    """
    event = struct(
        time_col,
        *(column for column in events.columns if column not in (*keys, time_col)),
    )
    timeline = (
        events.select(*keys, time_col, event.alias("_event"))
        .unionByName(points.select(*keys, time_col), allowMissingColumns=True)
        .dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.min("_event").alias("_event"))
    )
    timeline = chunk_by_day(materialize(timeline), time_col)

    # Event structs sort by time, so a running max forward-fills them and a reverse running min backfills them.
    cross_day_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_boundaries = (
        timeline.groupBy(*keys, CHUNK_COLUMN)
        .agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"))
        .withColumn(
            "_before", F.max("_last").over(cross_day_window.orderBy(CHUNK_COLUMN))
        )
        .withColumn(
            "_after", F.min("_first").over(cross_day_window.orderBy(desc(CHUNK_COLUMN)))
        )
    )
    day_window = _cumulative_window(Window.partitionBy(*keys, CHUNK_COLUMN))
    filled = (
        timeline.join(day_boundaries, [*keys, CHUNK_COLUMN])
        .withColumn(
            "_before",
            coalesce(F.max("_event").over(day_window.orderBy(time_col)), "_before"),
        )
        .withColumn(
            "_after",
            coalesce(
                F.min("_event").over(day_window.orderBy(desc(time_col))), "_after"
            ),
        )
    )
    before = col("_before")
    after = col("_after")
    ts = col(time_col)
    nearest = when(after[time_col] - ts < ts - before[time_col], after).otherwise(
        coalesce(before, after)
    )
    return points.join(
        filled.select(*keys, time_col, nearest.alias("nearest")),
        [*keys, time_col],
        "left",
    )


def sum_events_within_radius(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    radius: int,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of integer ``amounts`` over events in the same series within ``radius`` seconds of each point.

    Uses a sweep line to avoid joining points to events: for each day that an event's interval overlaps,
    its amounts are added to a running sum at the start of the interval and subtracted at the end.
    """
    event_time = col(time_col)
    day_start = col(CHUNK_COLUMN) * DAY
    start_delta = struct(
        greatest(event_time - radius, day_start).alias(time_col), *amounts
    )
    negated = ((-col(name)).alias(name) for name in amounts)
    end_delta = struct(
        least(event_time + radius + 1, day_start + DAY).alias(time_col), *negated
    )
    deltas = (
        events.withColumns(
            {name: amount.cast("bigint") for name, amount in amounts.items()}
        )
        .withColumn(
            CHUNK_COLUMN,
            explode(
                sequence(
                    day_number(event_time - radius), day_number(event_time + radius)
                )
            ),
        )
        .select(*keys, CHUNK_COLUMN, inline(array(start_delta, end_delta)))
    )
    query_points = chunk_by_day(
        points.select(*keys, time_col, lit(True).alias("_read")), time_col
    )
    day_window = _cumulative_window(
        Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(time_col)
    )
    running_sums = (
        deltas.unionByName(query_points, allowMissingColumns=True)
        .groupBy(*keys, CHUNK_COLUMN, time_col)
        .agg(
            F.max("_read").alias("_read"),
            *(zeroifnull(F.sum(name)).alias(name) for name in amounts),
        )
        .withColumns({name: F.sum(name).over(day_window) for name in amounts})
        .filter("_read")
    )
    return points.join(
        running_sums.select(*keys, time_col, *amounts), [*keys, time_col]
    )


def runs(
    chunked: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    label_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Collapse consecutive rows of each chunked series with the same non-null label into runs (gaps and islands).

    The first ``order_by`` column is the time. Each run has a 1-based ``run_no``, ``first_time``, ``last_time``,
    ``next_time`` (the start of the next run), ``length`` (its row count) and the totals of the ``sums`` columns.
    """
    time_col = order_by[0]
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    partial_runs = (
        chunked.withColumns(
            {
                "_changes": col(label_col) != lag(label_col).over(chunk_window),
                "next_time": lead(time_col).over(chunk_window),
            }
        )
        .withColumn(
            "_piece", count_if("_changes").over(_cumulative_window(chunk_window))
        )
        .groupBy(*keys, CHUNK_COLUMN, "_piece", label_col)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            when(count("next_time") == count("*"), F.max("next_time")).alias(
                "next_time"
            ),
            count("*").alias("length"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
    partial_runs = materialize(partial_runs)

    series_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    starts_new_run = ~col("_first_label").eqNullSafe(
        lag("_last_label").over(series_window)
    )
    chunk_boundaries = (
        partial_runs.groupBy(*keys, CHUNK_COLUMN)
        .agg(
            min_by(label_col, "_piece").alias("_first_label"),
            max_by(label_col, "_piece").alias("_last_label"),
            F.max("_piece").alias("_changes"),
            F.min("first_time").alias("_start"),
        )
        .withColumn("_opened", starts_new_run.cast("int") + col("_changes"))
        .select(
            *keys,
            CHUNK_COLUMN,
            (
                F.sum("_opened").over(_cumulative_window(series_window))
                - col("_changes")
            ).alias("_first_run"),
            lead("_start").over(series_window).alias("_next_start"),
        )
    )
    return (
        partial_runs.join(chunk_boundaries, [*keys, CHUNK_COLUMN])
        .groupBy(*keys, (col("_first_run") + col("_piece")).alias("run_no"), label_col)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by(coalesce("next_time", "_next_start"), CHUNK_COLUMN).alias(
                "next_time"
            ),
            *(F.sum(name).alias(name) for name in ("length", *sums)),
        )
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

"""Publish hourly ping loss once per window, after the window is finalized."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, unix_micros, weekday, when
from pyspark.sql.streaming import DataStreamWriter

from pingloom import files, scratch
from pingloom.functions.clock import DAY, HOUR, as_utc, floor_to, partition_day
from pingloom.functions.loss import loss_rate
from pingloom.functions.results import PING, all_not_null, is_type
from pingloom.registry import query
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.streaming.base import UpdateStreamJob, with_materialized_batch
from pingloom.streaming.replay import replay_archive

# A ping is on time if the delay from event time to fetch time is between zero and this limit.
WATERMARK_DELAY_S = 2 * DAY
# A longer delay than this, or an arrival time in the future, may indicate an incorrect file timestamp.
MAX_PLAUSIBLE_DELAY_S = 2 * WATERMARK_DELAY_S

_HOUR_KEY = ("msm_id", "hour_start")
_SUM_COLUMNS = ("pings", "packets_sent", "packets_received")
_SUMS_SCHEMA = ", ".join(f"{column} bigint" for column in (*_HOUR_KEY, *_SUM_COLUMNS))
_NO_WATERMARK = -(2**62)


class FinalizedHourlyLoss(UpdateStreamJob):
    """Computes final ping loss per measurement and hour from results arriving in ``fetched_at`` order.

    Windows close based on arrival time: the *watermark* is the latest plausible ``fetched_at`` minus the allowed
    delay. Each ping is aggregated unless it falls outside the allowed delay or arrives out of order after its
    window has closed, in which case it is written to ``late_pings``. Spark's built-in watermark would silently
    drop those rows, so the open windows (about two days of data) are tracked in a state table instead.
    """

    name = "hourly_loss"
    schema = f"{_SUMS_SCHEMA}, loss_rate double"

    @property
    def _open_hours(self) -> SnapshotTable:
        """State table of open windows. Weekday partitions are reused, so closed days leave no stale directories."""
        return SnapshotTable(
            self.spark,
            self.path("open_hours"),
            f"{_SUMS_SCHEMA}, weekday int",
            "weekday",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if files.exists(self.spark, self.path("_ENDED")):
            self.finish()
            raise RuntimeError(
                f"The stream of {self.folder} has ended and all its hours are published"
            )
        pings_df = stream_df.filter(is_type(PING) & all_not_null("ts", "sent", "rcvd"))
        return pings_df.writeStream.foreachBatch(with_materialized_batch(self._advance))

    def finish(self) -> None:
        files.write_text_file(self.spark, self.path("_ENDED"), "")
        self._close(self._open_hours.read())

    def _advance(self, pings_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. All steps are idempotent except the last, which commits state with the batch ID."""
        if self._open_hours.resume() == str(batch_id):
            return
        arrival_ts = (
            unix_micros(as_utc(col("fetched_at"))).cast("decimal(19,0)") / 1_000_000
        )
        delay = arrival_ts - col("ts")
        # Alternate between two watermark files so a retried batch can still read its starting watermark.
        prev_watermark = int(
            files.read_text_file(
                self.spark, self.path("watermarks", str(1 - batch_id % 2))
            )
            or _NO_WATERMARK
        )
        max_arrival_ts = F.max(
            when(
                (delay <= MAX_PLAUSIBLE_DELAY_S) & (arrival_ts <= time.time()),
                arrival_ts,
            )
        )
        watermark = pings_df.agg(
            greatest(
                lit(prev_watermark),
                floor(max_arrival_ts).cast("bigint") - WATERMARK_DELAY_S,
            )
        ).first()[0]
        files.write_text_file(
            self.spark, self.path("watermarks", str(batch_id % 2)), str(watermark)
        )

        hour_start = floor_to(col("ts"), HOUR)
        is_on_time = (
            delay.between(0, WATERMARK_DELAY_S) & (hour_start > prev_watermark - HOUR)
        ).eqNullSafe(True)
        late_writer = (
            pings_df.filter(~is_on_time)
            .withColumn("batch", lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
        )
        late_writer.mode("overwrite").partitionBy("batch").parquet(
            self.path("late_pings")
        )

        on_time_df = pings_df.filter(is_on_time).select(
            "msm_id",
            hour_start,
            lit(1),
            "sent",
            "rcvd",
            weekday(partition_day(hour_start)),
        )
        grouped = (
            self._open_hours.read().union(on_time_df).groupBy(*_HOUR_KEY, "weekday")
        )
        hourly_df = scratch.materialize(
            grouped.agg(*(F.sum(column).alias(column) for column in _SUM_COLUMNS))
        )
        is_open = col("hour_start") > watermark - HOUR
        self._close(hourly_df.filter(~is_open))
        self._open_hours.upsert(
            hourly_df, _HOUR_KEY, withdrawn=~is_open, label=str(batch_id)
        )
        scratch.release(hourly_df)

    def _close(self, hourly_df: DataFrame) -> None:
        self.table.resume()
        loss_df = hourly_df.withColumn(
            "loss_rate", loss_rate("packets_sent", "packets_received")
        )
        self.table.upsert(
            loss_df.withColumn("day", partition_day(col("hour_start"))), _HOUR_KEY
        )


@query
def stream_closed_hour_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hourly ping loss per measurement, using pings that arrived within two days."""
    return replay_archive(
        spark,
        data_dir,
        FinalizedHourlyLoss,
        "result_id",
        "msm_id",
        "prb_id",
        "ts",
        "msm_type",
        "sent",
        "rcvd",
    )

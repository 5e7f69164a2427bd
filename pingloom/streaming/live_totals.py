"""Streaming aggregations that accept arbitrarily late results.

Spark keeps running totals in the state store and partially aggregates each batch before the shuffle,
so a hot key produces only one row per task. Each batch rewrites only the day partitions it changes.
"""

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from pingloom.functions.clock import HOUR, floor_to, partition_day
from pingloom.functions.loss import is_failed_ping, is_failure, is_valid_ping, loss_rate
from pingloom.functions.results import all_not_null, probe_key
from pingloom.registry import query
from pingloom.sources.locations import build_ipv4_index, get_latest_database, geolocate
from pingloom.sources.tables import load
from pingloom.streaming.base import UpdateStreamJob
from pingloom.streaming.replay import replay_archive

# Slide interval of the one-hour alert windows.
ALERT_SLIDE_S = 900


class StreamingAggregationJob(UpdateStreamJob):
    """A streaming aggregation that upserts changed rows. Rows hold cumulative totals, so retries are idempotent."""

    # Upsert key columns: the grouping dimension and the window start in epoch seconds.
    subject: ClassVar[str]
    period: ClassVar[str]

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream."""

    def withdrawn(self) -> Column:
        """Return the condition for deleting an aggregate row from the table."""
        return lit(False)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = self.totals(stream_df).withColumn(
            "day", partition_day(col(self.period))
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, updates_df: DataFrame, _: int) -> None:
        self.table.resume()
        self.table.upsert(updates_df, [self.subject, self.period], self.withdrawn())


class OriginHourlyLoss(StreamingAggregationJob):
    """Computes packet counts and loss rate per public IP address and hour."""

    name = "hourly_loss"
    schema = (
        "origin string, hour_start bigint, results bigint, packets_sent bigint, packets_received bigint, "
        "loss_rate double"
    )
    subject, period = "origin", "hour_start"

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("ts", "sent", "rcvd"))
            .groupBy("origin", floor_to(col("ts"), HOUR).alias("hour_start"))
            .agg(
                count("*").alias("results"),
                F.sum("sent").alias("packets_sent"),
                F.sum("rcvd").alias("packets_received"),
            )
            .withColumn("loss_rate", loss_rate("packets_sent", "packets_received"))
        )


class HourlyFailureCounts(StreamingAggregationJob):
    """Counts measurements, valid pings and failed pings per probe and hour."""

    name = "failure_counts"
    schema = "probe_key string, hour_start bigint, measurements bigint, judged bigint, failures bigint"
    subject, period = "probe_key", "hour_start"

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("ts"))
            .groupBy(probe_key(), floor_to(col("ts"), HOUR).alias("hour_start"))
            .agg(
                count("*").alias("measurements"),
                count_if(is_valid_ping()).alias("judged"),
                count_if(is_failed_ping()).alias("failures"),
            )
        )


class CountryAlerts(StreamingAggregationJob):
    """Emits an alert when a country's ping loss reaches the failure threshold in a sliding one-hour window.

    An alert is deleted if later results bring the window's loss rate below the threshold.
    """

    name = "alerts"
    schema = (
        "country_code string, window_start bigint, pings bigint, packets_sent bigint, packets_lost bigint, "
        "loss_rate double"
    )
    subject, period = "country_code", "window_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ranges: DataFrame,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions)
        self.countries = build_ipv4_index(get_latest_database(ranges), "country_code")

    def totals(self, stream_df: DataFrame) -> DataFrame:
        pings_df = geolocate(
            stream_df.filter(is_valid_ping() & all_not_null("ts")),
            self.countries,
            "origin",
            spread_by="ts",
        )
        latest_window_start = floor_to(col("ts"), ALERT_SLIDE_S)
        window_starts = array(
            *(latest_window_start - offset for offset in range(0, HOUR, ALERT_SLIDE_S))
        )
        return (
            pings_df.filter(all_not_null("country_code"))
            .withColumn("window_start", explode(window_starts))
            .groupBy("country_code", "window_start")
            .agg(
                count("*").alias("pings"),
                F.sum("sent").alias("packets_sent"),
                F.sum(col("sent") - col("rcvd")).alias("packets_lost"),
            )
            .withColumn("loss_rate", col("packets_lost") / col("packets_sent"))
        )

    def withdrawn(self) -> Column:
        return ~is_failure(col("loss_rate"))


@query
def stream_origin_hourly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and incrementally compute hourly packet loss per public IP address."""
    return replay_archive(
        spark, data_dir, OriginHourlyLoss, "origin", "ts", "sent", "rcvd"
    )


@query
def stream_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and incrementally count measurements and failed pings per probe and hour."""
    return replay_archive(
        spark, data_dir, HourlyFailureCounts, "prb_id", "ts", "msm_type", "sent", "rcvd"
    )


@query
def stream_country_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the country packet loss alerts that remain at the end."""
    job_factory = partial(CountryAlerts, ranges=load(spark, data_dir, "geo_ranges"))
    return replay_archive(
        spark, data_dir, job_factory, "origin", "ts", "msm_type", "sent", "rcvd"
    )

"""Report ping failures confirmed by an unanswered DNS lookup from the same probe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, timestamp_seconds

from pingloom.functions.clock import DAY, floor_to, partition_day
from pingloom.functions.loss import is_failed_ping
from pingloom.functions.results import DNS, all_not_null, is_type, is_unanswered_lookup
from pingloom.operators.joins import join_on
from pingloom.registry import query
from pingloom.streaming.base import AppendStreamJob
from pingloom.streaming.replay import replay_archive

JOIN_TOLERANCE_S = 60


class ConfirmedFailures(AppendStreamJob):
    """Matches failed pings to unanswered lookups with a stream-stream semi join, so each ping is appended once.

    The join key includes a time bucket as wide as the join tolerance, which mitigates skew from high-volume probes.
    Lookups are deduplicated per probe and second, so a ping is compared with at most three buckets' worth of seconds.
    """

    name = "confirmed"
    schema = "result_id bigint, prb_id bigint, msm_id bigint, ts bigint, day date"
    partition_by = ("day",)

    def rows(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(all_not_null("prb_id", "ts"))
        time_bucket = floor_to(col("ts"), JOIN_TOLERANCE_S)
        pings_df = valid_df.filter(is_failed_ping()).select(
            "result_id", "prb_id", "msm_id", "ts", time_bucket.alias("slot")
        )
        candidate_buckets = array(
            time_bucket - JOIN_TOLERANCE_S, time_bucket, time_bucket + JOIN_TOLERANCE_S
        )
        lookups_df = (
            valid_df.filter(is_type(DNS) & is_unanswered_lookup())
            .select("prb_id", "ts")
            .dropDuplicates()
            .select(
                "prb_id",
                col("ts").alias("lookup_ts"),
                explode(candidate_buckets).alias("slot"),
            )
        )
        within_tolerance = F.abs(col("ts") - col("lookup_ts")) <= JOIN_TOLERANCE_S
        confirmed_df = join_on(
            _add_constant_watermark(pings_df),
            _add_constant_watermark(lookups_df),
            ["prb_id", "slot", "clock"],
            "left_semi",
            within_tolerance,
        )
        return confirmed_df.withColumn("day", partition_day(col("ts")))

    def result(self) -> DataFrame:
        return super().result().drop("day")


def _add_constant_watermark(stream_df: DataFrame) -> DataFrame:
    """Add a watermark on a constant ``clock`` column.

    Spark requires a watermark for a semi join, but either side can arrive arbitrarily late, so it must not advance.
    """
    return stream_df.withColumn("clock", timestamp_seconds(lit(DAY))).withWatermark(
        "clock", "1 day"
    )


@query
def stream_confirmed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return failed pings within one minute of an unanswered DNS lookup."""
    columns = (
        "result_id",
        "msm_id",
        "prb_id",
        "ts",
        "msm_type",
        "sent",
        "rcvd",
        "dns_result",
        "resultset",
    )
    return replay_archive(spark, data_dir, ConfirmedFailures, *columns)

"""A live table of whether each probe's latest ping failed, and since when it has been failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when
from pyspark.sql.streaming import DataStreamWriter

from pingloom import scratch
from pingloom.functions.clock import day_number, partition_day
from pingloom.functions.loss import is_failed_ping, is_valid_ping
from pingloom.functions.results import all_not_null
from pingloom.operators.joins import lookup
from pingloom.registry import query
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.streaming.base import UpdateStreamJob, with_materialized_batch
from pingloom.streaming.replay import replay_archive


class ProbeStatus(UpdateStreamJob):
    """Maintain one row per probe, partitioned by the day of its latest ping so inactive probes are not rewritten.

    A late-arriving successful ping can split a failure streak, which must then be recounted. Streaks are unbounded
    and cannot be held in one state row, so per-second failure counts are stored in ``open_failures``. A recount
    reads only the partitions from the day of the late ping onward.
    """

    name = "status"
    schema = (
        "prb_id bigint, last_ts bigint, last_result_id bigint, last_origin string, is_failing boolean, "
        "last_ok_ts bigint, failures_since bigint, failing_since bigint"
    )

    @property
    def _open_failures(self) -> SnapshotTable:
        schema = "prb_id bigint, ts bigint, failures bigint, day_number bigint"
        return SnapshotTable(
            self.spark, self.path("open_failures"), schema, "day_number"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        pings = stream.filter(is_valid_ping() & all_not_null("prb_id", "ts")).select(
            "prb_id",
            col("ts").alias("last_ts"),
            col("result_id").alias("last_result_id"),
            col("origin").alias("last_origin"),
            is_failed_ping().alias("is_failing"),
            when(~is_failed_ping(), col("ts")).alias("last_ok_ts"),
        )
        return pings.writeStream.foreachBatch(with_materialized_batch(self._apply))

    def result(self) -> DataFrame:
        return super().result().drop("last_result_id")

    def _apply(self, pings: DataFrame, batch_id: int) -> None:
        """Update both tables, labelling each with the batch ID so that replaying a batch is idempotent."""
        failures = (
            pings.filter("is_failing")
            .groupBy("prb_id", col("last_ts").alias("ts"))
            .agg(count("*").alias("failures"))
            .withColumn("day_number", day_number(col("ts")))
        )
        if self.table.resume() != str(batch_id):
            self._update_status(pings, failures, str(batch_id))
        if self._open_failures.resume() != str(batch_id) and (
            days := self._open_failures.partitions_of(failures)
        ):
            still_open = _filter_after_last_success(
                self._open_failures.read(days).unionByName(failures), self.table.read()
            )
            per_second = still_open.groupBy("prb_id", "ts", "day_number").agg(
                F.sum("failures").alias("failures")
            )
            self._open_failures.replace(per_second, days, str(batch_id))

    def _update_status(self, pings: DataFrame, failures: DataFrame, label: str) -> None:
        existing = self.table.read().withColumn("old", struct("*"))
        latest = F.max(struct("last_ts", "last_result_id", "last_origin", "is_failing"))
        last_ok = col("last_ok_ts")
        is_same_streak = col("last_ok_ts").eqNullSafe(col("old.last_ok_ts"))
        splits_streak = ~is_same_streak & (last_ok < col("old.last_ts"))
        affected_probes, metrics = scratch.materialize_with_metrics(
            pings.unionByName(existing, allowMissingColumns=True)
            .groupBy("prb_id")
            .agg(
                latest.alias("latest"),
                F.max(last_ok).alias("last_ok_ts"),
                F.max("old").alias("old"),
                bool_or(col("old").isNull()).alias("in_batch"),
            )
            .filter("in_batch"),
            first_cut=F.min(when(splits_streak, day_number(last_ok))),
        )
        carried_over = affected_probes.filter(is_same_streak).select(
            "prb_id", "old.failing_since", "old.failures_since"
        )
        streak_failures = (
            _filter_after_last_success(failures, affected_probes)
            .drop("day_number")
            .union(carried_over)
        )
        if metrics["first_cut"] is not None:
            days = [
                day
                for day in self._open_failures.partitions()
                if int(day) >= metrics["first_cut"]
            ]
            remaining = _filter_after_last_success(
                self._open_failures.read(days), affected_probes.filter(splits_streak)
            )
            streak_failures = streak_failures.union(remaining.drop("day_number"))

        streaks = streak_failures.groupBy("prb_id").agg(
            F.sum("failures").alias("failures_since"),
            F.min("ts").alias("failing_since"),
        )
        current = affected_probes.select("prb_id", "latest.*", "last_ok_ts").join(
            streaks, "prb_id", "left"
        )
        changes = (
            current.fillna(0, "failures_since")
            .withColumn("day", partition_day(col("last_ts")))
            .unionByName(
                affected_probes.select("prb_id", "old.day").dropna(),
                allowMissingColumns=True,
            )
        )
        self.table.upsert(
            changes, ["prb_id"], withdrawn=col("last_ts").isNull(), label=label
        )
        scratch.release(affected_probes)


def _filter_after_last_success(failures: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the given probes' failures after ``last_ok_ts``, or all of their failures if it is null."""
    is_later = col("last_ok_ts").isNull() | (col("ts") > col("last_ok_ts"))
    return lookup(
        failures,
        probes.select("prb_id", "last_ok_ts"),
        ["prb_id"],
        "ts",
        "left_semi",
        is_later,
    )


@query
def stream_probe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return each probe's latest status."""
    return replay_archive(
        spark,
        data_dir,
        ProbeStatus,
        "result_id",
        "prb_id",
        "ts",
        "origin",
        "msm_type",
        "sent",
        "rcvd",
    )

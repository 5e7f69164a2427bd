"""Track the periods in which each probe was reporting.

Spark's built-in session windows require a watermark and cannot retract a session. This job accepts arbitrarily late
results, so it keeps each probe's sessions in custom state and retracts sessions that a late result merges.
"""

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pingloom.functions.clock import floor_to, partition_day
from pingloom.functions.results import PING, all_not_null, is_type
from pingloom.registry import query
from pingloom.streaming.base import UpdateStreamJob
from pingloom.streaming.replay import replay_archive

# An inactivity gap longer than this ends a probe's session.
SESSION_GAP_S = 7200

Session = tuple[int, int, int, int]
_SESSION_COLUMNS = ["session_start", "session_end", "results", "pings"]

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ProbeSessions(UpdateStreamJob):
    """Maintain each probe's sessions, partitioned by end day so that open sessions are in the latest partitions."""

    name = "sessions"
    schema = ", ".join(f"{column} bigint" for column in ("prb_id", *_SESSION_COLUMNS))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        results = stream.where(all_not_null("prb_id", "ts")).select(
            "prb_id",
            floor_to(col("ts"), SESSION_GAP_S).alias("slot"),
            "ts",
            is_type(PING).eqNullSafe(True).cast("bigint").alias("pings"),
        )
        changes = (
            results.mapInArrow(_preaggregate_spans, self.schema)
            .groupBy("prb_id")
            .applyInPandasWithState(
                _update_probe_sessions,
                f"{self.schema}, withdrawn boolean",
                ", ".join(f"{column} array<bigint>" for column in _SESSION_COLUMNS),
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, changes: DataFrame, _: int) -> None:
        self.table.resume()
        changes_with_day = changes.withColumn("day", partition_day(col("session_end")))
        self.table.upsert(
            changes_with_day, ["prb_id", "session_start"], col("withdrawn")
        )


def merge_spans(spans: Iterable[Session]) -> list[Session]:
    """Merge activity spans at most ``SESSION_GAP_S`` apart into sessions, sorted by start time."""
    sessions = []
    for start, end, results, pings in sorted(spans):
        if sessions and start <= sessions[-1][1] + SESSION_GAP_S:
            start, prev_end, prev_results, prev_pings = sessions.pop()
            end = max(end, prev_end)
            results = results + prev_results
            pings = pings + prev_pings
        sessions.append((start, end, results, pings))
    return sessions


def _preaggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate before the shuffle. Results in one slot share a session, giving 12 spans per probe per day."""
    aggregations = [("ts", "min"), ("ts", "max"), ("ts", "count"), ("pings", "sum")]
    for batch in batches:
        spans = (
            pa.table(batch)
            .group_by(["prb_id", "slot"], use_threads=False)
            .aggregate(aggregations)
        )
        yield from spans.select(
            ["prb_id", *map("_".join, aggregations)]
        ).rename_columns(["prb_id", *_SESSION_COLUMNS]).to_batches()


def _update_probe_sessions(
    key: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a probe's state and emit its new and changed sessions, plus superseded ones flagged ``withdrawn``."""
    sessions = list(zip(*state.get)) if state.exists else []
    previous = set(sessions)
    for spans in arrivals:
        sessions = merge_spans(
            [*sessions, *zip(*(spans[column].tolist() for column in _SESSION_COLUMNS))]
        )
    state.update(tuple(map(list, zip(*sessions))))
    changes = [
        (*key, *session, session in previous)
        for session in previous.symmetric_difference(sessions)
    ]
    yield pd.DataFrame(changes, columns=["prb_id", *_SESSION_COLUMNS, "withdrawn"])


@query
def stream_probe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return the periods in which each probe was online and reporting."""
    return replay_archive(spark, data_dir, ProbeSessions, "prb_id", "ts", "msm_type")

"""Base classes for streaming jobs with checkpointing and exactly-once output.

Append-only jobs use Spark's built-in file sink. Jobs that update rows publish the day partitions changed by each
batch to a :class:`pingloom.sinks.snapshots.SnapshotTable`. Both outputs can be read with ``spark.read.parquet``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pingloom import files, scratch
from pingloom.session import create_empty_df, session_settings
from pingloom.sinks.datasets import write_dataset
from pingloom.sinks.snapshots import SnapshotTable

# State retained for late data is unbounded, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on start. This lock serializes the temporary overrides made by concurrent jobs.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoints under one shared directory.

    When restarted with the same directory and source, it resumes from its last checkpoint.
    """

    # The output table's subdirectory name and DDL schema.
    name: ClassVar[str]
    schema: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        """``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run."""
        self.spark = spark
        self.folder = str(folder)
        self.state_partitions = state_partitions

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, processing all available data and stopping."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", self.path("progress", self.name))
            .trigger(**trigger)
        )
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.start()

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the query and block until it terminates or fails."""
        streaming_query = self.start(stream_df, interval)
        try:
            streaming_query.awaitTermination()
        finally:
            streaming_query.stop()

    def finish(self) -> None:
        """Flush any pending output once the input has ended."""

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return files.join(self.folder, *parts)


class AppendStreamJob(StreamJob):
    """A streaming job with append-only output."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.rows(stream_df).select(*StructType.fromDDL(self.schema).names)
        writer = output_df.writeStream.format("parquet").option(
            "path", self.path(self.name)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def result(self) -> DataFrame:
        if not files.exists(self.spark, self.path(self.name)):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(self.name))


class UpdateStreamJob(StreamJob):
    """A streaming job with output partitioned by ``day``. Each batch rewrites only the partitions it changes."""

    @property
    def table(self) -> SnapshotTable:
        """The job's output table."""
        return SnapshotTable(
            self.spark, self.path(self.name), f"{self.schema}, day date", "day"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def with_materialized_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler to materialize its input in scratch storage, avoiding repeated reads and parsing."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.working_folder(batch_df.sparkSession) as temp_dir:
            process_batch(write_dataset(batch_df, temp_dir, "batch"), batch_id)

    return wrapper

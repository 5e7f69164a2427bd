"""Plain Parquet tables that are updated by overwriting individual partitions.

``spark.read.parquet`` on the directory returns the current table. Updates use Spark's dynamic partition overwrite,
which can lose a partition's old rows if the job fails while swapping directories. New partitions are therefore
first staged next to the table, in ``_staged``, so that the next run can republish them. The staged copy is
retained until the next update replaces it. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from pingloom import files, scratch
from pingloom.operators.joins import join_on
from pingloom.session import create_empty_df, session_settings

_STAGED, _PUBLISHED = "STAGED", "PUBLISHED"
# One writer per staged file that a task reads (at most 32 by default) lets it copy rows without sorting them.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


class SnapshotTable:
    """A table partitioned by ``partition_by``, a low-cardinality, non-null column of dates or simple strings.

    Call :meth:`resume` before reading the table for an update.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        parent, slash, name = self.path.rpartition("/")
        self._staging = f"{parent}{slash}_staged/{name}"

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def has_been_replaced(self) -> bool:
        """Return whether the table has ever been overwritten, meaning it is not append-only."""
        return files.exists(self.spark, self._staging)

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return self._partitions_in(self.path) | self._unpublished()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return df.agg(self._distinct_partitions()).first()[0]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        requested = set(self.partitions() if partitions is None else partitions)
        unpublished = self._unpublished()
        df = self._scan(self.path, requested - unpublished)
        return (
            df.union(self._scan(self._staging, requested & unpublished))
            if unpublished
            else df
        )

    def resume(self) -> str | None:
        """Publish any update staged by an interrupted run, and return the ``label`` of the last update."""
        if unpublished := self._unpublished():
            self._publish(unpublished)
        return self._last_update().get("label")

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        label: str | None = None,
        in_order: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default), and any others present in ``df``, with its rows.

        Rows are rebalanced to avoid small files, unless ``in_order`` indicates they are already ordered by partition.
        """
        affected_partitions = set(
            self.partitions() if partitions is None else partitions
        )
        # Clear the marker first, so that a partially deleted staging copy is never mistaken for a pending update.
        files.write_text_file(self.spark, self.note(_STAGED), "")
        df = df.select(*self.columns)
        clustered_df = df if in_order else df.hint("rebalance", self.partition_by)
        writer = clustered_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(self.partition_by).parquet(self._staging)
        affected_partitions |= self._partitions_in(self._staging)
        files.write_text_file(
            self.spark,
            self.note(_STAGED),
            json.dumps({"label": label, "partitions": sorted(affected_partitions)}),
        )
        self._publish(affected_partitions)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        withdrawn: Column | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``changes`` by ``keys``, treating those that match ``withdrawn`` as deletes.

        Only the affected partitions are read and rewritten. To move a row, also delete it from its old partition.
        """
        changes_df, metrics = scratch.materialize_with_metrics(
            changes, partitions=self._distinct_partitions()
        )
        if partitions := metrics["partitions"]:
            unchanged_df = join_on(
                self.read(partitions),
                changes_df.select(*keys),
                keys,
                "left_anti",
                nulls_match=True,
            )
            upserts_df = (
                changes_df if withdrawn is None else changes_df.filter(~withdrawn)
            )
            self.replace(
                unchanged_df.union(upserts_df.select(*self.columns)), partitions, label
            )
        scratch.release(changes_df)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows not already in the table, respecting duplicate counts, so that reruns are idempotent."""
        df = df.select(*self.columns)
        if self.partitions():
            df = df.exceptAll(self.read(self.partitions_of(df)))
        df.write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def note(self, name: str) -> str:
        """Return the path of a metadata file for the current snapshot. Staging the next update deletes the file."""
        return files.join(self._staging, f"_{name}")

    def _publish(self, partitions: set[str]) -> None:
        writer = self._scan(self._staging, partitions).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            writer.mode("overwrite").partitionBy(self.partition_by).parquet(self.path)
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for partition_dir in self._folders(
            self.path, partitions - self._partitions_in(self._staging)
        ):
            create_empty_df(self.spark, self.schema).drop(self.partition_by).write.mode(
                "overwrite"
            ).parquet(partition_dir)
        files.write_text_file(self.spark, self.note(_PUBLISHED), "")

    def _last_update(self) -> dict:
        return json.loads(files.read_text_file(self.spark, self.note(_STAGED)) or "{}")

    def _unpublished(self) -> set[str]:
        is_published = files.exists(self.spark, self.note(_PUBLISHED))
        return set() if is_published else set(self._last_update().get("partitions", []))

    def _distinct_partitions(self) -> Column:
        return collect_set(col(self.partition_by).cast("string"))

    def _partitions_in(self, base_path: str) -> set[str]:
        partition_dirs = files.glob(
            self.spark, files.join(base_path, f"{self.partition_by}=*")
        )
        return {directory.rpartition("=")[2] for directory in partition_dirs}

    def _folders(self, base_path: str, partitions: set[str]) -> list[str]:
        """Return the existing directories for the given partitions."""
        partition_dirs = (
            files.join(base_path, f"{self.partition_by}={partition}")
            for partition in sorted(partitions)
        )
        return [
            directory
            for directory in partition_dirs
            if files.exists(self.spark, directory)
        ]

    def _scan(self, base_path: str, partitions: set[str]) -> DataFrame:
        if partition_dirs := self._folders(base_path, partitions):
            return (
                self.spark.read.schema(self.schema)
                .option("basePath", base_path)
                .parquet(*partition_dirs)
                .select(*self.columns)
            )
        return create_empty_df(self.spark, self.schema)

"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pingloom import files

LOCAL_SCRATCH_ENV_VAR = "PINGLOOM_LOCAL_SCRATCH"

# Directories of the DataFrames materialized by this process. release() never deletes any other directory.
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It works in ``$PINGLOOM_LOCAL_SCRATCH``, or else in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique shared directory that is deleted when the Spark application exits."""
    scratch_dir = files.join(get_scratch_root(spark), f"pingloom-{uuid.uuid4().hex}")
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared directory for large intermediate data, and delete it after the ``with`` block."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        _delete_dir(spark, scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.mode("append").parquet(scratch_dir)
    materialized = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_dirs[materialized] = scratch_dir
    return materialized


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and collect global aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames from :func:`materialize`, which must not be read again. Ignore any others."""
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            _delete_dir(df.sparkSession, scratch_dir)


def _delete_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, directory)
    file_system.delete(path, True)

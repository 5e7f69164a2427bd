"""Named Parquet datasets under a job's output directory. Each write overwrites the previous version."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from pingloom import files

SPLIT_COLUMN = "side"
ACCEPTED, QUARANTINE = "accepted", "quarantine"


class SplitResult(NamedTuple):
    """The accepted and quarantined rows of a dataset."""

    accepted: DataFrame
    quarantine: DataFrame


def write_dataset(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``output/name`` and return a DataFrame that reads it back."""
    path = files.join(output, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_and_count(df: DataFrame, output: str, name: str) -> int:
    """Write ``output/name`` and return its row count."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").parquet(
        files.join(output, name)
    )
    return observation.get["rows"]


def recipe(spark: SparkSession, *input_paths: str, **parameters: object) -> str:
    """Return a fingerprint of the parameters and each input file's path, size and modification time."""
    listings = (
        spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
        for path in input_paths
    )
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    input_hashes = [listing.agg(metadata_hash).first()[0] for listing in listings]
    return json.dumps(
        {
            "inputs": dict(zip(map(str, input_paths), input_hashes)),
            "parameters": parameters,
        },
        default=list,
    )


def stage(
    spark: SparkSession,
    output: str,
    made_from: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Reuse ``output/name`` if it is complete and its :func:`recipe` fingerprint matches; otherwise rebuild it."""
    path = files.join(output, name)
    fingerprint_path = files.join(path, "_RECIPE")
    data_glob = files.join(
        path, *(f"{column}=*" for column in partition_by), "*.parquet"
    )
    if (
        files.is_write_complete(spark, path)
        and files.exists(spark, data_glob)
        and files.read_text_file(spark, fingerprint_path) == made_from
    ):
        return spark.read.parquet(path)
    dataset = write_dataset(build(), output, name, partition_by)
    files.write_text_file(spark, fingerprint_path, made_from)
    return dataset


def add_split_column(df: DataFrame, is_valid: Column) -> DataFrame:
    """Label each row as accepted or quarantined. Partitioning by the label writes both in one pass."""
    return df.withColumn(SPLIT_COLUMN, when(is_valid, ACCEPTED).otherwise(QUARANTINE))


def sides(dataset: DataFrame) -> SplitResult:
    """Scans of the ``side=accepted`` and ``side=quarantine`` folders of a dataset."""
    return SplitResult(
        *(
            dataset.filter(col(SPLIT_COLUMN) == label).drop(SPLIT_COLUMN)
            for label in (ACCEPTED, QUARANTINE)
        )
    )


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    output: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> SplitResult:
    """Write accepted and quarantined rows to separate partitions, in one pass and one commit."""
    return sides(
        write_dataset(
            add_split_column(df, is_valid), output, name, [SPLIT_COLUMN, *partition_by]
        )
    )

"""Parse downloaded lines into a typed table, or shard them by probe."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, when

from pingloom import files, scratch
from pingloom.functions.results import NO_PROBE_ID, probe_key
from pingloom.operators.joins import salt
from pingloom.operators.sizing import estimate_size_bytes
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset, write_with_quarantine
from pingloom.sources.records import IS_RECORD, parse_lines, parse_records, read_lines
from pingloom.sources.schemas import RECORD
from pingloom.sources.tables import get_table_path

PROBE_STORE = "records_by_probe"

_BYTES_PER_SHARD = 2**32
_FEWEST_SHARDS, _MOST_SHARDS = 8, 32768


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a status and all schema fields, keeping the raw text only for non-record lines."""
    parsed = parse_lines(lines, *RECORD, "result_entries")
    return parsed.withColumn(
        "line_text", when(col("status") != IS_RECORD, col("line_text"))
    )


@job
def run_typed_records(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write typed records to the accepted output of ``records`` and quarantine other lines with their raw text."""
    written = write_with_quarantine(
        parse_typed_lines(read_lines(spark, downloads)),
        col("status") == IS_RECORD,
        output,
        "records",
    )
    return written.accepted.unionByName(written.quarantine)


@job
def run_probe_store(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Write full records keyed by probe to ``records_by_probe`` and return per-probe statistics.

    Records are hash-partitioned by probe into shard directories and sorted within files. Rebalancing
    splits a shard skewed by a high-volume probe into several files.
    """
    lines = read_lines(spark, downloads)
    num_shards = min(
        max(estimate_size_bytes(lines) // _BYTES_PER_SHARD, _FEWEST_SHARDS),
        _MOST_SHARDS,
    )
    sharded_records = (
        parse_records(lines, "prb_id", "msm_id", "ts", "record_text")
        .select(probe_key(), "ts", "msm_id", "file_name", "record_text")
        .withColumn("shard", _shard_label(col("probe_key"), num_shards))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "probe_key", "ts")
    )
    return (
        write_dataset(sharded_records, output, PROBE_STORE, partition_by=["shard"])
        .groupBy("probe_key")
        .agg(
            count("*").alias("records"),
            count_distinct("msm_id").alias("measurements"),
            count_distinct("file_name").alias("files"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def read_probe_records(
    spark: SparkSession, output: str, probe_id: int | None
) -> DataFrame:
    """Read one probe's records, scanning only its shard. Pass ``None`` for records without a probe ID."""
    store_path = files.join(output, PROBE_STORE)
    schema = "probe_key string, ts bigint, msm_id bigint, file_name string, record_text string, shard string"
    shard_dirs = files.glob(spark, files.join(store_path, "shard=*"))
    num_shards = int(shard_dirs[0].rsplit("-", 1)[1]) if shard_dirs else _FEWEST_SHARDS
    key = lit(NO_PROBE_ID if probe_id is None else str(probe_id))
    predicate = (col("shard") == _shard_label(key, num_shards)) & (
        col("probe_key") == key
    )
    return spark.read.schema(schema).parquet(store_path).filter(predicate).drop("shard")


def _shard_label(key: Column, num_shards: int) -> Column:
    return concat(salt(key, num_shards).cast("string"), lit(f"-of-{num_shards}"))


@query
def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded line as a record, blank or corrupt, and return the main fields of records."""
    return run_typed_records(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    ).select(
        *(
            "line_id",
            "file_name",
            "status",
            "msm_id",
            "prb_id",
            "ts",
            "af",
            "fw",
            "sent",
            "rcvd",
        ),
        *("msm_type", "origin", "dst_addr", "rtt_avg", "result_entries"),
    )


@query
def records_by_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the new downloads by probe and return per-probe statistics."""
    return run_probe_store(
        spark,
        get_table_path(data_dir, "result_lines"),
        scratch.create_scratch_dir(spark),
    )

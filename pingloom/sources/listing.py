"""List directories on the executors, including empty files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from pingloom.session import create_empty_df
from pingloom.sources.schemas import TABLE_SCHEMAS
from pingloom.task_files import supports_sharded_listing, list_shard

# Fetching each file's size and modification time is the bottleneck, so each directory is split into this many shards.
SHARDS_PER_DIR = 16


def list_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for the given file or directory URIs, non-recursively.

    A missing directory yields no rows. Hidden files, whose names start with ``.`` or ``_``, are excluded.
    """
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us"),
        }
    )

    def fetch_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            for entries in list_shard(**task):
                visible_files = [
                    entry
                    for entry in entries
                    if entry.is_file and not entry.base_name.startswith((".", "_"))
                ]
                columns = [
                    [getattr(entry, attr) for entry in visible_files]
                    for attr in ("path", "size", "mtime")
                ]
                yield pa.record_batch(columns, arrow_schema)

    if not uris:
        return create_empty_df(spark, TABLE_SCHEMAS["landed_files"])
    shard_counts = [
        SHARDS_PER_DIR if supports_sharded_listing(uri) else 1 for uri in uris
    ]
    uris_df = spark.createDataFrame(
        pa.table({"uri": list(uris), "shares": shard_counts})
    )
    tasks = uris_df.withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    return tasks.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        fetch_file_metadata, TABLE_SCHEMAS["landed_files"]
    )

"""Locate and read the standard Parquet tables.

Each table is stored in the data directory as ``NAME.parquet``: a single file, a directory of files or,
for the archive and catalog, a partitioned directory maintained by the merge and upsert jobs. Raw file
readers also accept these tables: any path ending in ``.parquet`` is read as a table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_count,
    replace,
    substring_index,
    timestamp_add,
    unix_micros,
    url_decode,
)

from pingloom import files
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.sources.schemas import TABLE_SCHEMAS

# Tables maintained by jobs: table name -> (internal columns, partition column).
_SNAPSHOT_TABLE_SPECS = {
    "probe_results": (
        {"action": "string", "winner_id": "bigint", "copies": "bigint", "day": "date"},
        "day",
    ),
    "msm_catalog": ({"start_year": "int"}, "start_year"),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return files.join(data_dir, f"{table_name}.parquet")


def get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given standard tables in ``data_dir``."""
    return [get_table_path(data_dir, table_name) for table_name in table_names]


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def get_snapshot_table(
    spark: SparkSession, path: str, table_name: str
) -> SnapshotTable:
    """Return the snapshot table for the archive (overwritten per day) or the catalog (overwritten in full)."""
    internal_columns, partition_by = _SNAPSHOT_TABLE_SPECS[table_name]
    schema = ", ".join(
        [
            TABLE_SCHEMAS[table_name],
            *(f"{column} {dtype}" for column, dtype in internal_columns.items()),
        ]
    )
    return SnapshotTable(spark, path, schema, partition_by)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a standard table from ``path``."""
    if (
        table_name in _SNAPSHOT_TABLE_SPECS
        and (snapshot_table := get_snapshot_table(spark, path, table_name)).partitions()
    ):
        return snapshot_table.read().drop(*_SNAPSHOT_TABLE_SPECS[table_name][0])
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(str(path))


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` by name."""
    return read_table(spark, get_table_path(data_dir, table_name), table_name)


def read_text(
    spark: SparkSession,
    path: str,
    whole_files: bool = False,
    separator: str | None = None,
) -> DataFrame:
    """Read lines, or whole files, from a file, a directory (non-recursive) or a glob of either.

    ``separator`` overrides the default line delimiter.
    """
    # recursiveFileLookup disables partition discovery, which would otherwise read only key=value subdirectories.
    text_df = spark.read.text(
        str(path), wholetext=whole_files, lineSep=separator, recursiveFileLookup=True
    )
    depth = sum(1 for part in files.qualify_path(spark, path).split("/") if part)
    return text_df.filter(
        regexp_count("_metadata.file_path", lit("[^/]+")) <= depth + 1
    )


def require_one_source(**paths: str | None) -> None:
    """Raise ``ValueError`` unless exactly one of a job's mutually exclusive inputs is provided."""
    if sum(path is not None for path in paths.values()) != 1:
        raise ValueError(f"Give exactly one of: {', '.join(paths)}")


def source_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def source_name() -> Column:
    """Return the name of each row's source file."""
    return substring_index(source_path(), "/", -1)


def source_modified_at() -> Column:
    """Return the modification time of each row's source file as a UTC ``timestamp_ntz``."""
    micros = unix_micros(col("_metadata.file_modification_time"))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))

"""Load dated IP range files into the table used by the geolocation jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from pingloom import scratch
from pingloom.functions.addresses import IPV4_MAX
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.locations import (
    parse_database_date,
    get_database_files_by_date,
    read_range_lines,
)
from pingloom.sources.tables import get_table_path

# Coverage counting is partitioned into blocks of this many addresses so that no task holds an entire database.
_BLOCK_SIZE = 1 << 24


def count_coverage(ranges: DataFrame) -> DataFrame:
    """Count the ``addresses`` in at least one range and the ``overlap_addresses`` in several, per ``db_file``."""
    block_start = col("block") * _BLOCK_SIZE
    start_event = struct(
        greatest("lo", block_start).alias("edge"), lit(1).alias("change")
    )
    end_event = struct(
        least(col("hi") + 1, block_start + _BLOCK_SIZE).alias("edge"),
        lit(-1).alias("change"),
    )
    boundaries = (
        ranges.withColumn(
            "block",
            explode(
                sequence(floor(col("lo") / _BLOCK_SIZE), floor(col("hi") / _BLOCK_SIZE))
            ),
        )
        .select("db_file", "block", inline(array(start_event, end_event)))
        .groupBy("db_file", "block", "edge")
        .agg(F.sum("change").alias("change"))
    )
    block_window = Window.partitionBy("db_file", "block").orderBy("edge")
    segments = boundaries.withColumns(
        {
            "depth": F.sum("change").over(block_window),
            "width": lead("edge").over(block_window) - col("edge"),
        }
    )
    return segments.groupBy("db_file").agg(
        F.sum(when(col("depth") > 0, col("width"))).alias("addresses"),
        F.sum(when(col("depth") > 1, col("width"))).alias("overlap_addresses"),
    )


@job
def run_range_load(
    spark: SparkSession, ranges: str, output: str, delimiter: str = ","
) -> DataFrame:
    """Write the valid ranges of all dated databases to ``geo_ranges.parquet``, and report on each file.

    Ranges that are reversed or no IPv4 addresses, and unreadable lines, go to ``rejected_ranges``.
    """
    lines = read_range_lines(spark, ranges, delimiter)
    latest_date = max(get_database_files_by_date(lines, required=True))
    has_valid_bounds = (col("lo") >= 0) & col("hi").between(col("lo"), IPV4_MAX)
    is_valid = has_valid_bounds.eqNullSafe(True) & col("unreadable").isNull()
    db_date = col("db_date")
    dated_lines = lines.filter(parse_database_date().isNotNull())
    loaded = write_dataset(
        dated_lines.filter(is_valid).drop("unreadable"), output, "geo_ranges.parquet"
    )
    write_dataset(dated_lines.filter(~is_valid), output, "rejected_ranges")

    counts = (
        lines.groupBy("db_file")
        .agg(count("*").alias("ranges"), count_if(~is_valid).alias("rejected"))
        .join(
            loaded.groupBy("db_file").agg(count("*").alias("loaded")), "db_file", "left"
        )
        .join(count_coverage(loaded), "db_file", "left")
        .withColumn("db_date", parse_database_date())
    )
    status = (
        when(db_date.isNull(), "ignored")
        .when(db_date == latest_date, "current")
        .otherwise("superseded")
    )
    metric_cols = ("loaded", "rejected", "addresses", "overlap_addresses")
    return counts.select(
        *("db_file", "db_date", status.alias("status"), "ranges"),
        *(
            when(db_date.isNotNull(), zeroifnull(name)).alias(name)
            for name in metric_cols
        ),
    )


@query
def load_geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocation file's status, loaded and rejected range counts, and address coverage."""
    return run_range_load(
        spark, get_table_path(data_dir, "geo_ranges"), scratch.create_scratch_dir(spark)
    )

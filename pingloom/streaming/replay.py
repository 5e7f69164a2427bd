"""Replay historical data through a streaming job in its original arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from pingloom import files, scratch
from pingloom.functions.clock import epoch_minute
from pingloom.operators.sizing import estimate_size_bytes
from pingloom.sources.tables import load
from pingloom.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 2**26


def replay(
    df: DataFrame,
    arrival_order: Column,
    job_factory: Callable[..., StreamJob],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run a new job over ``df``, split into roughly equal batches by the numeric ``arrival_order`` column.

    The job stops after each batch and resumes from its checkpoint for the next, simulating
    scheduled runs. Rows with the same ``arrival_order`` are assigned to the same batch.
    """
    spark = df.sparkSession
    quantiles = [
        batch_index / num_batches for batch_index in range(1, num_batches)
    ] or [1.0]
    upper_bounds = df.agg(percentile_approx(arrival_order, quantiles)).first()[0] or []
    batch_index_expr = sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds), lit(0)
    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _BYTES_PER_STATE_PARTITION,
    )
    job = job_factory(
        spark, scratch.create_scratch_dir(spark), state_partitions=num_partitions
    )
    with scratch.working_folder(spark) as temp_dir:
        staging_dir = files.join(temp_dir, "waiting")
        landing_dir = files.join(temp_dir, "inbox")
        df.withColumn("delivery", batch_index_expr).write.partitionBy(
            "delivery"
        ).parquet(staging_dir)
        for batch_index in range(num_batches):
            if files.exists(
                spark, batch_dir := files.join(staging_dir, f"delivery={batch_index}")
            ):
                files.move(spark, batch_dir, files.join(landing_dir, str(batch_index)))
                job.run(
                    spark.readStream.schema(df.schema).parquet(
                        files.join(landing_dir, "*")
                    )
                )
    job.finish()
    return job.result()


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *columns: str,
) -> DataFrame:
    """Replay the given columns (all by default) of the archive in ``data_dir``, ordered by ``fetched_at``."""
    results_df = load(spark, data_dir, "probe_results")
    input_df = results_df.select("fetched_at", *columns) if columns else results_df
    return replay(input_df, epoch_minute(col("fetched_at")), job_factory)

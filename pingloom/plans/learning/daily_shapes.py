"""Cluster broadband lines by their daily latency pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from pingloom import scratch
from pingloom.functions.clock import epoch_hour
from pingloom.operators.joins import lookup
from pingloom.plans.panel.hourly import local_hour
from pingloom.plans.panel.loading import get_latest_profiles, is_valid_report
from pingloom.registry import job, query
from pingloom.sinks.datasets import write_dataset
from pingloom.sources.panel import read_reports, read_unit_entries
from pingloom.sources.tables import get_table_paths

NUM_CLUSTERS = 4

_HOURS = range(24)
_SEEDS = range(10)


def compute_latency_shapes(valid_reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each unit's ``shape``: mean RTT per local hour divided by its overall mean, or 1 for missing hours."""
    by_utc_hour = (
        valid_reports.filter(col("rtt_avg") > 0)
        .groupBy("unit_id", F.hour("dtime"))
        .agg(
            F.min(epoch_hour(col("dtime"))).alias("hour_start"),
            count("*").alias("reports"),
            avg("rtt_avg").alias("rtt"),
        )
    )
    hourly = by_utc_hour.join(profiles.filter(col("utc_offset").isNotNull()), "unit_id")
    unit_stats = hourly.groupBy("unit_id").agg(
        F.sum("reports").alias("reports"),
        (F.sum(col("rtt") * col("reports")) / F.sum("reports")).alias("mean"),
        map_from_entries(
            collect_list(struct(local_hour(col("hour_start")), "rtt"))
        ).alias("by_hour"),
    )
    shape = transform(
        lit(list(_HOURS)),
        lambda hour: coalesce(col("by_hour")[hour] / col("mean"), lit(1.0)),
    )
    return unit_stats.select("unit_id", "reports", shape.alias("shape"))


def assign_clusters(shapes: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Run k-means to convergence and add ``cluster_id``. ``shapes`` should already be materialized.

    Retries with a different seed if any cluster is empty.
    """
    effective_k = shapes.select("shape").distinct().limit(clusters).count()
    if effective_k < 2:
        return shapes.withColumn("cluster_id", lit(0))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    for seed in _SEEDS:
        model = KMeans(
            k=effective_k, seed=seed, initSteps=2 + seed, maxIter=300, tol=1e-6
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return (
        model.transform(features_df)
        .drop("features")
        .withColumnRenamed("prediction", "cluster_id")
    )


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size (``members``) and centroid (``centre``)."""
    centroid = array(*(avg(col("shape")[hour]) for hour in _HOURS))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("members"), centroid.alias("centre")
    )


@job
def run_shape_clustering(
    spark: SparkSession,
    reports: str,
    units: str,
    output: str,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Write ``cluster_centres`` and ``unit_clusters`` (each unit's cluster and distance to its centroid)."""
    valid_df = read_reports(spark, reports).filter(is_valid_report())
    shapes = scratch.materialize(
        compute_latency_shapes(
            valid_df, get_latest_profiles(read_unit_entries(spark, units))
        )
    )
    assignments = assign_clusters(shapes, clusters)
    centroids = write_dataset(cluster_centres(assignments), output, "cluster_centres")
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = lookup(assignments, centroids, ["cluster_id"], spread_by="unit_id")
    return write_dataset(
        with_centroids.select(
            "unit_id", "reports", "cluster_id", distance.alias("distance")
        ),
        output,
        "unit_clusters",
    )


@query
def cluster_unit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group broadband lines into four clusters by daily latency pattern to identify evening congestion."""
    reports_path, units_path = get_table_paths(data_dir, "udp_latency", "unit_info")
    return run_shape_clustering(
        spark, reports_path, units_path, scratch.create_scratch_dir(spark)
    )

"""Iterative graph algorithms on an edge DataFrame with the columns ``src`` and ``dst``.

State is checkpointed to shared storage every few steps to truncate the lineage and survive executor
loss. Each checkpoint is deleted once the next is written. No step requires all edges of a node
to be in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from pingloom.operators.joins import join_on, lookup, salt, with_group_aggregates
from pingloom.scratch import materialize, materialize_with_metrics, release

# Steps between checkpoints. They run as one query plan and so reuse a single shuffle of the edges.
STEPS_PER_CHECKPOINT = 5
# A node's edges are salted into buckets of about this size, each with its own join key.
EDGES_PER_SALT_BUCKET = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in it. That root node is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes converges in about log(n) iterations rather than n.
    """
    src = col("src")
    dst = col("dst")
    min_node = col("least")

    def normalize_edges(df: DataFrame) -> DataFrame:
        oriented = df.select(
            greatest(src, dst).alias("src"), least(src, dst).alias("dst")
        )
        return oriented.filter(src != dst).distinct()

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return with_group_aggregates(
            df, ["src"], "dst", {"least": (F.min, least(src, dst))}
        )

    current_edges = materialize(normalize_edges(edges))
    while not _is_star_forest(current_edges):
        symmetric = with_min_neighbour(
            current_edges.union(current_edges.select(dst, src))
        )
        large_star = materialize(
            normalize_edges(
                symmetric.filter(dst > src).select(
                    dst.alias("src"), min_node.alias("dst")
                )
            )
        )
        small_star = with_min_neighbour(large_star).select(
            explode(array(src, dst)).alias("src"), min_node.alias("dst")
        )
        release(current_edges)
        current_edges = materialize(normalize_edges(small_star))
        release(large_star)
    return current_edges.select(src.alias("node"), dst.alias("component"))


def compute_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``node`` with its hop ``distance`` to the nearest target and the ``next_node`` on that path.

    Ties go to the smallest ``next_node``. Both columns are null if no target is reachable.
    ``edges`` should be materialized.
    """
    nodes = materialize(
        compute_degrees(edges).withColumn("fan_out", col("in_links") + 1)
    )
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "1 AS length").union(
        nodes.selectExpr("node", "node", "0")
    )
    salted_edges = _build_salted_edges(reversed_edges, nodes)
    distances = nodes.join(targets, "node", "left_semi").withColumn("distance", lit(0))
    steps = 0
    max_distance = 0
    while max_distance == steps:
        checkpoint = distances
        for _ in range(STEPS_PER_CHECKPOINT):
            candidates = _join_node_states(distances, salted_edges).selectExpr(
                "dst AS node", "dst_fan_out AS fan_out", "distance + length AS offer"
            )
            distances = candidates.groupBy("node", "fan_out").agg(
                F.min("offer").alias("distance")
            )
        distances, metrics = materialize_with_metrics(
            distances, furthest=F.max("distance")
        )
        release(checkpoint)
        steps = steps + STEPS_PER_CHECKPOINT
        max_distance = metrics["furthest"]
    release(salted_edges)

    dst_distances = distances.selectExpr("node AS dst", "distance AS remaining")
    in_degrees = nodes.selectExpr("node AS dst", "in_links AS count")
    candidate_hops = lookup(
        edges, dst_distances, ["dst"], "src", "inner", key_counts=in_degrees
    )
    next_hops = candidate_hops.groupBy(col("src").alias("node")).agg(
        F.min(struct("remaining", "dst")).alias("best")
    )
    paths = nodes.join(distances.drop("fan_out"), "node", "left").join(
        next_hops, "node", "left"
    )
    return paths.select(
        "node",
        "distance",
        when(col("distance") > 0, col("best.dst")).alias("next_node"),
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its in-degree (``in_links``) and out-degree (``out_links``)."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_links"),
        count_if(col("end") == 0).alias("out_links"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's degrees and PageRank ``score``. ``edges`` should be deduplicated and materialized.

    Teleport mass, including the entire score of dangling nodes, is redistributed uniformly through a
    virtual node with a null ID, so no step has to wait for a global sum. The virtual node starts with
    the total score, and an extra first step distributes it.
    """
    nodes, metrics = materialize_with_metrics(compute_degrees(edges), nodes=count("*"))
    null_id = lit(None).cast(nodes.schema["node"].dataType)
    virtual_node = [
        null_id.alias("node"),
        lit(metrics["nodes"]).cast("bigint").alias("fan_out"),
    ]
    scores = nodes.limit(1).select(*virtual_node, lit(1.0).alias("score"))
    out_degrees = nodes.select("node", col("out_links").alias("fan_out")).union(
        scores.drop("score")
    )
    salted_edges = _build_salted_edges(
        edges.union(nodes.select(null_id, "node")), out_degrees
    )

    contribution = try_divide("score", "fan_out") * when(
        col("node").isNull(), 1
    ).otherwise(damping)
    teleport_mass = contribution * when(col("dst_fan_out") == 0, 1).otherwise(
        1 - damping
    )
    dst_message = struct(
        col("dst").alias("node"),
        col("dst_fan_out").alias("fan_out"),
        contribution.alias("score"),
    )
    messages = inline(
        array(dst_message, struct(*virtual_node, teleport_mass.alias("score")))
    )
    checkpoint = scores
    for step in range(1, iterations + 2):
        scores = (
            _join_node_states(scores, salted_edges)
            .select(messages)
            .groupBy("node", "fan_out")
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    return nodes.join(scores.drop("fan_out"), "node")


def _build_salted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize edges keyed by source ``node`` and salt bucket (``slice``), with the destination's ``dst_fan_out``.

    ``nodes`` provides each node's ``fan_out``: its out-degree in ``edges``.
    """
    degrees = nodes.select("node", "fan_out")
    src_counts = degrees.toDF("node", "count")
    dst_counts = edges.groupBy("dst").count()
    out_edges = edges.withColumnRenamed("src", "node")
    with_degree = lookup(
        out_edges,
        degrees,
        ["node"],
        "dst",
        "inner",
        nulls_match=True,
        key_counts=src_counts,
    )
    salted = with_degree.withColumn("slice", salt("dst", _max_salt() + 1)).drop(
        "fan_out"
    )
    return materialize(
        lookup(
            salted,
            degrees.toDF("dst", "dst_fan_out"),
            ["dst"],
            "node",
            "inner",
            key_counts=dst_counts,
        )
    )


def _join_node_states(states: DataFrame, salted_edges: DataFrame) -> DataFrame:
    """Join each edge to the state of its source node, replicating the state once per salt bucket."""
    replicated = states.withColumn("slice", explode(sequence(lit(0), _max_salt())))
    return join_on(salted_edges, replicated, ["node", "slice"], nulls_match=True)


def _max_salt() -> Column:
    return (col("fan_out") / EDGES_PER_SALT_BUCKET).cast("int")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root, and no root has outgoing edges."""
    return (
        compute_degrees(edges)
        .filter("out_links > 1 OR (out_links = 1 AND in_links > 0)")
        .isEmpty()
    )

"""Build and analyse the directed router graph.

A link connects one hop's responder to the next hop's if both replied, their addresses differ, and the hop
number increases by exactly one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from pingloom import scratch
from pingloom.functions.results import TRACEROUTE, is_type, is_valid_rtt, present
from pingloom.operators.graphs import compute_degrees, compute_shortest_paths, page_rank
from pingloom.operators.quantiles import compute_exact_quantiles
from pingloom.operators.sketches import find_heavy_hitters
from pingloom.registry import query
from pingloom.sources.tables import load

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85
HEAVY_HITTER_SHARE = 0.002


def extract_traversed_links(results: DataFrame) -> DataFrame:
    """Return one row per link traversal, with the probe, timestamp and ``delay`` added by the link.

    A hop's delay is the minimum valid round-trip time among its responder's replies.
    """

    def merge_reply(acc: Column, reply: Column) -> Column:
        address = coalesce(acc["addr"], reply["addr"])
        rtt = when(
            (reply["addr"] == address) & is_valid_rtt(reply["rtt"]), reply["rtt"]
        )
        return struct(
            acc["number"].alias("number"),
            address.alias("addr"),
            least(acc["rtt"], rtt).alias("rtt"),
        )

    def summarise_hop(hop: Column) -> Column:
        initial = struct(hop["hop"], lit(None), lit(None)).cast(
            "struct<number: int, addr: string, rtt: double>"
        )
        return aggregate(hop["replies"], initial, merge_reply)

    path = col("path")
    hop_pairs = arrays_zip(
        path.alias("near"), F.slice(path, 2, size(path)).alias("far")
    )
    near, far = col("near"), col("far")
    return (
        results.filter(is_type(TRACEROUTE))
        .withColumn("path", transform("hops", summarise_hop))
        .select("prb_id", "ts", inline(hop_pairs))
        .filter(
            (near["addr"] != far["addr"])
            & (far["number"].cast("bigint") - near["number"] == 1)
        )
        .select(
            near["addr"].alias("from_addr"),
            far["addr"].alias("to_addr"),
            "prb_id",
            "ts",
            (far["rtt"] - near["rtt"]).alias("delay"),
        )
    )


def describe_links(results: DataFrame) -> DataFrame:
    """Compute each link's usage counts, first and last seen timestamps, and exact median delay."""
    aggregates = [
        count("*").alias("traversals"),
        count_distinct("prb_id").alias("probes"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    ]
    traversals = scratch.materialize(extract_traversed_links(results))
    links = scratch.materialize(
        compute_exact_quantiles(
            traversals,
            ["from_addr", "to_addr"],
            "delay",
            {"median_delay_ms": 0.5},
            aggregates,
        )
    )
    scratch.release(traversals)
    return links.withColumn("median_delay_ms", F.round("median_delay_ms", 4))


def build_router_graph(results: DataFrame) -> DataFrame:
    """Return the distinct links as a materialized edge list."""
    return scratch.materialize(
        extract_traversed_links(results)
        .selectExpr("from_addr AS src", "to_addr AS dst")
        .distinct()
    )


def compute_distances_to_top_destination(results: DataFrame) -> DataFrame:
    """Compute each address's shortest-path distance and next hop to the most frequently traced destination."""
    traceroutes = results.filter(is_type(TRACEROUTE) & col("dst_addr").isNotNull())
    top_destination = (
        traceroutes.groupBy(col("dst_addr").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    edges = build_router_graph(results)
    distances = compute_degrees(edges).join(
        compute_shortest_paths(edges, top_destination), "node", "left"
    )
    return distances.select(
        col("node").alias("addr"), "distance", col("next_node").alias("next_addr")
    )


def find_top_responders(
    results: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return addresses that sent roughly ``min_share`` or more of all traceroute replies, with estimated counts."""
    addresses = flatten(present(col("hops.replies")))["addr"]
    replies = results.filter(is_type(TRACEROUTE)).select(
        explode(addresses).alias("addr")
    )
    return find_heavy_hitters(replies, "addr", min_share).toDF(
        "addr", "replies", "total_replies"
    )


@query
def router_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and delay statistics for every link between two routers."""
    return describe_links(load(spark, data_dir, "probe_results"))


@query
def router_distance_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each router's minimum hop count to the most traced destination, using links from all traceroutes."""
    return compute_distances_to_top_destination(load(spark, data_dir, "probe_results"))


@query
def router_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the router graph; a high rank means many paths depend on it."""
    edges = build_router_graph(load(spark, data_dir, "probe_results"))
    return page_rank(edges, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING).withColumnRenamed(
        "node", "addr"
    )


@query
def approx_heavy_routers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses with the largest share of traceroute replies, with approximate counts."""
    return find_top_responders(load(spark, data_dir, "probe_results"))

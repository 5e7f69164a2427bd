"""Tests for the router graph and probe groups, using pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict

from pingloom import files, scratch
from pingloom.operators import graphs
from pingloom.plans.routes.routers import router_distance_to_target, router_rank
from pingloom.registry import get_sql_definition
from tests.comparing import assert_same_rows, connect
from tests.made_up import read_table_rows, traceroute


def fetch_router_links(data_dir):
    with connect(data_dir) as conn:
        return [
            row[:2]
            for row in conn.execute(get_sql_definition("router_links")).fetchall()
        ]


def expected_ranks(data_dir):
    edges = fetch_router_links(data_dir)
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = set(out_degree | in_degree)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return [(node, in_degree[node], out_degree[node], ranks[node]) for node in nodes]


def expected_distances(data_dir):
    edges = fetch_router_links(data_dir)
    trace_counts = Counter(
        row["dst_addr"]
        for row in read_table_rows(data_dir, "probe_results")
        if row["msm_type"] == "traceroute"
    )
    target = min(
        (addr for addr in trace_counts if addr is not None),
        key=lambda addr: (-trace_counts[addr], addr),
    )
    visited, frontier = {target: (0, None)}, {target}
    while frontier:
        frontier_edges = sorted(
            (src, dst) for src, dst in edges if dst in frontier and src not in visited
        )
        for src, dst in frontier_edges:
            visited.setdefault(src, (visited[dst][0] + 1, dst))
        frontier = {src for src, _ in frontier_edges}
    return [
        (node, *visited.get(node, (None, None)))
        for node in {endpoint for edge in edges for endpoint in edge}
    ]


def expected_groups(data_dir):
    origins = defaultdict(set)
    for row in read_table_rows(data_dir, "probe_results"):
        if row["prb_id"] is not None:
            ipv4_match = re.fullmatch(
                r"[0-9]{1,3}(\.[0-9]{1,3}){3}", row["origin"] or ""
            )
            origins[row["prb_id"]] |= (
                {row["origin"]}
                if ipv4_match and max(map(int, ipv4_match[0].split("."))) < 256
                else set()
            )
    groups = []
    for probe, addresses in origins.items():
        overlapping = [group for group in groups if group[1] & addresses]
        merged = (
            {probe}.union(*(group[0] for group in overlapping)),
            addresses.union(*(group[1] for group in overlapping)),
        )
        groups = [group for group in groups if group not in overlapping] + [merged]
    return [
        (probe, min(probes), len(probes), len(addresses))
        for probes, addresses in groups
        for probe in probes
    ]


def test_unresponsive_target_is_unreachable_from_all_routers(spark, tables):
    data_dir = tables(probe_results=[traceroute("a", "b", dst_addr="silent")])
    assert_same_rows(
        router_distance_to_target(spark, data_dir).collect(),
        [("a", None, None), ("b", None, None)],
    )


def test_connected_components_keeps_only_final_scratch_table(spark):
    scratch_glob = files.join(scratch.get_scratch_root(spark), "pingloom-*")
    initial_count = len(files.glob(spark, scratch_glob))
    components_df = graphs.connected_components(
        spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert_same_rows(components_df.collect(), [(node, 0) for node in range(1, 10)])
    assert len(files.glob(spark, scratch_glob)) == initial_count + 1

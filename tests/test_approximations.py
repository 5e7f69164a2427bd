"""Test that approximate queries stay within their documented error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pingloom.plans.pings.latency import approx_rtt_quantiles
from pingloom.plans.routes.routers import approx_heavy_routers
from pingloom.plans.timing.gaps import approx_gap_quantiles
from pingloom.registry import get_sql_definition
from tests.comparing import assert_same_rows, connect
from tests.made_up import ping


def fetch_reference_rows(data_dir, query_name, columns):
    with connect(data_dir) as conn:
        return conn.execute(
            f"SELECT {columns} FROM ({get_sql_definition(query_name)})"
        ).fetchall()


def assert_near_rank(value, quantile, sorted_values, rank_error):
    low_rank = bisect_left(sorted_values, value)
    high_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert low_rank < high_rank
    assert (
        low_rank - tolerance <= quantile * len(sorted_values) <= high_rank + tolerance
    )


def test_gap_quantiles(spark, data_dir):
    gaps = sorted(
        gap for (gap,) in fetch_reference_rows(data_dir, "probe_gaps", "gap_s")
    )
    actual = approx_gap_quantiles(spark, data_dir).collect()
    assert [(row["pct"], row["gaps"]) for row in actual] == [
        (pct, len(gaps)) for pct in (10, 20, 25, 50, 75, 90)
    ]
    for row in actual:
        assert_near_rank(row["gap_s"], row["pct"] / 100, gaps, 0.001)


def test_gap_quantiles_when_all_gaps_are_zero(spark, tables):
    actual = approx_gap_quantiles(spark, tables(probe_results=[ping(5)] * 3))
    assert_same_rows(actual.select("gaps", "gap_s").collect(), [(2, 0)] * 6)


def test_rtt_quantiles(spark, data_dir):
    samples = defaultdict(list)
    for origin, rtt in fetch_reference_rows(data_dir, "rtt_samples", "origin, rtt"):
        ipv4_match = re.fullmatch(
            r"([0-9]{1,3}\.[0-9]{1,3})\.[0-9]{1,3}\.[0-9]{1,3}", origin or ""
        )
        if ipv4_match and max(map(int, origin.split("."))) < 256:
            samples[ipv4_match[1]].append(rtt)
    actual = approx_rtt_quantiles(spark, data_dir).collect()
    assert {row["prefix"]: row["samples"] for row in actual} == {
        prefix: len(rtts) for prefix, rtts in samples.items()
    }
    for row in actual:
        for percentile in (50, 90, 99):
            assert_near_rank(
                row[f"p{percentile}"],
                percentile / 100,
                sorted(samples[row["prefix"]]),
                0.005,
            )


def test_heavy_routers(spark, data_dir):
    reply_counts = Counter(
        addr
        for (addr,) in fetch_reference_rows(data_dir, "hop_replies", "addr")
        if addr is not None
    )
    total = reply_counts.total()
    actual = approx_heavy_routers(spark, data_dir).collect()
    assert {addr for addr, count in reply_counts.items() if count >= 0.002 * total} <= {
        row["addr"] for row in actual
    }
    for addr, estimate, total_replies in actual:
        assert total_replies == total
        assert abs(estimate - reply_counts[addr]) <= 0.001 * total <= reply_counts[addr]

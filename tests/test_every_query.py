"""Tests for invariants shared by all queries and for the physical plans of representative queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pingloom import registry
from pingloom.plans.loss.packet_loss import compute_loss_by_origin
from pingloom.plans.panel.hourly import load_unit_hours
from pingloom.plans.pings.latency import approx_rtt_quantiles
from pingloom.plans.timing.gaps import count_gaps, count_measurements_per_second
from pingloom.sources.archive import read_archive
from pingloom.sources.locations import build_ipv4_index, get_latest_database, geolocate
from pingloom.sources.records import parse_records
from pingloom.sources.tables import load, get_table_path
from tests.comparing import get_physical_plan
from tests.concurrently import run_for_selected_queries

# Aggregate queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "address_family_census": 2,
    "gap_statistics": 1,
    "gap_statistics_from_summary": 1,
    "summary_statistics": 3,
}
QUERIES_REQUIRING_GEO_DB = ("geo_enrich_records", "load_geo_ranges")


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty_dir):
    return run_for_selected_queries(
        request, lambda name: registry.get_queries()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize(
    "name",
    [name for name in registry.get_queries() if name not in QUERIES_REQUIRING_GEO_DB],
)
def test_query_handles_empty_tables(results_without_input, name):
    assert len(results_without_input[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_every_entry_point_has_docstring():
    assert all(
        func.__doc__
        for func in (*registry.get_queries().values(), *registry.get_jobs().values())
    )


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_loss_by_origin_scans_and_shuffles_once_with_partial_aggregation(
    spark, sample_dir
):
    operators = get_plan_operators(
        compute_loss_by_origin(
            parse_records(
                load(spark, sample_dir, "result_lines"), "origin", "sent", "rcvd"
            )
        )
    )
    assert [
        op for op in operators if op not in ("Project", "Filter", "AdaptiveSparkPlan")
    ] == [*("Scan", "Generate", "HashAggregate", "Exchange", "HashAggregate")]


def test_geolocate_does_not_shuffle_probe_results(spark, sample_dir):
    index = build_ipv4_index(
        get_latest_database(load(spark, sample_dir, "geo_ranges")), "city"
    )
    geolocated_df = geolocate(
        load(spark, sample_dir, "probe_results"), index, "origin", "result_id"
    )
    operators = get_plan_operators(geolocated_df)
    assert [op for op in operators if "Join" in op] == ["BroadcastHashJoin"] * 2
    # The only shuffle deduplicates the index's dense blocks (those flagged `crowded`).
    assert re.findall(
        r"hashpartitioning\((\w+)#\w+, (\w+)", get_physical_plan(geolocated_df)
    ) == [("block", "crowded")]


def test_count_gaps_scans_archive_once(spark, sample_dir):
    gaps_df = count_gaps(
        count_measurements_per_second(load(spark, sample_dir, "probe_results"))
    )
    gaps_df.collect()
    assert (
        get_physical_plan(gaps_df).split("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    probe_df = read_archive(
        spark, get_table_path(sample_dir, "probe_results"), "ts", probe_id=7
    )
    assert "EqualTo(prb_id,7)" in get_physical_plan(probe_df)
    assert "GreaterThanOrEqual(successes,0)" in get_physical_plan(
        load_unit_hours(spark, sample_dir)
    )
    read_schema = "ReadSchema: struct<msm_type:string,origin:string,packets:array<struct<rtt:double,dup:int>>>"
    assert read_schema in get_physical_plan(approx_rtt_quantiles(spark, sample_dir))


@pytest.mark.parametrize(
    "export", ["ping_table_export", "dns_qtypes_export", "probe_summary"]
)
def test_lines_are_parsed_once_with_broadcast_disabled(
    spark, sample_dir, no_broadcast, monkeypatch, export
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(registry.get_queries()[export](spark, sample_dir)))
    assert "".join(plans).count(
        "result_lines.parquet"
    ) == 1 and "SortMergeJoin" in "".join(plans)

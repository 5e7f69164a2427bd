"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from json import dumps

from pingloom import registry
from pingloom.plans.summaries import by_key, statistics
from tests.comparing import assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    MARCH_1,
    lookup,
    make_measurement,
    ping,
    record,
    traceroute,
)

# 2012-01-01 00:00:00 UTC
NEW_YEAR = 1325376000


def assert_query_returns(spark, name, data_dir, expected, *columns):
    assert_same_rows(
        registry.get_queries()[name](spark, data_dir).select(*columns or "*").collect(),
        expected,
    )


def report(unit, hour, successes, failures):
    dtime = datetime(2012, 1, 1) + timedelta(hours=hour)
    return {
        "unit_id": unit,
        "dtime": dtime,
        "successes": successes,
        "failures": failures,
    }


def make_profile(unit, isp, **overrides):
    return {"info_file": "units.2012.json", "unit_id": unit, "isp": isp} | overrides


def place(network, **fields):
    start_ip = int(IPv4Address(f"{network}.0"))
    return {
        "db_file": "places.2016-1-1.dat",
        "lo": start_ip,
        "hi": start_ip + 255,
    } | fields


def downloaded(*lines):
    return [
        {"line_text": line if isinstance(line, str) else dumps(line)} for line in lines
    ]


def test_rtt_anomalies_flags_pings_above_ten_mads(spark, tables):
    # The median is 12 and the absolute deviations are 0, 0, 0, 1, 1, 1, 1, 2, 10 and 11, so their median (MAD) is 1.
    rtts = [10.0, 11.0, 11.0, 12.0, 12.0, 12.0, 13.0, 13.0, 22.0, 23.0]
    series = [ping(second, rtt_avg=rtt) for second, rtt in enumerate(rtts)]
    too_short = [
        ping(second, rtt_avg=rtt, prb_id=11)
        for second, rtt in enumerate([*rtts[:8], 900.0])
    ]
    constant = [
        ping(second, rtt_avg=rtt, prb_id=12)
        for second, rtt in enumerate([5.0] * 9 + [900.0])
    ]
    data_dir = tables(
        probe_results=[
            ping(0, rtt_avg=900.0),
            *series,
            ping(99, rtt_avg=-1.0),
            *too_short,
            *constant,
        ]
    )
    assert_query_returns(
        spark, "rtt_anomalies", data_dir, [(11, 1, 10, 9, 23.0, 12.0, 1.0, 11.0)]
    )


def test_failure_scope_identifies_endpoint_with_other_failing_paths(spark, tables):
    paths = [
        (1, "a", 1),
        (1, "a", 0),
        (1, "b", 9),
        (2, "a", 9),
        (2, "c", 0),
        (3, "d", 9),
        (4, "d", 9),
        (4, "d", 0),
    ]
    pings = [
        ping(5, lost, prb_id=probe, dst_addr=address)
        for probe, address, lost in [*paths, (4, "d", 0)]
    ]
    expected = [
        (1, "a", 0, 1, 1, 1, 1, "both"),
        (1, "b", 0, 1, 1, 0, 0, "probe"),
        (2, "a", 0, 1, 0, 1, 1, "destination"),
        (3, "d", 0, 0, 0, 1, 0, "neither"),
    ]
    assert_query_returns(
        spark,
        "failure_scope",
        tables(probe_results=[*pings, ping(HOUR, prb_id=1)]),
        expected,
    )


def test_isp_reliability_ends_outage_at_unobserved_hour(spark, tables):
    hourly_counts = [
        (1, 0, 10, 0),
        (1, 1, 9, 1),
        (1, 2, 0, 10),
        (1, 3, 0, 0),
        (1, 4, 5, 5),
        (1, 5, 10, 0),
        (2, 0, 10, 0),
    ]
    reports = [
        {
            "unit_id": unit,
            "dtime": datetime(2012, 1, 1, hour),
            "successes": successes,
            "failures": failures,
        }
        for unit, hour, successes, failures in hourly_counts
    ]
    profiles = [
        {"info_file": "units.2012.json", "unit_id": 1, "isp": isp, "technology": "dsl"}
        for isp in ("Old", " Net ")
    ]
    expected = [
        ("net", "dsl", 5, 3, 2, 0.4, 1.0, 1.5),
        (None, None, 1, 0, 0, 1.0, None, None),
    ]
    assert_query_returns(
        spark,
        "isp_reliability",
        tables(udp_latency=reports, unit_info=profiles),
        expected,
    )


def test_dual_stack_comparison_joins_ipv4_and_ipv6_by_target(spark, tables):
    ipv4_pings = [
        ping(0, 1, rtt_avg=10.0),
        ping(1, 2, rtt_avg=30.0),
        ping(2, 3, rtt_avg=-1.0),
        ping(0, prb_id=11),
    ]
    data_dir = tables(
        probe_results=[*ipv4_pings, ping(0, 5, msm_id=2, af=6, rtt_avg=50.0)],
        msm_catalog=[make_measurement(1), make_measurement(2)],
    )
    assert_query_returns(
        spark,
        "dual_stack_comparison",
        data_dir,
        [(10, "one.example", 3, 1, 0.2, 0.5, 20.0, 50.0, 2.5)],
    )


def test_failure_rates_use_type_specific_criteria(spark, tables):
    results = [
        *(
            ping(0),
            ping(0, 1),
            ping(0, sent=0),
            lookup(0),
            lookup(0, "AAAA"),
            lookup(0, "AAAA"),
            lookup(0, "AAAA"),
        ),
        traceroute("a", "b", dst_addr="c"),
    ]
    expected = [
        (10, "ping", 3, 2, 1, 0.5),
        (10, "dns", 4, 4, 1, 0.25),
        (10, "traceroute", 1, 1, 1, 1.0),
    ]
    assert_query_returns(
        spark, "failure_rates_all_types", tables(probe_results=results), expected
    )


def test_archive_listing_reconciliation_detects_all_four_mismatch_types(spark, tables):
    sizes = {
        "2016-03-01_ping.1": 9,
        "2016-03-01_ping.2": 0,
        "2016-03-01_ping.3": 9,
        "2016-03-01-00-00_Ping.3": 9,
    }
    listing = [
        {"file_path": f"/a/{name}", "size_bytes": size}
        for name, size in (sizes | {"2016-03-01_dns.5": 9}).items()
    ]
    data_dir = tables(
        probe_results=[ping(MARCH_1, msm_id=msm_id) for msm_id in (1, 2, 3, 4)],
        landed_files=listing,
    )
    expected = enumerate(
        ["consistent", "empty_file", "several_files", "no_file", "no_results"], start=1
    )
    assert_query_returns(
        spark, "archive_listing_reconciliation", data_dir, expected, "msm_id", "finding"
    )


def test_outage_episodes_end_only_on_successful_ping(spark, tables):
    losses = [
        (50, 10),
        (10, 0),
        (20, 1),
        (30, 0),
        (30, 4),
        (900, 0),
        (950, 2),
        (None, 9),
    ]
    data_dir = tables(probe_results=[ping(second, lost) for second, lost in losses])
    expected = [(1, 10, 20, 50, 900, 880, 3, 15), (1, 10, 950, 950, None, None, 1, 2)]
    assert_query_returns(spark, "outage_episodes", data_dir, expected)


def test_nearest_traceroute_breaks_ties_by_earlier_timestamp(spark, tables):
    traces = [traceroute("a", "b", None, ts=90, dst_addr="z"), traceroute("z", ts=110)]
    pings = [
        ping(second, lost, dst_addr="z")
        for second, lost in [(100, 5), (101, 5), (None, 5), (100, 0)]
    ]
    data_dir = tables(probe_results=[*traces, *pings, ping(100, 5, dst_addr="y")])
    expected = [
        (3, 1, -10, "b", 2),
        (4, 2, 9, "z", 1),
        (5, None, None, None, None),
        (7, None, None, None, None),
    ]
    assert_query_returns(spark, "failed_ping_nearest_traceroute", data_dir, expected)


def test_dns_around_ping_failures_uses_inclusive_five_minute_bounds(spark, tables):
    multi_resolver_lookup = lookup(1000, resultset=[{}, {"dns_result": {"rt": 1.0}}])
    lookups = [
        lookup(699),
        lookup(700),
        multi_resolver_lookup,
        lookup(1300, "AAAA"),
        lookup(1301),
        lookup(1000, prb_id=11),
    ]
    data_dir = tables(
        probe_results=[ping(1000, 1), ping(9000, 1), ping(1000), *lookups]
    )
    assert_query_returns(
        spark,
        "dns_around_ping_failures",
        data_dir,
        [(1, 10, 1000, 3, 1), (2, 10, 9000, 0, 0)],
    )


def test_dns_responses_fall_back_to_parent_result_addresses(spark, tables):
    attempts = [
        {"dst_addr": "r", "dns_result": {"rt": 2.5, "size": 40}},
        {"dns_error": {"timeout": 5, "socket": "x"}},
    ]
    results = [
        lookup(0, resultset=attempts, dst_addr="d", src_addr="s"),
        lookup(0, resultset=[]),
    ]
    data_dir = tables(
        probe_results=[*results, lookup(0, dns_error={"socket": "x"}), lookup(0)]
    )
    expected = [
        *(
            (1, 0, 2, "r", "s", "answered", 2.5, 40),
            (1, 1, 2, "d", "s", "timeout", None, None),
        ),
        *(
            (3, 0, 1, None, None, "socket", None, None),
            (4, 0, 1, None, None, "unknown", None, None),
        ),
    ]
    assert_query_returns(spark, "dns_responses", data_dir, expected)


def test_dns_server_identities_use_first_non_null_txt_answer(spark, tables):
    def make_response(name, text, rt, probe):
        answers = [
            {"type": "A", "rdata": "x"},
            {"type": "TXT"},
            {"name": name, "type": "TXT", "rdata": text},
        ]
        return lookup(
            0, dst_addr="s", prb_id=probe, dns_result={"rt": rt, "answers": answers}
        )

    responses = [
        ("ID.", "ams", 2.0, 1),
        ("id.", "ams", 4.0, 1),
        ("id.", "ams", None, 2),
        ("id.", "AMS", None, None),
    ]
    data_dir = tables(
        probe_results=[
            *(make_response(*args) for args in responses),
            make_response("id.", None, 9.0, 3),
        ]
    )
    expected = [
        ("s", "id.", "ams", 3, 2, 3.0, 0.75),
        ("s", "id.", "AMS", 1, 0, None, 0.25),
    ]
    assert_query_returns(spark, "dns_server_identities", data_dir, expected)


def test_loss_by_place_counts_all_pings_at_each_rollup_level(spark, tables):
    cities = [
        place(f"240.0.{i}", country_code="AA", region_name="R", city=city)
        for i, city in enumerate("XY")
    ]
    outdated = place("240.0.2", country_code="BB", db_file="places.2015-12-31.dat")
    pings = [
        ping(0, 3, origin="240.0.0.255"),
        ping(0, origin="240.0.1.0"),
        ping(0, 6, origin="240.0.2.0", prb_id=11),
    ]
    expected = [
        ("world", None, None, None, 3, 2, 2, 0.3),
        *(
            ("country", "AA", None, None, 2, 1, 1, 0.15),
            ("region", "AA", "R", None, 2, 1, 1, 0.15),
        ),
        *(
            ("city", "AA", "R", "X", 1, 1, 1, 0.3),
            ("city", "AA", "R", "Y", 1, 0, 1, 0.0),
        ),
        *(
            (level, None, None, None, 1, 1, 1, 0.6)
            for level in ("country", "region", "city")
        ),
    ]
    assert_query_returns(
        spark,
        "loss_by_place",
        tables(probe_results=pings, geo_ranges=[*cities, outdated]),
        expected,
    )


def test_rtt_distance_fit_requires_two_distinct_distances(spark, tables):
    equator = place("240.0.0", country_code="AA", latitude=0.0, longitude=0.0)
    pole = place("240.0.1", country_code="BB", latitude=90.0, longitude=0.0)
    paths = [
        (0, 0, 4.0),
        (0, 0, 6.0),
        (0, 1, 105.0),
        (0, 1, -1.0),
        (0, 2, 7.0),
        (1, 0, 80.0),
    ]
    pings = [
        ping(0, origin=f"240.0.{src}.1", dst_addr=f"240.0.{dst}.1", rtt_min=rtt)
        for src, dst, rtt in paths
    ]
    expected = [
        ("AA", 3, 115 / 3, 5.0, 100 / (6371 * math.pi / 2)),
        ("BB", 1, 80.0, None, None),
    ]
    assert_query_returns(
        spark,
        "rtt_distance_fit",
        tables(probe_results=pings, geo_ranges=[equator, pole]),
        expected,
    )


def test_isp_loss_rate_includes_units_outside_worst_ten(spark, tables):
    reports = [
        *(report(unit, 0, 9, 1) for unit in range(1, 12)),
        report(12, 0, 3, 7),
        report(13, 0, 0, 0),
    ]
    data_dir = tables(
        udp_latency=reports,
        unit_info=[make_profile(unit, " Net") for unit in range(1, 14)],
    )
    expected = [
        ("net", 1, 12, 10, 7, 0.7, 0.15),
        *(("net", unit + 1, unit, 10, 1, 0.1, 0.15) for unit in range(1, 10)),
    ]
    assert_query_returns(spark, "worst_units_per_isp", data_dir, expected)


def test_rolling_unit_loss_keeps_24_hour_window_when_hours_are_missing(spark, tables):
    reports = [
        report(1, 0, 4, 1),
        report(1, 0.5, 5, 0),
        report(1, 23, 10, 0),
        report(1, 24, 5, 5),
        report(1, 48, 0, 0),
    ]
    expected = [
        *(
            (1, NEW_YEAR, 1, 10, 1, 0.1, 1),
            (1, NEW_YEAR + 23 * HOUR, 2, 20, 1, 0.05, 1),
        ),
        *(
            (1, NEW_YEAR + DAY, 2, 20, 5, 0.25, 1),
            (1, NEW_YEAR + 2 * DAY, 1, 0, 0, None, 0),
        ),
    ]
    assert_query_returns(
        spark, "rolling_unit_loss", tables(udp_latency=reports), expected
    )


def test_target_daily_rtt_interpolates_percentiles_over_packets(spark, tables):
    first = ping(
        MARCH_1,
        packets=[
            {"rtt": 40.0},
            {"rtt": 900.0, "dup": 1},
            {"x": "*"},
            {"rtt": 10.0, "dup": 0},
        ],
    )
    last = ping(
        MARCH_1 + DAY - 1, packets=[{"rtt": 20.0}, {"rtt": -1.0}, {"rtt": math.inf}]
    )
    data_dir = tables(
        probe_results=[first, last, ping(MARCH_1 + DAY)],
        msm_catalog=[make_measurement(1)],
    )
    expected = [("one.example", 4, date(2016, 3, 1), 3, 70 / 3, 12.0, 20.0, 36.0)]
    assert_query_returns(spark, "target_daily_rtt", data_dir, expected)


def test_ping_details_median_excludes_duplicate_packets(spark, tables):
    packets = [{"rtt": 8.0}, {"rtt": 1.0, "dup": 1}, {"rtt": 3.0}, {"x": "*"}]
    data_dir = tables(
        probe_results=[
            ping(0, packets=packets, rtt_avg=4.0),
            ping(0, rtt_avg=-1.0),
            lookup(0),
        ]
    )
    expected = [(1, 4.0, 5.5), (2, None, None)]
    assert_query_returns(
        spark,
        "ping_details",
        data_dir,
        expected,
        "result_id",
        "rtt_average",
        "rtt_median",
    )


def test_gap_of_one_and_a_half_intervals_counts_as_one_missed_result(spark, tables):
    pings = [
        *(ping(second) for second in (0, 1000, 1000, 1149, 1299, 1699)),
        ping(1000, prb_id=11),
    ]
    data_dir = tables(
        probe_results=pings,
        msm_catalog=[make_measurement(1, start_time=1000, interval_s=100)],
    )
    assert_query_returns(
        spark,
        "schedule_completeness",
        data_dir,
        [(1, 10, 4, 4, 400, 0.5), (1, 11, 1, 0, None, 1.0)],
    )


def test_all_probe_gaps_combines_probes_into_one_time_series(spark, tables):
    results = [
        ping(30),
        lookup(10, prb_id=11),
        ping(10, prb_id=None),
        ping(20),
        ping(90),
        ping(50, msm_type="ntp"),
    ]
    expected = [(0, 1, 10, 0.25), (10, 2, 10, 0.75), (60, 1, 30, 1.0)]
    assert_query_returns(
        spark, "all_probe_gaps", tables(probe_results=results), expected
    )


def test_catalog_misses_treats_id_only_catalog_row_as_match(spark, tables):
    data_dir = tables(
        probe_results=[
            ping(5),
            ping(7, msm_id=2),
            ping(7, msm_id=2),
            ping(7, msm_id=None),
        ],
        result_lines=downloaded(
            record(msm_id=2, timestamp=3),
            record(msm_id=3, timestamp="x"),
            record(msm_id="4"),
        ),
        msm_catalog=[{"msm_id": 1}],
    )
    assert_query_returns(
        spark, "catalog_misses", data_dir, [(2, 2, 1, 3, 7), (3, 0, 1, None, None)]
    )


def test_loss_rates_aggregate_downloaded_results_by_origin_probe_and_prefix(
    spark, tables
):
    lines = [
        record(rcvd=1),
        dumps(dumps(record())),
        record(type="dns", sent=4, rcvd=0),
        "{cut off",
    ]
    edge_cases = [
        record(origin="", rcvd="3"),
        record(origin="240.1.9.9", prb_id=..., sent=2),
    ]
    data_dir = tables(result_lines=downloaded(*lines, *edge_cases))
    by_origin = [
        ("240.1.2.3", 10, 4, 6, 0.6),
        ("", None, None, None, None),
        ("240.1.9.9", 2, 3, -1, -0.5),
    ]
    assert_query_returns(spark, "loss_rate_by_origin", data_dir, by_origin)
    assert_query_returns(
        spark, "loss_rate_by_probe", data_dir, [(10, 6, 4, 1 / 3), (None, 2, 3, -0.5)]
    )
    assert_query_returns(
        spark, "loss_rate_by_prefix", data_dir, [("240.1", 8, 7, 0.125)]
    )


def test_downloaded_pings_are_flagged_at_ten_percent_packet_loss(spark, tables):
    counts = [("ping", 10, 9), ("ping", 20, 19), ("ping", 0, 0), ("dns", 3, 0)]
    lines = [
        record(timestamp=7, type=msm_type, sent=sent, rcvd=rcvd)
        for msm_type, sent, rcvd in counts
    ]
    data_dir = tables(result_lines=downloaded(*lines, {}))
    flags = [
        *((1, "10", "7", "ping", 1, 0.1, True), (2, "10", "7", "ping", 1, 0.05, False)),
        *(
            (3, "10", "7", "ping", 0, None, None),
            (4, "10", "7", "dns", None, None, None),
        ),
        (5, "NO_PROBE_ID", "NO_TIMESTAMP", None, None, None, None),
    ]
    assert_query_returns(spark, "flag_failures", data_dir, flags)
    assert_query_returns(
        spark,
        "failure_analysis",
        data_dir,
        [("10", "7", 4, 1), ("NO_PROBE_ID", "NO_TIMESTAMP", 1, 0)],
    )


def test_downloaded_results_without_type_fall_back_to_catalog_type(spark, tables):
    type_origin_pairs = [("ping", "b"), (..., "B"), ("Ping", ""), ("traceroute", None)]
    lines = [
        record(timestamp=7, type=msm_type, origin=origin)
        for msm_type, origin in type_origin_pairs
    ]
    data_dir = tables(
        result_lines=downloaded(*lines, {}), msm_catalog=[make_measurement(1, "dns")]
    )
    counts = (1, 1, 1, 1, 3, ";B;b")
    null_key_row = (None, None, "None ; None", 0, 0, 0, 1, 0, "")
    assert_query_returns(
        spark,
        "probe_target_summary",
        data_dir,
        [(10, "one.example", "10 ; one.example", *counts), null_key_row],
    )
    assert_query_returns(
        spark,
        "compound_key_summary",
        data_dir,
        [(10, 7, "10 ; 7", *counts), null_key_row],
    )


def test_reduce_packet_lines_requires_two_integer_counts(spark, tables):
    lines = [
        "7\t3\t2",
        "7\t3\t2",
        " 7\t+4\t 1 \t",
        "7\t3.0\t1",
        "7\t3",
        "7\t3\t2\t1",
        "None\t0\t0",
        "8\tNone\t1",
    ]
    data_dir = tables(
        packet_lines=[
            {"task_file": "by_probe/a/b", "line_text": line} for line in lines
        ]
    )
    expected = [("by_probe", "7", 10, 5, 0.5), ("by_probe", "None", 0, 0, None)]
    assert_query_returns(spark, "reduce_packet_lines", data_dir, expected)


def test_hourly_loss_and_multihoming_with_colocated_and_zero_packet_units(
    spark, tables
):
    hourly_counts = [
        (1, 0, 2, 1),
        (1, 1, 9, 1),
        (2, 0, 0, 7),
        (2, 1, 10, 0),
        (3, 0, 0, 0),
    ]
    profiles = [
        make_profile(1, "Net ", census_block="b", utc_offset=-5),
        make_profile(2, "net", census_block="b"),
    ]
    data_dir = tables(
        udp_latency=[report(*args) for args in hourly_counts], unit_info=profiles
    )
    loss_levels = [
        (0, 1, 1, 10, 0, 1.0),
        (10, 1, 1, 10, 1, 0.75),
        (33, 1, 1, 3, 1, 0.5),
        (100, 1, 1, 7, 7, 0.25),
    ]
    assert_query_returns(spark, "hourly_loss_counts", data_dir, loss_levels)
    by_isp = [
        ("net", NEW_YEAR, 2, 10, 8, 0.8, 2),
        ("net", NEW_YEAR + HOUR, 2, 20, 1, 0.05, 1),
    ]
    assert_query_returns(
        spark,
        "isp_hourly_loss",
        data_dir,
        [*by_isp, (None, NEW_YEAR, 1, 0, 0, None, 0)],
    )
    joined = [
        (1, "net", 19),
        (1, "net", 20),
        (2, "net", None),
        (2, "net", None),
        (3, None, None),
    ]
    assert_query_returns(
        spark,
        "hourly_loss_with_unit_info",
        data_dir,
        joined,
        "unit_id",
        "isp",
        "local_hour",
    )
    assert_query_returns(
        spark, "multihoming_experiment", data_dir, [(1, 2, "b", True, 2, 2, 1, 1, 0.5)]
    )


def test_fetch_requests_longer_than_one_day_are_split_into_calendar_days(spark, tables):
    start = MARCH_1 + HOUR
    requests = [
        {
            "start_time": start,
            "end_time": start + DAY,
            "id_list": ' 1\r\n{"measurements": [1, "9", 2]}\n-5',
        },
        {"start_time": start, "end_time": start + DAY + 1, "id_list": "3"},
    ]
    data_dir = tables(
        fetch_requests=requests,
        msm_catalog=[
            make_measurement(1, start_time=start),
            make_measurement(3, None, start_time=start, stop_time=5),
        ],
        landed_files=[{"file_path": "/a/2016-03-01_dns.1", "size_bytes": 0}],
    )
    assert_query_returns(
        spark,
        "requested_measurement_ids",
        data_dir,
        [(1, 1, 2, True), (1, 2, 1, False), (2, 3, 1, True)],
    )
    slices = [
        (1, 1, start, start + DAY, "2016-03-01-01-00_ping.1"),
        (1, 2, start, start + DAY, "2016-03-01-01-00_unknown.2"),
        (2, 3, MARCH_1, MARCH_1 + DAY - 1, "2016-03-01-00-00_unknown.3"),
        (2, 3, MARCH_1 + DAY, MARCH_1 + 2 * DAY - 1, "2016-03-02-00-00_unknown.3"),
    ]
    assert_query_returns(spark, "slice_request_windows", data_dir, slices)
    spans = [
        *((1, start, None, "skip", None), (2, None, None, "no_summary", None)),
        (3, start, 5, "fetch", "/data/results/2016/03/2016-03-01_unknown.3"),
    ]
    assert_query_returns(spark, "whole_span_fetch_plan", data_dir, spans)


def test_failures_by_country_uses_first_match_for_overlapping_ip_ranges(spark, tables):
    ranges = [
        place("240.1.2", country_code="AA"),
        place("240.1.2", country_code="BB"),
        place("240.1.3"),
    ]
    known_country = [ping(0, 1), ping(0, prb_id=11), lookup(0, origin="240.1.2.3")]
    unknown_country = [
        ping(0, sent=0, origin="240.1.3.1"),
        lookup(0, origin=" 240.1.2.3"),
    ]
    data_dir = tables(probe_results=known_country + unknown_country, geo_ranges=ranges)
    assert_query_returns(
        spark,
        "failures_by_country",
        data_dir,
        [("AA", 3, 2, 2, 1, 0.5), (None, 2, 1, 0, 0, None)],
    )


def test_summary_by_attribute(spark, tables):
    results = [
        ping(5, sent=3, rcvd=2, rtt_avg=1.0005),
        ping(5, sent=3, rcvd=3, rtt_avg=-1.0, origin="", msm_type=None, msm_id=2),
        ping(None, sent=0, rcvd=0, origin=None, msm_type="Ping", msm_id=9, prb_id=None),
    ]
    data_dir = tables(
        probe_results=results,
        msm_catalog=[make_measurement(1), make_measurement(2, "dns", "two.example")],
    )
    first = (1, 0, 0, 0, 1, 1)
    second = (0, 1, 0, 0, 1, 1)
    third = (0, 0, 0, 1, 0, 0)
    first_two = (1, 1, 0, 0, 2, 2)
    expected = {
        "filename": {"2016-03-01-00-00_ping.1": (1, 1, 0, 1, 2, 2)},
        "measurement_id": {"1": first, "2": second, "9": third},
        "probe_id": {"10": first_two, None: third},
        "timestamp": {"5": first_two, None: third},
        "target": {"one.example": first, "two.example": second, None: third},
        "loss_rate": {"0.333": first, "0.000": second, None: third},
        "packets_sent": {"3": first_two, "0": third},
        "packets_received": {"2": first, "3": second, "0": third},
        "rtt_avg": {"1.001": first, None: (0, 1, 0, 1, 1, 1)},
    }
    assert_same_rows(
        by_key.summary_by_attribute(spark, data_dir).collect(),
        [
            (attribute, key, *counts)
            for attribute, counts_by_key in expected.items()
            for key, counts in counts_by_key.items()
        ],
    )


def test_origin_multiplicity_statistics_cover_pairs_with_one_or_two_origins(
    spark, tables
):
    # Six probes with one origin, one with two, one with three and one with none.
    origins = ["a", "a", "aa", "aaaa", "aaaa", "a" * 11, "ab", "abc", [None]]
    data_dir = tables(
        probe_results=[
            ping(0, prb_id=probe, origin=origin)
            for probe, probe_origins in enumerate(origins)
            for origin in probe_origins
        ]
    )
    zero_count_rows = [
        (msm_type, n_origins, 1, 0, pairs)
        for msm_type in ("dns", "traceroute")
        for n_origins, pairs in [(1, 6), (2, 1)]
    ]
    assert_same_rows(
        statistics.origin_multiplicity_top_counts(spark, data_dir).collect(),
        [
            ("ping", 1, 1, 1, 2),
            ("ping", 1, 2, 4, 2),
            ("ping", 1, 3, 2, 1),
            ("ping", 2, 1, 2, 1),
            *zero_count_rows,
        ],
    )
    histogram_df = statistics.origin_multiplicity_histograms(spark, data_dir)
    assert histogram_df.count() == 300
    assert_same_rows(
        histogram_df.filter("pairs > 0 AND msm_type != 'traceroute'").collect(),
        [
            *(
                ("ping", 1, 0, 1.0, 1.2, 2),
                ("ping", 1, 5, 2.0, 2.2, 1),
                ("ping", 1, 15, 4.0, 4.2, 2),
            ),
            *(("ping", 1, 49, 10.8, 11.0, 1), ("ping", 2, 25, 2.0, 2.02, 1)),
            *(("dns", 1, 25, 0.0, 0.02, 6), ("dns", 2, 25, 0.0, 0.02, 1)),
        ],
    )

"""Tests for IP geolocation.

The test data built here is synthetic and includes intentionally malformed lines.
"""

import json
import re
from collections import Counter
from datetime import date
from ipaddress import IPv6Address

import pytest

from pingloom.operators import ranges as range_join
from pingloom.plans.geo.loading import load_geo_ranges, run_range_load
from pingloom.plans.geo.locating import (
    geo_locate_ipv6,
    geo_nearest_snapshot,
    run_geo_enrichment,
)
from pingloom.plans.geo.places import run_failures_by_country
from pingloom.sources.locations import build_ipv4_index, geolocate
from tests.comparing import assert_same_rows
from tests.made_up import (
    DAY,
    MARCH_1,
    read_exported_json,
    ping,
    record,
    read_table_rows,
    write_files,
)

FULL_IP_RANGE = {"lo": 240 << 24, "hi": (241 << 24) - 1}


def parse_or_none(parse, *args):
    try:
        return parse(*args)
    except (ValueError, TypeError):
        return None


def address_hex(address):
    return (
        None
        if "%" in address
        else parse_or_none(lambda: IPv6Address(address).packed.hex())
    )


def test_ipv6_origins_match_lowest_range_id_in_latest_database(spark, data_dir):
    ranges = read_table_rows(data_dir, "geo_ranges6")
    for row in ranges:
        date_match = re.fullmatch(r".+\.(\d+)-(\d+)-(\d+)\.dat", row["db_file"])
        row.update(
            day=date_match and parse_or_none(date, *map(int, date_match.groups())),
            lo=address_hex(row["lo_addr"]),
            hi=address_hex(row["hi_addr"]),
        )
    latest_date = max(row["day"] for row in ranges if row["day"])
    valid_ranges = [
        row for row in ranges if row["day"] == latest_date and row["lo"] and row["hi"]
    ]

    expected = []
    for origin, result_count in Counter(
        row["origin"] for row in read_table_rows(data_dir, "probe_results")
    ).items():
        if ":" in (origin or ""):
            ip_hex = address_hex(origin)
            matches = [
                (row["range_id"], row["country_code"])
                for row in valid_ranges
                if ip_hex and row["lo"] <= ip_hex <= row["hi"]
            ]
            expected.append(
                (origin, ip_hex, result_count, *min(matches, default=(None, None)))
            )
    assert any(row[3] is not None for row in expected)
    assert_same_rows(geo_locate_ipv6(spark, data_dir).collect(), expected)


def test_nearest_snapshot_prefers_later_database_on_tie(spark, tables):
    ranges = [
        FULL_IP_RANGE | {"db_file": f"city.2016-3-{day}.dat", "city": f"as of {day}"}
        for day in (1, 5, 10)
    ]
    timestamps = [
        MARCH_1 - DAY,
        MARCH_1 + 2 * DAY - 1,
        MARCH_1 + 2 * DAY,
        MARCH_1 + 6 * DAY,
        MARCH_1 + 7 * DAY,
        None,
    ]
    geolocated_df = geo_nearest_snapshot(
        spark, tables(geo_ranges=ranges, probe_results=map(ping, timestamps))
    ).orderBy("result_id")
    assert [row["city"] for row in geolocated_df.collect()] == [
        "as of 1",
        "as of 1",
        "as of 5",
        "as of 5",
        "as of 10",
        None,
    ]


def test_enrichment_writes_full_records_with_geo_field(spark, tables, tmp_path, output):
    location = {
        "db_file": "city.2016-3-1.dat",
        "country_code": "XA",
        "city": "Süd",
        "latitude": 1.5,
    }
    ranges_path = tables(geo_ranges=[FULL_IP_RANGE | location]) + "/geo_ranges.parquet"
    matched = record(extra={"note": "}\n"})
    unmatched = record(origin="241.0.0.0")
    downloads = write_files(
        tmp_path / "in",
        {"day.1": [json.dumps(json.dumps(matched, indent=1)), unmatched, "{ }", "?"]},
    )
    run_geo_enrichment(spark, downloads, ranges_path, output)
    expected = [
        {"geo": {}},
        unmatched | {"geo": {}},
        matched | {"geo": {"cc": "XA", "city": "Süd", "lat": 1.5}},
    ]
    assert (
        sorted(read_exported_json(output, "located_records.json"), key=len) == expected
    )


def test_enrichment_raises_without_dated_database(spark, tables, output):
    data_dir = tables(
        geo_ranges=[
            FULL_IP_RANGE | {"db_file": name}
            for name in ("city.dat", "city.2016-2-30.dat")
        ]
    )
    with pytest.raises(ValueError, match="No location database found"):
        run_geo_enrichment(
            spark,
            f"{data_dir}/result_lines.parquet",
            f"{data_dir}/geo_ranges.parquet",
            output,
        )


def make_range_line(lo, hi, country="XA"):
    return f"{lo},{hi},{country}" + "," * 10


def test_enrichment_replaces_existing_geo_field(spark, tmp_path, output):
    ranges_path = write_files(
        tmp_path / "ranges", {"city.2016-3-1.dat": [make_range_line(0, 2**32 - 1)]}
    )
    lines = [
        '{"geo": {"cc": "ZZ", "a": [1, 2]}, "from": "240.1.2.3", "x": {"geo": "},"}, "n": 1.50}',
        '{"g\\u0065o":1}',
    ]
    run_geo_enrichment(
        spark, write_files(tmp_path / "in", {"a": lines}), ranges_path, output
    )
    assert sorted(
        row["record_text"]
        for row in spark.read.parquet(f"{output}/located_records").collect()
    ) == [
        '{ "from": "240.1.2.3", "x": {"geo": "},"}, "n": 1.50,"geo":{"cc":"XA"}}',
        '{"geo":{}}',
    ]


def test_range_load_quarantines_invalid_lines_and_feeds_geolocation(
    spark, tmp_path, output
):
    valid_lines = [
        make_range_line(239 << 24, (241 << 24) - 1),
        make_range_line((240 << 24) - 5, (240 << 24) + 4, "XB"),
    ]
    contents = {
        "city.2016-10-1.dat": [
            *valid_lines,
            make_range_line(9, 8),
            make_range_line(0, 2**32),
            "not,a range",
        ],
        "city.2016-9-30.dat": [make_range_line(0, 2**32 - 1, "XC")],
        "notes.txt": ["anything"],
    }
    ranges_path = write_files(tmp_path / "ranges", contents)
    expected = [
        ("city.2016-10-1.dat", date(2016, 10, 1), "current", 5, 2, 3, 2 << 24, 10),
        ("city.2016-9-30.dat", date(2016, 9, 30), "superseded", 1, 1, 0, 2**32, 0),
        ("notes.txt", None, "ignored", 1, None, None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(run_range_load(spark, ranges_path, output).collect(), expected)
    assert (
        spark.read.parquet(f"{output}/rejected_ranges")
        .filter("unreadable = 'not,a range'")
        .count()
        == 1
    )

    downloads = write_files(
        tmp_path / "in", {"a": [record(rcvd=0), record(), record(origin="")]}
    )
    counts_df = run_failures_by_country(
        spark, downloads, f"{output}/geo_ranges.parquet", output
    )
    assert_same_rows(
        counts_df.collect(), [("XA", 2, 1, 2, 1, 0.5), (None, 1, 1, 1, 0, 0.0)]
    )
    with pytest.raises(ValueError, match="unreadable lines"):
        run_failures_by_country(spark, downloads, ranges_path, output)


def test_range_load_raises_without_dated_database(spark, tables):
    with pytest.raises(ValueError, match="No location database"):
        load_geo_ranges(
            spark,
            tables(geo_ranges=[{"db_file": "city.2016-2-30.dat", "lo": 1, "hi": 2}]),
        )


def test_non_ipv4_rows_bypass_shuffle_join(spark, no_broadcast, monkeypatch):
    join_inputs = []
    original_lookup = range_join.lookup
    monkeypatch.setattr(
        range_join,
        "lookup",
        lambda *args, **kwargs: join_inputs.append(args[0])
        or original_lookup(*args, **kwargs),
    )
    index = build_ipv4_index(
        spark.createDataFrame(
            [(1, 0, 9, "A")], "range_id long, lo long, hi long, city string"
        ),
        "city",
    )
    origins_df = spark.createDataFrame(
        [("0.0.0.7",), ("",), (None,), ("3fff::1",)], "origin string"
    )
    geolocated_df = geolocate(origins_df, index, "origin", "origin")
    assert_same_rows(
        geolocated_df.collect(),
        [("0.0.0.7", "A"), ("", None), (None, None), ("3fff::1", None)],
    )
    assert join_inputs[0].count() == 1

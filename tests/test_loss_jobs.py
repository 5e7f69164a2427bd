"""Tests for the jobs that compute packet loss and failures from result files.

The test data built here is synthetic and includes intentionally malformed lines.
"""

import ast
import json

import pytest
from pyspark.errors import AnalysisException

from pingloom.plans.loss import failures, packet_loss
from pingloom.plans.pings.tables import run_ping_export, run_probe_ping_export
from tests.comparing import assert_same_rows
from tests.made_up import (
    MARCH_1,
    list_data_files,
    read_exported_csv,
    read_exported_lines,
    simulate_interrupted_write,
    make_measurement,
    ping,
    record,
    write_files,
)

RECORDS = [
    record(sent=10, rcvd=9),
    record(sent=6, rcvd=6),
    record(sent=..., rcvd=3),
    record(origin="240.1.9.9", prb_id=..., sent=0, rcvd=0),
    record(origin="", prb_id=11, type="dns", sent=..., rcvd=...),
    record(origin=None, prb_id=11, af=6, timestamp=..., sent=2, rcvd=3),
]


@pytest.fixture
def downloads(tmp_path):
    return write_files(
        tmp_path / "downloads",
        {"day.1": RECORDS[:2], "day.2": [*RECORDS[2:], "cut of"], "empty.3": []},
    )


def test_loss_by_origin_keeps_origins_with_null_counts_and_never_overwrites(
    spark, downloads, output
):
    packet_loss.run_loss_by_origin(spark, downloads, output, partitions=1)
    expected = [
        ("240.1.2.3", 16, 15, 1, 0.0625),
        ("240.1.9.9", 0, 0, 0, None),
        ("", *[None] * 4),
        (None, 2, 3, -1, -0.5),
    ]
    assert_same_rows(spark.read.parquet(output).collect(), expected)
    (output_file,) = list_data_files(output)
    with pytest.raises(AnalysisException, match="already exists"):
        packet_loss.run_loss_by_origin(spark, downloads, output)
    assert list_data_files(output) == {output_file}


def test_loss_report_counts_origins_before_and_after_null_filtering(
    spark, downloads, output
):
    packet_loss.run_loss_report(spark, downloads, output)
    header, *entries, footer = read_exported_lines(output, "loss_report")
    assert (header, footer) == (
        "KEY_COUNT (before None-removal) = 4",
        "KEY_COUNT (after None-removal) = 3",
    )
    rates = {
        origin: counts["loss_rate"]
        for origin, counts in ast.literal_eval("".join(entries)).items()
    }
    assert rates == {"240.1.2.3": 0.063, "240.1.9.9": None, None: -0.5}
    assert (
        "None: {'packets_sent': 2, 'packets_received': 3, 'packets_lost': -1, 'loss_rate': -0.500},"
        in entries
    )


def test_loss_by_probe_and_prefix_export_tsv(spark, downloads, output):
    packet_loss.run_loss_by_probe(spark, downloads, output)
    assert sorted(read_exported_lines(output, "loss_by_probe")) == [
        "10\t16\t15\t0.0625",
        "11\t2\t3\t-0.5",
        "None\t0\t0\tNone",
    ]
    packet_loss.run_loss_by_prefix(spark, f"{downloads}/day.*", output, with_rate=False)
    assert read_exported_lines(output, "loss_by_prefix") == ["240.1\t16\t15"]


def test_packet_line_sums_match_direct_aggregation(spark, downloads, output):
    packet_loss.run_packet_lines(spark, downloads, output)
    packet_loss.run_packet_line_sums(spark, f"{output}/by_*", output)
    assert sorted(read_exported_lines(output, "packet_sums")) == [
        "by_prefix\t240.1\t16\t15\t0.0625",
        "by_probe\t10\t16\t15\t0.0625",
        "by_probe\t11\t2\t3\t-0.5",
        "by_probe\tNone\t0\t0\tNone",
    ]


def test_failure_flags_preserve_record_text(spark, downloads, output):
    flagged_df = failures.run_failure_flags(spark, downloads, output).select(
        "record_text", "is_failure"
    )
    assert_same_rows(
        flagged_df.collect(),
        zip(map(json.dumps, RECORDS), [True, False, None, None, None, False]),
    )


def test_failure_analysis_resumes_after_first_stage(spark, downloads, output):
    ts = str(MARCH_1)
    expected = [
        ("10", ts, 3, 1),
        ("NO_PROBE_ID", ts, 1, 0),
        ("11", ts, 1, 0),
        ("11", "NO_TIMESTAMP", 1, 0),
    ]
    assert_same_rows(
        failures.run_failure_analysis(spark, downloads, output).collect(), expected
    )
    stage1_files = list_data_files(output, "flagged_records")
    stage2_files = list_data_files(output, "failure_counts")
    simulate_interrupted_write(output, "failure_counts")
    assert_same_rows(
        failures.run_failure_analysis(spark, downloads, output).collect(), expected
    )
    assert list_data_files(output, "flagged_records") == stage1_files
    assert list_data_files(output, "failure_counts").isdisjoint(stage2_files)


def test_ping_export(spark, tables, tmp_path, output):
    catalog_path = (
        tables(msm_catalog=[make_measurement(1), make_measurement(2, target=' a,"b" ')])
        + "/msm_catalog.parquet"
    )
    pings = [
        record(avg=157.7606666667),
        record(msm_id=2, prb_id=11, type=..., sent=..., avg=-1),
        record(type="dns"),
    ]
    downloads = write_files(tmp_path / "in", {"day.1": pings})
    header = "Filename,Measurement_ID,Probe_ID,Timestamp,Target,Loss_rate,Packets_sent,Packets_received,RTT_avg".split(
        ","
    )
    rows = [
        ["day.1", "1", "10", str(MARCH_1), "one.example", "0.0", "3", "3", "157.761"],
        ["day.1", "2", "11", str(MARCH_1), ' a,"b" ', "None", "None", "3", "None"],
    ]
    for probe_id in (None, None, 11):
        run_ping_export(spark, downloads, catalog_path, output, probe_id)
    assert read_exported_csv(output, "pings.csv") == (header, rows)
    assert read_exported_csv(output, "pings.11.csv") == (header, rows[1:])


def test_probe_ping_export_filters_archive_by_probe_id(spark, tables, output):
    data_dir = tables(
        probe_results=[ping(1), ping(2, lost=5, prb_id=7, rtt_avg=1.0005)]
    )
    run_probe_ping_export(
        spark,
        f"{data_dir}/probe_results.parquet",
        f"{data_dir}/no_catalog_yet",
        output,
        probe_id=7,
    )
    assert [row[1:] for row in read_exported_csv(output, "pings.7.csv")[1]] == [
        ["1", "7", "2", "None", "0.5", "10", "5", "1.001"]
    ]


def test_failure_analysis_recomputes_when_input_changes(spark, tmp_path, output):
    for record_count in (1, 2):
        downloads = write_files(tmp_path / "changing", {"a": [record()] * record_count})
        assert (
            failures.run_failure_analysis(spark, downloads, output).first()[
                "measurements"
            ]
            == record_count
        )

"""Tests for the archive ingestion and catalog maintenance jobs.

The input built here is synthetic, and the malformed lines and files are intentional.
"""

import json
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id, struct, to_json

from pingloom.operators import sizing
from pingloom.plans.archive import (
    catalog,
    ingest,
    inspection,
    landing,
    merging,
    publishing,
    reports,
)
from pingloom.session import session_settings
from pingloom.sources import dictionaries
from pingloom.sources.archive import read_archive
from pingloom.sources.catalog import read_catalog
from pingloom.sources.records import add_line_numbers, read_lines
from pingloom.sources.schemas import RECORD
from tests.comparing import assert_same_rows, get_physical_plan
from tests.made_up import (
    DAY,
    MARCH_1,
    b64,
    list_data_files,
    dns_message,
    dns_name,
    dns_question,
    read_exported_lines,
    lookup,
    make_measurement,
    ping,
    record,
    traceroute,
    write_files,
)


def tree(*root):
    """Return the JSON records of every file under a directory, including hidden files, keyed by relative path."""
    files = (path for path in Path(*root).rglob("*") if path.is_file())
    return {
        str(path.relative_to(Path(*root))): list(
            map(json.loads, path.read_bytes().splitlines())
        )
        for path in files
    }


def test_typed_records_accepts_valid_lines_and_quarantines_corrupt_lines(
    spark, tmp_path, output
):
    downloads = write_files(
        tmp_path / "in",
        {"day.1": [record(result=[{"rtt": 1.5}]), '{"cut'], "empty.2": []},
    )
    ingest.run_typed_records(spark, downloads, output)
    assert spark.read.parquet(f"{output}/records/side=accepted").select(
        "packets.rtt"
    ).collect() == [([1.5],)]
    quarantine_df = spark.read.parquet(f"{output}/records/side=quarantine")
    assert quarantine_df.select("file_name", "status", "line_text").collect() == [
        ("day.1", "corrupt", '{"cut')
    ]


def test_probe_lookup_prunes_to_one_shard(spark, tmp_path, output):
    lines = [
        *(record(prb_id=probe) for probe in range(40)),
        json.dumps(json.dumps(record(prb_id=...))),
    ]
    ingest.run_probe_store(
        spark, write_files(tmp_path / "in", {"day.1": lines}), output
    )
    for probe_id, expected in ((7, record(prb_id=7)), (None, record(prb_id=...))):
        records_df = ingest.read_probe_records(spark, output, probe_id)
        assert [json.loads(row["record_text"]) for row in records_df.collect()] == [
            expected
        ]
        assert (
            "-of-8)]"
            in get_physical_plan(records_df)
            .split("PartitionFilters")[1]
            .splitlines()[0]
        )


def test_landing_writes_only_missing_slices_even_after_interruption(
    spark, tables, tmp_path, output
):
    catalog_path = tables(msm_catalog=[make_measurement(1)]) + "/msm_catalog.parquet"
    listing_path = write_files(tmp_path / "archive", {"2016/03/2016-03-01_ping.2": []})
    downloads = write_files(
        tmp_path / "in",
        {"a": [record(), record(), record(msm_id=2), record(timestamp=...), "?"]},
    )

    def land_downloads():
        report_df = landing.run_landing(
            spark, downloads, catalog_path, listing_path, output
        )
        return report_df.selectExpr(
            "msm_id", "day(slice_day)", "msm_type", "action", "records", "stored"
        ).collect()

    assert_same_rows(
        land_downloads(),
        [(1, 1, "ping", "landed", 2, 2), (2, 1, "unknown", "skipped", 1, 0)],
    )
    assert tree(output, "results") == {"2016/03/2016-03-01_ping.1": [record()] * 2}

    previous_day_record = record(timestamp=MARCH_1 - 1)
    write_files(
        tmp_path / "in",
        {"b": [record(), json.dumps(json.dumps(previous_day_record, indent=1))]},
    )
    write_files(
        Path(output, "results"),
        {"2016/02/.2016-02-29_ping.1.unfinished": ['{"cut off by a stop']},
    )
    expected = [
        (1, 1, "ping", "landed", 3, 2),
        (1, 29, "ping", "landed", 1, 1),
        (2, 1, "unknown", "skipped", 1, 0),
    ]
    assert_same_rows(land_downloads(), expected)
    assert tree(output, "results") == {
        "2016/03/2016-03-01_ping.1": [record()] * 2,
        "2016/02/2016-02-29_ping.1": [previous_day_record],
    }
    assert_same_rows(
        landing.read_unlanded_lines(spark, output).read().select("status").collect(),
        [("record",), ("corrupt",)],
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tables, tmp_path, output, stopping
):
    existing_rows = [
        ping(MARCH_1, lts=1),
        ping(MARCH_1, lts=2),
        ping(MARCH_1 - DAY),
        ping(None),
    ]
    seed_path = tables(probe_results=existing_rows) + "/probe_results.parquet"
    new_records = [
        record(lts=3),
        record(lts=4, result=[{"rtt": 2.0}]),
        record(origin=None),
        record(prb_id=...),
    ]
    downloads = write_files(tmp_path / "in", {"day.1": new_records})
    merged_df = merging.run_archive_merge(spark, downloads, output, seed_path)
    assert_same_rows(
        merged_df.select(
            "result_id", "action", "copies", "lts", "packets.rtt"
        ).collect(),
        [
            (2, "replaced", 4, 4, [2.0]),
            (3, "kept", 1, None, None),
            (7, "inserted", 1, None, None),
        ],
    )

    def collect_archive():
        return read_archive(spark, f"{output}/probe_results.parquet").collect()

    first_run_rows = collect_archive()
    untouched_files = list_data_files(output, "probe_results.parquet", "day=2016-02-29")
    merging.run_archive_merge(spark, downloads, output, seed_path)
    assert_same_rows(collect_archive(), first_run_rows)
    assert (
        len(list_data_files(output, "probe_results.parquet") - untouched_files)
        == len(untouched_files)
        == 1
    )
    assert merging.read_unidentified_results(spark, output).read().count() == 2

    next_batch = write_files(tmp_path / "later", {"day.1": [record(prb_id=11)]})
    with stopping("probe_results.parquet", "staged"):
        merging.run_archive_merge(spark, next_batch, output)
    assert_same_rows(collect_archive(), first_run_rows)
    with stopping("probe_results.parquet", "published"):
        merging.run_archive_merge(spark, next_batch, output)
    assert spark.read.parquet(f"{output}/probe_results.parquet").count() == len(
        first_run_rows
    )
    assert sorted(
        row["result_id"]
        for row in merging.run_archive_merge(spark, next_batch, output).collect()
    ) == [2, 3, 7, 8]


def test_merge_of_long_history_writes_one_file_per_day(spark, tables, output):
    data_dir = tables(
        probe_results=[
            ping(MARCH_1 - day * DAY + second)
            for day in range(20)
            for second in range(30)
        ]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merging.run_archive_merge(
            spark,
            f"{data_dir}/result_lines.parquet",
            output,
            f"{data_dir}/probe_results.parquet",
        )
    assert len(list_data_files(output, "probe_results.parquet")) == 20


def test_merge_shuffles_and_sorts_results_once(
    spark, tables, tmp_path, output, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    seed_path = (
        tables(probe_results=[ping(MARCH_1), ping(MARCH_1 - DAY)])
        + "/probe_results.parquet"
    )
    merging.run_archive_merge(
        spark, write_files(tmp_path / "in", {"day.1": [record()]}), output, seed_path
    )
    staging_plan = plans[f"{output}/_staged/probe_results.parquet"]
    assert re.findall(r"^\(\d+\) (Exchange|Sort)\b", staging_plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]


def test_merge_partitions_large_day_evenly_despite_key_skew(
    spark, tables, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(merging, "COPIES_PER_TASK", 100)
    hot_key_rows = [ping(MARCH_1, origin=None, lts=lts) for lts in range(2_000)]
    unique_rows = [ping(MARCH_1 + second, lts=second) for second in range(1, 1_000)]
    seed_path = (
        tables(probe_results=hot_key_rows + unique_rows) + "/probe_results.parquet"
    )
    new_records = [
        record(origin=None, lts=-1),
        record(origin=None, lts=-2),
        record(timestamp=MARCH_1 + 1, lts=-3),
    ]
    merged_df = merging.run_archive_merge(
        spark, write_files(tmp_path / "in", {"day.1": new_records}), output, seed_path
    )
    unchanged_rows = [(2_000 + second, "kept", 1, second) for second in range(2, 1_000)]
    assert_same_rows(
        merged_df.select("result_id", "action", "copies", "lts").collect(),
        [(2_000, "replaced", 2_002, -2), (2_001, "replaced", 2, -3), *unchanged_rows],
    )
    # Each task stages one file. If all duplicates of the hot key (a probe with a stuck clock)
    # went to one task, 20 of the 31 tasks would have no rows.
    assert len(list_data_files(output, "_staged", "probe_results.parquet")) >= 25


def test_catalog_upsert_from_json_files(spark, tmp_path, output):
    summary = {
        "type": {"id": 1, "name": "ping"},
        "dst_name": "a.example",
        "interval": 240,
        "description": "two\nlines",
    }
    files = {
        "good.json": [json.dumps({"5": summary, "note": {}}, indent=1)],
        "cut.json": ['{"6": {'],
    }
    summaries_dir = write_files(tmp_path / "summaries", files)
    for action in ("inserted", "replaced"):
        assert (
            catalog.run_catalog_upsert(
                spark, summaries_dir, output, f"{tmp_path}/missing"
            ).first()["action"]
            == action
        )
        for source in (f"{output}/msm_catalog.parquet", summaries_dir):
            assert read_catalog(spark, source).collect() == [
                (5, (1, "ping"), "a.example", None, None, None, 240, None, "two\nlines")
            ]
    assert spark.read.parquet(f"{output}/unreadable_summaries").select(
        "body"
    ).collect() == [('{"6": {\n',)]


def test_queries_run_on_job_output_directory(spark, tmp_path, output):
    merging.run_archive_merge(
        spark, write_files(tmp_path / "in", {"day.1": [record(fw=4670)] * 2}), output
    )
    catalog.run_catalog_upsert(
        spark,
        write_files(tmp_path / "saved", {"a": [{"1": {"type": {"name": "dns"}}}]}),
        output,
    )
    audit_df = inspection.result_quality_audit(spark, output).select(
        "fw", "results", "surplus_copies", "type_mismatch"
    )
    assert audit_df.collect() == [(4670, 1, 0, 1)]


def test_catalog_misses_are_exported_as_id_list(spark, tables, tmp_path, output):
    data_dir = tables(
        probe_results=[ping(1), ping(1, msm_id=8)], msm_catalog=[make_measurement(1)]
    )
    downloads = write_files(
        tmp_path / "in",
        {"day.1": [record(msm_id=9), record(msm_id=8), record(msm_id=...)]},
    )
    catalog.run_catalog_misses(
        spark,
        f"{data_dir}/probe_results.parquet",
        downloads,
        f"{data_dir}/msm_catalog.parquet",
        output,
    )
    assert sorted(read_exported_lines(output, "summaries_to_fetch")) == ["8", "9"]


def test_inventory_assigns_file_to_measurement_of_first_record(spark, tmp_path, output):
    downloads = write_files(
        tmp_path / "in",
        {"mixed": ["", record(msm_id=2), record(), record()], "page": ["<html>"]},
    )
    inventory_df = inspection.run_file_inventory(
        spark, downloads, f"{tmp_path}/missing", output
    ).drop("type_name", "target")
    assert_same_rows(
        inventory_df.collect(), [("mixed", 4, 3, 2, 2), ("page", 1, 0, None, 0)]
    )


def test_merge_prefers_latest_download_regardless_of_file_size(spark, tmp_path, output):
    contents = {
        "c_oldest": [record(lts=1)],
        "b_large": [record(lts=2), record(lts=3), record(prb_id=11, lts=4)],
        "a_newest": [record(prb_id=11, lts=5)],
    }
    downloads = write_files(tmp_path / "in", contents)
    for mtime, name in enumerate(contents, start=MARCH_1):
        os.utime(Path(downloads, name), (mtime, mtime))
    merged_df = merging.run_archive_merge(spark, downloads, output)
    assert_same_rows(merged_df.select("prb_id", "lts").collect(), [(10, 3), (11, 5)])


def test_daily_merge_does_not_read_unaffected_partitions(spark, tmp_path, output):
    first_row = merging.run_archive_merge(
        spark, write_files(tmp_path / "1", {"a": [record()]}), output
    ).first()
    for path in list_data_files(output, "probe_results.parquet"):
        path.write_text("made unreadable for the test")
    merged_df = merging.run_archive_merge(
        spark, write_files(tmp_path / "2", {"a": [record(timestamp=0)]}), output
    )
    (new_file,) = (path for path in merged_df.inputFiles() if "day=1970-01-01" in path)
    assert spark.read.parquet(new_file).first()["result_id"] > first_row["result_id"]


def test_duplicate_json_key_does_not_drop_summaries(spark, tables):
    body = '{"1":{"dst_name":"a"},"2":{"dst_name":"b","x":1,"x":2}}'
    upserted_df = catalog.catalog_upsert(spark, tables(summary_files=[{"body": body}]))
    assert_same_rows(upserted_df.select("msm_id").collect(), [(1,), (2,)])


def test_millisecond_timestamp_is_reported_as_out_of_range(
    spark, tmp_path, output, caplog
):
    downloads = write_files(tmp_path / "in", {"a": [record(timestamp=MARCH_1 * 1000)]})
    assert (
        landing.run_landing(
            spark, downloads, None, tmp_path / "archive", output
        ).collect()
        == []
    )
    assert (
        landing.read_unlanded_lines(spark, output).read().first()["status"]
        == "beyond_calendar"
    )
    assert "1 records lie beyond the calendar" in caplog.text


def test_inventory_includes_zero_byte_files(spark, tmp_path, output):
    downloads = write_files(
        tmp_path / "in",
        {"empty": [], "_SUCCESS": [], "below/empty too": [], "full": [record()]},
    )
    inventory_df = inspection.run_file_inventory(spark, downloads, None, output)
    assert_same_rows(
        inventory_df.select("file_name", "line_count", "records").collect(),
        [("empty", 0, 0), ("full", 1, 1)],
    )


def test_report_uses_line_order_and_measurement_type_of_each_file(
    spark, tables, tmp_path, output
):
    catalog_path = (
        tables(msm_catalog=[make_measurement(1), make_measurement(3, "traceroute")])
        + "/msm_catalog.parquet"
    )
    reply = {"abuf": b64(dns_message([dns_question(dns_name("one.example"), 16)]))}
    contents = {
        "a": [
            "<html>",
            record(result=[{"rtt": 1.5}, {"x": "*"}]),
            record(msm_id=2, type="dns", result=reply),
        ],
        "b": [
            record(msm_id=2, type=..., result=reply),
            record(type="dns", resultset=[{}, 7]),
            record(type="ntp"),
        ],
        "c": [
            record(
                msm_id=3,
                result=[{"hop": 1, "result": [{"from": "240.9.9.9", "rtt": 2}]}],
            )
        ],
    }
    downloads = write_files(tmp_path / "in", contents)
    expected = [
        *(
            ("a", 2, "ping", "ping", 2),
            ("a", 3, "ping", "ping", 0),
            ("b", 1, "dns", "not_specified", 1),
        ),
        *(
            ("b", 2, "dns", "dns", 2),
            ("b", 3, "header", "ntp", None),
            ("c", 1, "traceroute", "traceroute", None),
        ),
    ]
    columns = ("file_name", "line_no", "layout", "shown_type", "entries")
    assert_same_rows(
        reports.run_report(spark, downloads, catalog_path, output)
        .select(*columns)
        .collect(),
        expected,
    )
    report_lines = read_exported_lines(output, "report.txt")
    assert " ".join(line.split()[0] for line in report_lines) == (
        "record ping packet packet record ping record response message entry record response response record "
        "record traceroute hop"
    )
    assert (
        "outcome=reply rtt=1.5" in report_lines[2]
        and "owner=one.example type_code=16" in report_lines[9]
    )
    first_lines_df = reports.run_report(
        spark, downloads, catalog_path, output, limit=1
    ).select(*columns)
    assert_same_rows(first_lines_df.collect(), [expected[2], expected[5]])


def test_line_numbering_scales_partitions_with_input_size(spark, tables, monkeypatch):
    monkeypatch.setattr(sizing, "SORTED_BYTES_PER_TASK", 50_000)
    lines = [
        {"file_name": str(index % 200), "line_text": "x" * 1_000}
        for index in range(1_000)
    ]
    numbered_df = add_line_numbers(
        read_lines(
            spark,
            tables(result_lines=lines) + "/result_lines.parquet",
            with_source=True,
        )
    )
    rows = numbered_df.select("line_id", "line_no", spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(index + 1, index // 200 + 1) for index in range(1_000)],
    )
    assert len({partition_id for *_, partition_id in rows}) >= 20


def test_large_report_is_sorted_in_size_bounded_partitions(
    spark, tables, output, either_join, monkeypatch
):
    monkeypatch.setattr(sizing, "SORTED_BYTES_PER_TASK", 50_000)
    packets = [{"rtt": 1.5}] * 12
    lines = [
        {
            "file_name": "ba"[probe % 2],
            "line_text": json.dumps(record(prb_id=probe, result=packets)),
        }
        for probe in range(200)
    ]
    data_dir = tables(result_lines=lines, msm_catalog=[make_measurement(1)])
    reports.run_report(
        spark,
        f"{data_dir}/result_lines.parquet",
        f"{data_dir}/msm_catalog.parquet",
        output,
    )
    reported_fields = [
        re.search(r"(probe_id|packet_no)=\d+", line)[0]
        for line in read_exported_lines(output, "report.txt")
    ]
    assert reported_fields == [
        field
        for probe in (*range(1, 200, 2), *range(0, 200, 2))
        for field in (
            *[f"probe_id={probe}"] * 2,
            *(f"packet_no={number}" for number in range(12)),
        )
    ]
    assert (
        max(
            part_file.stat().st_size
            for part_file in Path(output, "report.txt").glob("part-*")
        )
        < 50_000
    )


def test_chunked_catalog_read_matches_whole_file_read(
    spark, tmp_path, output, monkeypatch
):
    members = [
        f'"{msm_id % 40}": {json.dumps({"dst_name": f"{msm_id},}}", "af": "4"})}'
        for msm_id in range(60)
    ]
    contents = {
        "all.json": ["{", ",\n".join(members), ', "note": 7}'],
        "cut.json": ['{"77": {}, "78": {'],
    }
    summaries_dir = write_files(tmp_path / "saved", contents)
    expected = read_catalog(spark, summaries_dir).collect()
    monkeypatch.setattr(dictionaries, "WHOLE_FILE_BYTES", 0)
    assert_same_rows(
        catalog.run_catalog_upsert(spark, summaries_dir, output)
        .drop("action", "file_id")
        .collect(),
        expected,
    )
    assert len(expected) == 40 and (0, None, "40,}", *[None] * 6) in expected
    assert (
        spark.read.parquet(f"{output}/unreadable_summaries")
        .first()["source"]
        .endswith("/cut.json")
    )


def test_publish_serializes_results_with_source_json_keys(
    spark, tables, tmp_path, output, either_join, caplog
):
    def make_json_record(msm_id, ts, **fields):
        return {"msm_id": msm_id, "prb_id": 10, "timestamp": ts} | fields

    null_fields = dict.fromkeys(("origin", "af", "dst_addr", "sent", "rcvd"))
    packets = [{"rtt": 1.5}, {"rtt": float("nan"), "x": "*"}, None]
    results = [
        ping(
            MARCH_1 + 9,
            **null_fields,
            packets=packets,
            hops=[{"hop": 1}],
            rtt_avg=float("inf"),
            rtt_min=-1.0,
        ),
        ping(MARCH_1, **null_fields | {"origin": ' é"\n'}),
        lookup(0, "AAAA", msm_id=-2, resultset=[{"dns_error": {"timeout": 5}}, {}]),
        traceroute("240.0.0.1"),
        *(ping(None), ping(MARCH_1, msm_id=None), ping(MARCH_1 * 1000)),
    ]
    data_dir = tables(
        probe_results=results,
        msm_catalog=[make_measurement(1), make_measurement(3, "../x")],
    )
    archive_path = f"{data_dir}/probe_results.parquet"
    catalog_path = f"{data_dir}/msm_catalog.parquet"
    root = tmp_path / "tree"
    hops = [{"hop": 1, "result": [{"from": "240.0.0.1", "rtt": 1.0}]}]
    expected = {
        "2016/03/2016-03-01_ping.1": [
            make_json_record(1, MARCH_1, type="ping", **{"from": ' é"\n'}),
            make_json_record(
                1,
                MARCH_1 + 9,
                type="ping",
                min=-1.0,
                result=[{"rtt": 1.5}, {"x": "*"}, None],
            ),
        ],
        "1970/01/1970-01-01_unknown.-2": [
            make_json_record(
                -2,
                0,
                type="dns",
                result={"abuf": "AAAA"},
                resultset=[{"error": {"timeout": 5}}, {}],
            )
        ],
        "2016/03/2016-03-01_.._x.3": [
            make_json_record(
                3, MARCH_1, type="traceroute", dst_addr="240.0.0.1", result=hops
            )
        ],
    }
    stale_files = {
        "2016/03/2016-03-01_ping.1": [record()] * 9,
        "1970/01/.1970-01-01_unknown.-2.unfinished": ["{"],
    }
    superseded_files = {"2016/03/2016-03-01_unknown.1": [record()]}
    write_files(root, stale_files | superseded_files)
    manifest_df = publishing.run_archive_publish(
        spark, archive_path, catalog_path, root, output
    )
    assert tree(root) == expected | superseded_files
    assert_same_rows(
        manifest_df.drop("file_path", "slice_day").collect(),
        [
            (1, 2, 1, MARCH_1, MARCH_1 + 9, 3),
            (-2, 1, 1, 0, 0, 3),
            (3, 1, 1, MARCH_1, MARCH_1, 1),
        ],
    )
    assert spark.read.parquet(f"{output}/quarantine/unpublished").count() == 3
    assert [
        row["file_path"]
        for row in spark.read.parquet(f"{output}/superseded_files").collect()
    ] == list(superseded_files)
    assert "1 other files hold a published day" in caplog.text


def test_archive_round_trips_through_published_files(
    spark, sample_dir, tmp_path, output
):
    archive_path = f"{sample_dir}/probe_results.parquet"
    publishing.run_archive_publish(
        spark,
        archive_path,
        f"{sample_dir}/msm_catalog.parquet",
        tmp_path / "tree",
        output,
    )
    archive_df = read_archive(spark, archive_path).dropna(subset=["msm_id", "ts"])
    published_df = read_archive(spark, f"{tmp_path}/tree/*/*")
    assert_same_rows(
        *(
            df.select(to_json(struct(*RECORD))).collect()
            for df in (published_df, archive_df)
        )
    )

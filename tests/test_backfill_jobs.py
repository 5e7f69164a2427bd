"""Tests for backfill planning and downloads. The service is stubbed with functions and local files.

The input built here is synthetic, and the malformed responses are intentional.
"""

import io
import json
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from pingloom.plans.archive.catalog import run_catalog_upsert
from pingloom.plans.backfill import downloading, planning, responses
from pingloom.session import session_settings
from pingloom.sources.id_lists import read_requests
from pingloom.sources.service import Downloader
from tests.comparing import assert_same_rows
from tests.made_up import DAY, MARCH_1, make_measurement, write_files

SERVICE = "https://measurements.example/api"
BODY = b'{"sent": 3}\n{"sent": 4}\n'


@pytest.fixture
def catalog(tables):
    measurements = [
        make_measurement(1, start_time=MARCH_1 + 5),
        make_measurement(2, "dns", start_time=MARCH_1, stop_time=MARCH_1 + 9),
    ]
    return (
        tables(msm_catalog=[*measurements, make_measurement(3)])
        + "/msm_catalog.parquet"
    )


@pytest.fixture
def ids(tmp_path):
    return write_files(
        tmp_path / "ids",
        {"wanted.txt": ["1", '{"measurements": [2, 3, 4]}', "", "# note"]},
    )


def make_stub_downloader(*responses):
    """Return a Downloader whose stub service returns the given responses in order, raising any exceptions."""
    remaining = iter(responses)

    def open_url(_):
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response) if isinstance(response, bytes) else response

    return Downloader(open_url, pause_s=0)


class TruncatedResponse(io.BytesIO):
    headers = {"Content-Length": str(len(BODY) + 12)}


def test_download_succeeds_on_third_attempt(tmp_path):
    path = tmp_path / "2016" / "03" / "slice"
    write_files(path.parent, {".slice.unfinished": ["left by a stopped run"]})
    assert make_stub_downloader(TimeoutError(), BODY[:-4], BODY).download(
        SERVICE, str(path)
    ) == ("downloaded", 3, len(BODY), None)
    assert [(file, file.read_bytes()) for file in path.parent.iterdir()] == [
        (path, BODY)
    ]
    assert make_stub_downloader().download(SERVICE, str(path)) == (
        "present",
        0,
        len(BODY),
        None,
    )


def test_download_leaves_no_file_after_three_failures(tmp_path):
    result = make_stub_downloader(
        b"<html>busy</html>", ConnectionResetError(), TruncatedResponse(BODY)
    ).download(SERVICE, f"{tmp_path}/slice")
    assert result == ("failed", 3, None, f"Got {len(BODY)} of {len(BODY) + 12} bytes")
    assert not list(tmp_path.iterdir())


def test_downloads_resume_until_plan_is_empty(spark, ids, catalog, tmp_path, output):
    root = str(tmp_path / "archive")

    def build_plan():
        return planning.run_window_plan(
            spark,
            ids,
            catalog,
            root,
            output,
            date(2016, 3, 3),
            start=MARCH_1 - DAY,
            root=root,
        )

    def download(work_list_df, broken):
        def open_url(url):
            return io.BytesIO(
                json.dumps({"url": url}).encode()[: -1 if broken in url else None]
            )

        log_df = downloading.download_slices(
            work_list_df, SERVICE, output, 2, Downloader(open_url, pause_s=0)
        )
        return {Path(row["file_path"]).name: row["status"] for row in log_df.collect()}

    work_list_df = build_plan()
    file_names = ["2016-03-01_ping.1", "2016-03-02_ping.1", "2016-03-01_dns.2"]
    assert_same_rows(
        spark.read.parquet(f"{output}/ids_without_summary").select("msm_id").collect(),
        [(3,), (4,)],
    )
    assert download(work_list_df, broken="/2/") == dict(
        zip(file_names, ["downloaded", "downloaded", "failed"])
    )
    assert download(work_list_df, broken="/1/") == dict(
        zip(file_names, ["present", "present", "downloaded"])
    )
    expected_url = f"{SERVICE}/measurement/2/result/?start={MARCH_1}&stop={MARCH_1 + DAY - 1}&format=txt"
    assert json.loads(Path(root, "2016", "03", file_names[2]).read_text()) == {
        "url": expected_url
    }
    assert build_plan().isEmpty()


def test_download_paths_follow_spark_path_resolution(spark, tmp_path):
    paths = [
        f"{tmp_path}/absolute",
        os.path.relpath(tmp_path / "relative"),
        (tmp_path / "uri").as_uri(),
    ]
    work_list_df = spark.createDataFrame(
        [(SERVICE, path) for path in paths], ["url", "file_path"]
    )
    log_rows = downloading.download_files(
        work_list_df, Downloader(lambda _: io.BytesIO(b"")), connections=1
    ).collect()
    assert all(row["destination"].startswith("file:/") for row in log_rows)
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "absolute",
        "relative",
        "uri",
    ]


def test_path_traversal_in_type_name_is_rejected(spark, tables, tmp_path, output):
    malicious_measurement = make_measurement(
        1, "/../../../../escaped", start_time=MARCH_1, stop_time=MARCH_1
    )
    root = f"{tmp_path}/archive"
    work_list_df = planning.run_lifetime_plan(
        spark,
        tables(msm_catalog=[malicious_measurement]) + "/msm_catalog.parquet",
        root,
        output,
        root=root,
    )
    log_df = downloading.download_slices(
        work_list_df, SERVICE, output, 1, Downloader(lambda _: io.BytesIO(b""))
    )
    assert log_df.select("status", "attempts").collect() == [("failed", 0)]
    assert not list(tmp_path.rglob("escaped*"))


def test_unparseable_id_lines_are_reported(spark, ids, catalog, output):
    checked_df = planning.run_request_check(spark, ids, catalog, output).select(
        "msm_id", "in_catalog"
    )
    assert_same_rows(
        checked_df.collect(), [(1, True), (2, True), (3, True), (4, False)]
    )
    assert spark.read.parquet(f"{output}/unreadable_lines").drop(
        "request_id"
    ).collect() == [(3, "# note")]


def test_large_id_list_is_split_across_tasks(spark, catalog, tmp_path, output):
    ids = write_files(
        tmp_path / "ids",
        {"long": [*(str(index % 1_000) for index in range(5_000)), "?"]},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert read_requests(spark, ids).selectExpr("max(length(id_list))").first() == (
            3,
        )
        checked_rows = (
            planning.run_request_check(spark, ids, catalog, output)
            .select("msm_id", "mentions")
            .collect()
        )
    assert_same_rows(checked_rows, [(msm_id, 5) for msm_id in range(1_000)])
    assert spark.read.parquet(f"{output}/unreadable_lines").drop(
        "request_id"
    ).collect() == [(5_000, "?")]


def test_window_plan_requires_start_time_for_id_files(spark, ids, catalog, output):
    with pytest.raises(ValueError, match="start"):
        planning.run_window_plan(spark, ids, catalog, output, output)


def test_every_plan_writes_downloader_compatible_work_list(spark, ids, catalog, output):
    def read_work_list():
        work_list_df = spark.read.parquet(f"{output}/work_list")
        return work_list_df.select(
            "file_path", downloading.build_results_url("")
        ).collect()

    def build_expected_url(msm_id, start, stop=None):
        return f"/measurement/{msm_id}/result/?start={start}{f'&stop={stop}' if stop else ''}&format=txt"

    missing_archive = f"{output}/no_archive_yet"
    planning.run_lifetime_plan(
        spark, catalog, missing_archive, output, today=date(2016, 3, 1), root="/r/"
    )
    assert_same_rows(
        read_work_list(),
        [
            (
                "/r/2016/03/2016-03-01_dns.2",
                build_expected_url(2, MARCH_1, MARCH_1 + DAY - 1),
            )
        ],
    )
    planning.run_whole_span_plan(
        spark, ids, catalog, missing_archive, output, root="/r"
    )
    assert_same_rows(
        read_work_list(),
        [
            ("/r/2016/03/2016-03-01_ping.1", build_expected_url(1, MARCH_1 + 5)),
            (
                "/r/2016/03/2016-03-01_dns.2",
                build_expected_url(2, MARCH_1, MARCH_1 + 9),
            ),
        ],
    )
    planning.run_slice_plan(
        spark, ids, catalog, output, "/flat", start=MARCH_1 + 3660, end=MARCH_1 + 4000
    )
    assert (
        "/flat/2016-03-01-01-01_unknown.4",
        build_expected_url(4, MARCH_1 + 3660, MARCH_1 + 4000),
    ) in read_work_list()


def test_downloaded_summaries_are_upserted_into_catalog(spark, tmp_path, output):
    summary = json.dumps(
        {"msm_id": 7, "type": {"name": "dns"}, "dst_name": "seven.example"}, indent=2
    )
    mirror_url = Path(
        write_files(tmp_path / "mirror", {"measurement/7": [summary]})
    ).as_uri()
    downloading.run_summary_download(
        spark,
        write_files(tmp_path / "ids", {"misses": ["7", "7"]}),
        mirror_url,
        output,
        1,
    )
    upserted_df = run_catalog_upsert(spark, f"{output}/summaries.parquet", output)
    assert upserted_df.select("msm_id", "msm_kind.name", "dst_name").collect() == [
        (7, "dns", "seven.example")
    ]


def test_plan_skips_landed_days_regardless_of_type_name(
    spark, tables, tmp_path, output
):
    type_names = ["Ping", "ping6", "Some.Prefix.ping", "ssl_cert"]
    measurements = [
        make_measurement(msm_id, name, start_time=MARCH_1, stop_time=MARCH_1)
        for msm_id, name in enumerate(type_names)
    ]
    catalog_path = tables(msm_catalog=measurements) + "/msm_catalog.parquet"
    root = str(tmp_path / "archive")
    planned_rows = (
        planning.run_lifetime_plan(spark, catalog_path, root, output, root=root)
        .orderBy("msm_id")
        .collect()
    )
    *complete_paths, incomplete_path = (row["file_path"] for row in planned_rows)
    write_files(
        tmp_path, dict.fromkeys([*complete_paths, f"{incomplete_path}._COPYING_"], [])
    )
    assert (
        planning.run_lifetime_plan(
            spark, catalog_path, root, output, root=root
        ).collect()
        == planned_rows[-1:]
    )


def test_out_of_range_timestamps_are_reported(spark, tables, output, caplog):
    data_dir = tables(
        msm_catalog=[make_measurement(1, start_time=MARCH_1, stop_time=MARCH_1 * 1000)],
        fetch_requests=[{"start_time": MARCH_1, "end_time": 2**62, "id_list": "1"}],
    )
    requests_path, catalog_path, listing_path = (
        f"{data_dir}/{name}.parquet"
        for name in ("fetch_requests", "msm_catalog", "landed_files")
    )
    planners = [
        lambda: planning.run_lifetime_plan(spark, catalog_path, listing_path, output),
        lambda: planning.run_window_plan(
            spark, requests_path, catalog_path, listing_path, output
        ),
        lambda: planning.run_slice_plan(
            spark, requests_path, catalog_path, output, "/downloads"
        ),
    ]
    for planner in planners:
        caplog.clear()
        assert (
            planner().isEmpty()
            and spark.read.parquet(f"{output}/beyond_calendar").count() == 1
        )
        assert "1 spans reach beyond the calendar" in caplog.text


def test_open_ended_plan_runs_through_yesterday_by_system_clock(
    spark, tables, monkeypatch
):
    monkeypatch.delenv(planning.TODAY_ENV_VAR)
    started_at = datetime.now(UTC) - timedelta(days=2)
    plan_df = planning.backfill_lifetime_plan(
        spark,
        tables(
            msm_catalog=[make_measurement(1, start_time=int(started_at.timestamp()))]
        ),
    )
    assert sorted(row["slice_day"] for row in plan_df.collect())[:2] == [
        started_at.date(),
        started_at.date() + timedelta(days=1),
    ]


def test_slice_plan_accepts_64_bit_ids_as_arguments(spark, catalog, output):
    plan_df = planning.run_slice_plan(
        spark,
        None,
        catalog,
        output,
        "/in",
        start=MARCH_1,
        end=MARCH_1,
        ids=[1, 2**63 - 1],
    )
    assert {row["file_path"] for row in plan_df.collect()} == {
        *("/in/2016-03-01-00-00_ping.1", f"/in/2016-03-01-00-00_unknown.{2**63 - 1}")
    }


def test_finalize_writes_first_successful_response_within_three_attempts(
    spark, tables, tmp_path, output
):
    valid = {"http_status": 200, "body": "é{", "content_length": 3}
    truncated = {"http_status": 200, "content_length": 6}
    attempts_by_id = {
        1: [{}, truncated, valid],
        2: [{"http_status": 204}, valid],
        3: [truncated, {}, valid | {"http_status": 503}, valid],
        4: [valid | {"slice_start": MARCH_1 + 1}, truncated],
        5: [{}, {}, truncated],
    }
    response_rows = [
        {"msm_id": msm_id, "slice_start": MARCH_1} | attempt
        for msm_id, attempts in attempts_by_id.items()
        for attempt in attempts
    ]
    data_dir = tables(
        service_responses=response_rows, msm_catalog=[make_measurement(1)]
    )
    catalog_df, responses_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("msm_catalog", "service_responses")
    )
    work_list_df = spark.createDataFrame(
        [(msm_id, MARCH_1) for msm_id in attempts_by_id],
        "msm_id long, first_second long",
    )
    bodies = {"2016/03/2016-03-01_ping.1": "é{", "2016/03/2016-03-01_unknown.2": ""}
    errors = {3: "http_error", 4: "no_response", 5: "incomplete"}
    expected = [
        (1, "fetched", 3, 3, None, min(bodies)),
        (2, "fetched", 1, 0, None, max(bodies)),
    ]
    expected += [
        (msm_id, "failed", 3, None, error, None) for msm_id, error in errors.items()
    ]

    def finalize_and_verify():
        finalized_df = responses.finalize_downloads(
            work_list_df, catalog_df, responses_df, tmp_path / "tree", output
        )
        assert_same_rows(finalized_df.drop("slice_day").collect(), expected)
        written_files = sorted(tmp_path.glob("tree/*/*/*"))
        assert {
            str(path.relative_to(tmp_path / "tree")): path.read_text()
            for path in written_files
        } == bodies
        return written_files

    complete_file, interrupted_file = finalize_and_verify()
    original_mtime_ns = complete_file.stat().st_mtime_ns
    interrupted_file.rename(
        interrupted_file.with_name(f".{interrupted_file.name}.unfinished")
    )
    finalize_and_verify()
    assert complete_file.stat().st_mtime_ns == original_mtime_ns
    assert spark.read.parquet(f"{output}/failed_slices").count() == 3

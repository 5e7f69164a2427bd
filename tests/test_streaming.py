"""Micro-batch tests for the streaming jobs. Each delivery uses a new job instance to simulate a restart.

Input built here is synthetic, and the malformed lines are intentional.
"""

import random
import time
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pingloom import registry
from pingloom.plans.archive.merging import run_archive_merge
from pingloom.sources.arrivals import stream_results
from pingloom.streaming.deduplication import DeduplicationJob, stream_deduplicate
from pingloom.streaming.ingest import IngestJob
from pingloom.streaming.jobs import run_live_ingest, run_live_table
from pingloom.streaming.live_totals import HourlyFailureCounts
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    MARCH_1,
    make_arrow_table,
    list_data_files,
    lookup,
    ping,
    record,
    read_table_rows,
    write_files,
)


@pytest.fixture
def inbox(tmp_path):
    """Create the source directory of an archive table that receives files incrementally."""
    (tmp_path / "results.parquet").mkdir()
    return tmp_path / "results.parquet"


@pytest.fixture
def deliver(spark, inbox, output):
    """Return a helper that writes any given results to a new file, runs a live table's job and collects its rows."""
    file_counter = count()

    def run(name, *results, **options):
        if results:
            pq.write_table(
                make_arrow_table("probe_results", results),
                inbox / f"{next(file_counter)}.parquet",
            )
        return run_live_table(spark, name, str(inbox), output, **options).collect()

    return run


def simulate_uncommitted_batch(output, batch):
    """Delete a batch's commit log entries so Spark replays it, as it would after a crash before the commit."""
    for commit_file in Path(output, "progress").glob(f"*/commits/*{batch}*"):
        commit_file.unlink()


def fetched(epoch_seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


@pytest.mark.parametrize("step", ["staged", "published", "noted"])
def test_late_results_update_hourly_totals_exactly_once(
    spark, deliver, output, stopping, step
):
    initial_rows = deliver(
        "origin_hourly_loss", ping(0, origin=None), ping(MARCH_1, origin="")
    )
    assert_same_rows(
        initial_rows, [(None, 0, 1, 10, 10, 0.0), ("", MARCH_1, 1, 10, 10, 0.0)]
    )
    untouched_files = list_data_files(output, "hourly_loss", "day=2016-03-01")
    if step == "noted":
        deliver("origin_hourly_loss", ping(5, lost=4, origin=None))
        simulate_uncommitted_batch(output, batch=1)
    else:
        with stopping("hourly_loss", step):
            deliver("origin_hourly_loss", ping(5, lost=4, origin=None))
    final_rows = deliver("origin_hourly_loss", ping(9, lost=2, origin=None))
    assert_same_rows(
        final_rows, [(None, 0, 3, 30, 24, 0.2), ("", MARCH_1, 1, 10, 10, 0.0)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/hourly_loss").drop("day").collect(), final_rows
    )
    assert list_data_files(output, "hourly_loss", "day=2016-03-01") == untouched_files


def test_long_running_job_processes_new_files(spark, inbox, output):
    job = HourlyFailureCounts(spark, output, state_partitions=2)
    query = job.start(stream_results(spark, inbox), interval="100 milliseconds")
    try:
        for file_number in (1, 2):
            pq.write_table(
                make_arrow_table(
                    "probe_results",
                    [ping(0, lost=1, prb_id=None), lookup(0, prb_id=None)],
                ),
                inbox / ".new",
            )
            (inbox / ".new").rename(inbox / f"{file_number}.parquet")
            while not Path(
                output, "progress", job.name, "commits", str(file_number - 1)
            ).exists():
                query.processAllAvailable()
            assert job.result().collect() == [
                ("NO_PROBE_ID", 0, 2 * file_number, file_number, file_number)
            ]
    finally:
        query.stop()


def test_late_result_retracts_alerts(deliver, tables):
    geo_range = {
        "db_file": "city.2016-3-1.dat",
        "lo": 240 << 24,
        "hi": 241 << 24,
        "country_code": "XA",
    }
    ranges_path = tables(geo_ranges=[geo_range]) + "/geo_ranges.parquet"
    alerts = deliver("country_alerts", ping(HOUR, lost=1), ranges=ranges_path)
    assert sorted(row["window_start"] for row in alerts) == [900, 1800, 2700, 3600]
    assert deliver("country_alerts", ping(HOUR - 1), ranges=ranges_path) == [
        ("XA", HOUR, 1, 10, 1, 0.1)
    ]


def test_hourly_window_is_emitted_once_after_allowed_lateness(spark, deliver, output):
    last_second = MARCH_1 + HOUR - 1
    max_delay = 2 * DAY

    def deliver_pings(*pings, **options):
        return deliver(
            "closed_hour_loss",
            *(
                ping(ts, lost, fetched_at=fetched(fetch_ts))
                for ts, lost, fetch_ts in pings
            ),
            **options,
        )

    assert (
        deliver_pings(
            (MARCH_1, 1, MARCH_1), (MARCH_1 + HOUR, 3, last_second + max_delay)
        )
        == []
    )
    first_hour = (1, MARCH_1, 2, 20, 15, 0.25)
    assert deliver_pings(
        (last_second, 4, last_second + max_delay),
        (last_second, 9, last_second + max_delay + 1),
    ) == [first_hour]
    assert_same_rows(
        deliver_pings(finish=True), [first_hour, (1, MARCH_1 + HOUR, 1, 10, 7, 0.3)]
    )
    assert spark.read.parquet(f"{output}/late_pings").select("rcvd").collect() == [(1,)]
    with pytest.raises(RuntimeError, match="has ended"):
        deliver_pings()


def test_deduplicates_across_restarts(spark, deliver, output):
    deliver(
        "deduplicated_results",
        ping(0, 1, origin=None, packets=[{"rtt": 1.5}]),
        ping(0, 2, origin=None),
        ping(None),
    )
    deliver(
        "deduplicated_results",
        ping(0, 3, origin=None),
        ping(0, 4, origin=""),
        ping(MARCH_1, 5, origin=None),
    )
    simulate_uncommitted_batch(output, batch=1)
    for metadata_file in Path(output, "results", "_spark_metadata").glob("*1*"):
        metadata_file.unlink()
    deduplicated = deliver("deduplicated_results")
    assert {10 - row["rcvd"]: row["packets"] is not None for row in deduplicated} == {
        1: True,
        4: False,
        5: False,
    }
    assert (
        len(deduplicated),
        DeduplicationJob(spark, output).quarantine().count(),
    ) == (3, 1)
    assert spark.read.parquet(f"{output}/results").count() == 4
    assert {subdir.name for subdir in Path(output).iterdir()} == {"results", "progress"}


def test_deduplication_keeps_one_source_row_per_key(spark, awkward_dir):
    rows_by_key = defaultdict(list)
    for row in read_table_rows(awkward_dir, "probe_results"):
        if None not in (row["msm_id"], row["prb_id"], row["ts"]):
            dedup_key = row["msm_id"], row["prb_id"], row["ts"], row["origin"]
            rows_by_key[dedup_key].append(
                (row["result_id"], row["msm_type"], row["sent"], row["rcvd"])
            )
    deduplicated = stream_deduplicate(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in deduplicated], rows_by_key)
    assert all(row[4:] in rows_by_key[row[:4]] for row in deduplicated)


def test_late_result_merges_two_sessions(deliver):
    initial_sessions = deliver(
        "probe_sessions", ping(10_000), ping(24_400), lookup(50_000), ping(0, prb_id=11)
    )
    unchanged = [(10, 50_000, 50_000, 1, 0), (11, 0, 0, 1, 1)]
    assert_same_rows(
        initial_sessions,
        [(10, 10_000, 10_000, 1, 1), (10, 24_400, 24_400, 1, 1), *unchanged],
    )
    assert_same_rows(
        deliver("probe_sessions", lookup(17_200), ping(10_000)),
        [(10, 10_000, 24_400, 4, 3), *unchanged],
    )
    assert_same_rows(
        deliver("probe_sessions", ping(2_800)), [(10, 2_800, 24_400, 5, 4), *unchanged]
    )


@pytest.mark.parametrize(
    ("table", "step"), [("status", "published"), ("open_failures", "published")]
)
def test_late_successful_ping_shortens_failure_streak(deliver, stopping, table, step):
    def deliver_and_get_status(*pings):
        return [
            row[3:] for row in deliver("probe_status", *pings) if row["prb_id"] == 10
        ]

    assert deliver_and_get_status(
        ping(10, 9), ping(20, 9), ping(30, 9), ping(30, 9)
    ) == [(True, None, 4, 10)]
    assert deliver_and_get_status(ping(99, prb_id=11)) == [(True, None, 4, 10)]
    with stopping(table, step):
        deliver_and_get_status(ping(20), ping(DAY, 9))
    assert deliver_and_get_status() == [(True, 20, 3, 30)]
    assert deliver_and_get_status(ping(30)) == [(True, 30, 1, DAY)]


def test_failure_is_confirmed_whether_ping_or_lookup_arrives_first(deliver):
    def deliver_and_get_confirmed_ids(*results):
        return sorted(
            row["result_id"] for row in deliver("confirmed_failures", *results)
        )

    assert (
        deliver_and_get_confirmed_ids(
            ping(1000, 9, result_id=101), ping(1061, 9, result_id=102), lookup(MARCH_1)
        )
        == []
    )
    assert deliver_and_get_confirmed_ids(
        lookup(940),
        lookup(1000),
        lookup(1100, "AAAA"),
        ping(MARCH_1 + 60, 9, result_id=103),
    ) == [101, 103]


def test_live_table_streams_from_raw_result_files(spark, tmp_path, output):
    for file_name, expected in (("a", (1, 3, 2, 1 / 3)), ("b", (2, 6, 4, 1 / 3))):
        downloads_dir = write_files(
            tmp_path / "downloads", {file_name: [record(rcvd=2), "<html>"]}
        )
        result_df = run_live_table(spark, "origin_hourly_loss", downloads_dir, output)
        assert_same_rows(result_df.collect(), [("240.1.2.3", MARCH_1, *expected)])


def test_each_file_is_ingested_exactly_once(spark, tmp_path, output):
    downloads_dir = tmp_path / "downloads"
    write_files(
        downloads_dir,
        {"a": [record(), record(), "<html>"], "b": [record(type="", timestamp=...)]},
    )
    assert run_live_ingest(spark, downloads_dir, output, files_per_batch=1).count() == 3
    simulate_uncommitted_batch(output, batch=1)
    write_files(downloads_dir, {"c": [record(type="Ping")]})
    ingested_df = run_live_ingest(spark, downloads_dir, output).select(
        "file_name", "msm_type", "year", "month", "type"
    )
    expected = [("a", "ping", 2016, 3, "ping")] * 2 + [
        ("b", "", None, None, "unknown"),
        ("c", "Ping", 2016, 3, "ping"),
    ]
    assert_same_rows(ingested_df.collect(), expected)
    assert run_live_ingest(spark, downloads_dir, output).count() == 4
    assert IngestJob(spark, output).quarantine().collect() == [
        ("a", "corrupt", "<html>")
    ]
    assert (
        len(
            list_data_files(
                output, "records", "side=accepted", "year=2016", "month=3", "type=ping"
            )
        )
        == 2
    )


def test_rejects_unknown_table_and_missing_ranges(deliver):
    with pytest.raises(ValueError, match="Unknown live table"):
        deliver("weather")
    with pytest.raises(ValueError, match="ranges"):
        deliver("country_alerts")


def test_ping_for_closed_window_is_treated_as_late_even_if_fetched_on_time(
    spark, deliver, output
):
    later = MARCH_1 + 3 * DAY
    deliver(
        "closed_hour_loss",
        ping(MARCH_1, 1, fetched_at=fetched(MARCH_1)),
        ping(later, fetched_at=fetched(later)),
    )
    hourly_rows = deliver(
        "closed_hour_loss",
        ping(MARCH_1, 7, fetched_at=fetched(MARCH_1 + 9)),
        finish=True,
    )
    assert_same_rows(
        hourly_rows, [(1, MARCH_1, 1, 10, 9, 0.1), (1, later, 1, 10, 10, 0.0)]
    )
    assert spark.read.parquet(f"{output}/late_pings").select("rcvd").collect() == [(3,)]


def test_identical_failed_pings_in_raw_file_are_not_deduplicated(
    spark, tmp_path, output
):
    downloads_dir = write_files(
        tmp_path / "downloads",
        {"a": [record(rcvd=0), record(rcvd=0), record(type="dns")]},
    )
    confirmed = run_live_table(
        spark, "confirmed_failures", downloads_dir, output
    ).collect()
    assert [row["ts"] for row in confirmed] == [MARCH_1] * 2


def test_additional_lookup_does_not_duplicate_confirmed_failure(deliver):
    deliver(
        "confirmed_failures",
        ping(0, 9, result_id=101),
        lookup(0),
        ping(500, 9, result_id=102),
    )
    assert sorted(
        row["result_id"]
        for row in deliver("confirmed_failures", lookup(1), lookup(500))
    ) == [101, 102]


def test_rejects_merged_archive_as_streaming_source(spark, tmp_path, output):
    run_archive_merge(
        spark, write_files(tmp_path / "downloads", {"a": [record()]}), output
    )
    with pytest.raises(ValueError, match="count them again"):
        run_live_table(
            spark,
            "origin_hourly_loss",
            f"{output}/probe_results.parquet",
            tmp_path / "live",
        )


def test_invalid_fetch_time_closes_no_window_and_batch_replay_is_idempotent(
    spark, deliver, output, stopping
):
    next_year = int(time.time()) + 365 * DAY
    misdated_pings = [
        ping(MARCH_1, 9, fetched_at=fetched(MARCH_1 + 365 * DAY)),
        ping(next_year, fetched_at=fetched(next_year)),
    ]
    assert (
        deliver(
            "closed_hour_loss",
            ping(MARCH_1, 1, fetched_at=fetched(MARCH_1)),
            *misdated_pings,
        )
        == []
    )
    with stopping("open_hours", "published"):
        deliver(
            "closed_hour_loss", ping(MARCH_1 + 5, 3, fetched_at=fetched(MARCH_1 + HOUR))
        )
    assert (1, MARCH_1, 2, 20, 16, 0.2) in deliver("closed_hour_loss", finish=True)
    assert spark.read.parquet(f"{output}/late_pings").select("rcvd").collect() == [(1,)]


@pytest.mark.parametrize("name", ["probe_sessions", "probe_status"])
def test_result_is_independent_of_arrival_order(
    spark, tables, inbox, output, no_broadcast, name
):
    rng = random.Random(3)
    results = [
        ping(
            rng.randrange(-40, 120) * 1_800,
            rng.choice([0, 9, 9, 9]),
            prb_id=result_id % 9,
            result_id=result_id,
        )
        for result_id in range(240)
    ]
    for file_number in range(5):
        pq.write_table(
            make_arrow_table("probe_results", results[file_number::5]),
            inbox / f"{file_number}.parquet",
        )
    result_df = run_live_table(spark, name, str(inbox), output, files_per_batch=1)
    assert_matches_sql(
        result_df,
        registry.get_sql_definition(f"stream_{name}"),
        tables(probe_results=results),
    )

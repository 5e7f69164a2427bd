"""Tests for the home broadband panel study, starting from its raw files.

All input is synthetic, and the malformed reports are intentional.
"""

import gzip
from pathlib import Path

import pytest

from pingloom.plans.panel.loading import run_profile_load, run_report_load
from pingloom.plans.panel.study import run_loss_study
from pingloom.sinks.datasets import recipe
from pingloom.sources.panel import read_reports
from tests.comparing import assert_same_rows
from tests.made_up import list_data_files, simulate_interrupted_write, write_files

HEADER = "unit_id,dtime,target,rtt_avg,rtt_min,rtt_max,rtt_std,successes,failures"


@pytest.fixture
def reports(tmp_path):
    lines_by_month = {
        "2012/12": [
            "1,2012-12-31 23:10:00,s,1,1,1,1,90,10",
            "2,2012-12-31 23:20:00,s,1,1,1,1,100,0",
        ],
        "2013/01": [
            "1,2013-01-01 00:10:00,s,1,1,1,1,50,50",
            ",2013-01-01 00:10:00,s,1,1,1,1,1,1",
            "2,never,s,1,1,1,1,1,1",
        ],
        "2013/02": ["2,2013-02-01 00:00:00,s,1,1,1,1,many,1"],
        "2014/01": ["1,2013-01-01 00:10:00,s,1,1,1,1,7,7"],
    }
    for month, lines in lines_by_month.items():
        path = tmp_path / "panel" / month / "curr_udplatency.csv.gz"
        path.parent.mkdir(parents=True)
        path.write_bytes(gzip.compress("\n".join([HEADER, *lines]).encode()))
    return f"{tmp_path}/panel/201[1-3]/*/*udplatency*.gz"


@pytest.fixture
def units(tmp_path):
    location = {"census_block": "b1", "utc_offset": -5}
    entries_by_file = {
        "units.2012.json": [
            location | {"unit_id": 1, "isp": "Old", "technology": "dsl"},
            location | {"unit_id": 2, "isp": "aton"},
        ]
        * 9,
        "units.2013.json": [
            location | {"unit_id": 1, "isp": "Passing"},
            location | {"unit_id": 1, "isp": " Aton "},
            {"isp": "Nobody"},
        ],
    }
    return write_files(tmp_path / "units", entries_by_file) + "/units.201*.json"


def test_reports_are_loaded_or_quarantined_once(spark, reports, output):
    for _ in range(2):
        counts_df = (
            run_report_load(spark, reports, output)
            .groupBy("status")
            .sum("reports", "failures")
        )
    assert_same_rows(
        counts_df.collect(),
        [
            ("loaded", 3, 60),
            ("no_unit", 1, None),
            ("bad_time", 1, None),
            ("bad_counts", 1, None),
        ],
    )
    assert spark.read.parquet(f"{output}/reports/side=accepted").columns == [
        *HEADER.split(","),
        "status",
    ]


def test_profile_uses_last_entry_of_latest_year(spark, units, output):
    profiles_df = run_profile_load(spark, units, output).select(
        "unit_id", "info_year", "isp", "technology", "entries", "providers"
    )
    assert_same_rows(
        profiles_df.collect(),
        [(1, 2013, "aton", None, 11, 3), (2, 2012, "aton", None, 9, 1)],
    )
    assert spark.read.parquet(f"{output}/entries_without_unit").select(
        "isp"
    ).collect() == [("Nobody",)]


def test_loss_study_reruns_only_incomplete_stage(spark, reports, units, output):
    expected = [("aton", 3, 300, 60, 0.2, 200, 10, 0.05)]
    assert_same_rows(
        run_loss_study(spark, reports, units, output, peak_hours=[18]).collect(),
        expected,
    )
    assert len(list(Path(output).iterdir())) == 8
    assert spark.read.parquet(f"{output}/neighbour_pairs").collect() == [
        (1, 2, "b1", True, 1, 1, 0, 0, 1.0)
    ]

    files_before = list_data_files(output)
    incomplete_stage_files = list_data_files(output, "isp_peak_loss")
    simulate_interrupted_write(output, "isp_peak_loss")
    assert_same_rows(
        run_loss_study(spark, reports, units, output, peak_hours=[18]).collect(),
        expected,
    )
    assert files_before - list_data_files(output) == incomplete_stage_files


def test_recipe_changes_with_parameters(spark, reports):
    assert recipe(spark, reports, peak_hours=range(2)) == recipe(
        spark, reports, peak_hours=[0, 1]
    )
    assert recipe(spark, reports, peak_hours=[0]) != recipe(
        spark, reports, peak_hours=[1]
    )


def test_rejects_reordered_header(spark, tmp_path):
    header = "unit_id,dtime,target,rtt_avg,rtt_min,rtt_max,rtt_std,failures,successes"
    input_dir = write_files(
        tmp_path / "swapped",
        {"a.csv": [header, "1,2012-01-01 00:00:00,a,1,1,1,1,0,100"]},
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_reports(spark, input_dir).collect()

"""Tests for the ML models, evaluated on held-out data from simulated broadband lines with known behaviour."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy
import pytest

from pingloom.plans.learning.daily_shapes import (
    cluster_unit_profiles,
    run_shape_clustering,
)
from pingloom.plans.learning.next_hour import (
    predict_next_hour_failure,
    run_failure_forecast,
)
from pingloom.plans.learning.technology import (
    classify_access_technology,
    run_technology_classifier,
)
from pingloom.registry import get_sql_definition
from tests.comparing import assert_same_rows, connect
from tests.made_up import HOUR, read_exported_json, write_tables

JANUARY_2 = 1357084800
# Access technology -> (base RTT in microseconds, jitter as a fraction of the base RTT).
TECHNOLOGIES = {
    "fiber": (5000, 0.04),
    "cable": (14000, 0.15),
    "dsl": (28000, 0.03),
    "satellite": (600000, 0.04),
}
BUSY_HOURS = ((), (19, 20, 21, 22), (9, 10, 11, 12, 13, 14), (1, 2, 3))


def simulate_panel():
    rng = random.Random(11)
    reports = []
    unit_info = []
    for unit in range(1, 421):
        technology, offset = rng.choice(list(TECHNOLOGIES)), rng.choice([-8, -5, 0])
        label = None if unit % 41 == 0 else technology
        unit_info.append(
            {
                "info_file": "units.2013.json",
                "unit_id": unit,
                "technology": label,
                "utc_offset": offset,
            }
        )
        base_rtt, jitter = (
            value * rng.uniform(0.6, 1.6) for value in TECHNOLOGIES[technology]
        )
        is_down = False
        outage_probability = rng.choice([0.01, 0.01, 0.1])
        for hour in range(72):
            is_down = rng.random() < (0.6 if is_down else outage_probability)
            rtt = (
                base_rtt
                * (1 + jitter)
                * (1.8 if (hour + offset) % 24 in BUSY_HOURS[unit // 7 % 4] else 1)
            )
            rtt_stats = {
                "rtt_min": base_rtt,
                "rtt_avg": rtt * rng.uniform(0.97, 1.03),
                "rtt_max": 2 * rtt,
                "rtt_std": base_rtt * jitter,
            }
            counts = {
                "successes": 100,
                "failures": 50 if is_down else rng.choice([0, 0, 1]),
            }
            timestamp = datetime(2012, 12, 31) + timedelta(hours=hour)
            reports.append(
                {"unit_id": unit, "dtime": timestamp}
                | counts
                | {name: int(value) for name, value in rtt_stats.items()}
            )
    return {"udp_latency": reports, "unit_info": unit_info}


@pytest.fixture(scope="module")
def panel(tmp_path_factory):
    panel_dir = write_tables(tmp_path_factory.mktemp("panel"), **simulate_panel())
    return f"{panel_dir}/udp_latency.parquet", f"{panel_dir}/unit_info.parquet"


def report(unit, hour, failures=0, rtt=1000):
    timestamp = datetime(2013, 1, 2) + timedelta(hours=hour)
    return {
        "unit_id": unit,
        "dtime": timestamp,
        "successes": 10,
        "failures": failures,
        "rtt_avg": rtt,
    }


def entry(unit, **overrides):
    return {
        "info_file": "units.2013.json",
        "unit_id": unit,
        "utc_offset": 0,
    } | overrides


def test_forecast_outperforms_baseline_without_data_leakage(
    spark, panel, tables, output
):
    predictions = {
        row[:2]: row for row in run_failure_forecast(spark, panel[0], output).collect()
    }
    (metrics,) = read_exported_json(output, "errors.json")
    squared_errors = [
        (row["probability"] - row["failed"]) ** 2 for row in predictions.values()
    ]
    assert metrics["model_mean_squared_error"] == pytest.approx(
        numpy.mean(squared_errors)
    )
    assert metrics["model_mean_squared_error"] < metrics["baseline_mean_squared_error"]
    assert Path(output, "model", "metadata").is_dir()

    rows = simulate_panel()["udp_latency"]
    cutoff = datetime(2013, 1, 2, 12)
    outage_dir = tables(
        udp_latency=[
            row | {"failures": 999} if row["dtime"] >= cutoff else row for row in rows
        ]
    )
    for row in (
        predict_next_hour_failure(spark, outage_dir)
        .filter(f"hour_start <= {JANUARY_2 + 12 * HOUR}")
        .collect()
    ):
        assert row["probability"] == pytest.approx(
            predictions[row[:2]]["probability"], rel=1e-6
        )


def test_forecast_scores_every_test_hour_with_observed_previous_hour(
    spark, awkward_dir
):
    examples_sql = f"""
        WITH hours AS (SELECT * FROM ({get_sql_definition("unit_hourly_loss")}) WHERE sent > 0)
        SELECT h.unit_id, h.hour_start, h.loss_rate >= 0.1, p.loss_rate >= 0.1
        FROM hours h JOIN hours p ON p.unit_id = h.unit_id AND p.hour_start = h.hour_start - 3600
        WHERE h.hour_start >= {JANUARY_2}"""
    predictions = predict_next_hour_failure(spark, awkward_dir).collect()
    with connect(awkward_dir) as conn:
        assert_same_rows(
            [row[:4] for row in predictions], conn.execute(examples_sql).fetchall()
        )
    assert all(0 <= row["probability"] <= 1 for row in predictions)


def test_forecast_handles_training_data_without_failures(spark, tables):
    data_dir = tables(
        udp_latency=[
            report(1, -2),
            report(1, -1),
            report(1, 0, failures=9),
            report(1, 1),
        ]
    )
    expected = [
        (1, JANUARY_2, True, False, 0.0),
        (1, JANUARY_2 + HOUR, False, True, 1.0),
    ]
    assert_same_rows(predict_next_hour_failure(spark, data_dir).collect(), expected)


def test_classifier_predicts_technology_of_held_out_units(spark, panel, output):
    predictions = run_technology_classifier(spark, *panel, output).collect()
    splits = {row["unit_id"]: row["split_name"] for row in predictions}
    assert splits == {
        unit: "unlabelled" if unit % 41 == 0 else "train" if unit % 4 else "test"
        for unit in range(1, 421)
    }
    assert {row["predicted"] for row in predictions} == set(TECHNOLOGIES)
    is_correct = [
        row["predicted"] == row["technology"]
        for row in predictions
        if row["split_name"] == "test"
    ]
    assert numpy.mean(is_correct) > 0.9
    assert read_exported_json(output, "accuracy.json") == [
        {
            "test_units": len(is_correct),
            "test_accuracy": pytest.approx(numpy.mean(is_correct)),
            "technologies": sorted(TECHNOLOGIES),
        }
    ]


def test_classifier_handles_units_with_missing_rtt(spark, awkward_dir):
    assert (
        classify_access_technology(spark, awkward_dir)
        .filter("predicted IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("trained", ["dsl", None])
def test_only_training_labels_are_predicted(spark, tables, trained):
    unit_info = [entry(1, technology=trained), entry(4, technology="fiber")]
    predictions_df = classify_access_technology(
        spark, tables(udp_latency=[report(1, 0), report(4, 0)], unit_info=unit_info)
    )
    assert [row["predicted"] for row in predictions_df.collect()] == [trained] * 2


def test_clustering_recovers_daily_patterns(spark, panel, output):
    assignments = run_shape_clustering(spark, *panel, output).collect()
    assert (
        len({(row["unit_id"] // 7 % 4, row["cluster_id"]) for row in assignments}) == 4
    )
    centroids = spark.read.parquet(f"{output}/cluster_centres").collect()
    assert {row["cluster_id"]: row["members"] for row in centroids} == Counter(
        row["cluster_id"] for row in assignments
    )


def test_each_unit_is_assigned_to_nearest_centroid(spark, data_dir):
    rtt_sql = f"""
        SELECT unit_id, ((hour(dtime) + utc_offset) % 24 + 24) % 24, rtt_avg
        FROM ({get_sql_definition("valid_reports")}) JOIN ({get_sql_definition("load_unit_info")}) USING (unit_id)
        WHERE rtt_avg > 0 AND utc_offset IS NOT NULL"""
    rtts = defaultdict(list)
    with connect(data_dir) as conn:
        for unit, hour, rtt in conn.execute(rtt_sql).fetchall():
            rtts[unit].append((hour, rtt))
    profiles = {}
    for unit, samples in rtts.items():
        mean = numpy.mean([rtt for _, rtt in samples])
        profiles[unit] = [
            numpy.mean([rtt for h, rtt in samples if h == hour] or [mean]) / mean
            for hour in range(24)
        ]

    assignments = cluster_unit_profiles(spark, data_dir).collect()
    assert {row["unit_id"]: row["reports"] for row in assignments} == {
        unit: len(samples) for unit, samples in rtts.items()
    }
    assert {row["cluster_id"] for row in assignments} == {0, 1, 2, 3}
    centroids = [
        numpy.mean(
            [profiles[row["unit_id"]] for row in assignments if row["cluster_id"] == n],
            axis=0,
        )
        for n in range(4)
    ]
    for unit, _, cluster, distance in assignments:
        distances = [math.dist(profiles[unit], centroid) for centroid in centroids]
        assert [distances[cluster], min(distances)] == pytest.approx(
            [distance, distance], abs=1e-9
        )


def test_identical_profiles_form_one_cluster(spark, tables):
    data_dir = tables(
        udp_latency=[report(1, 0), report(2, 5)], unit_info=[entry(1), entry(2)]
    )
    assert_same_rows(
        cluster_unit_profiles(spark, data_dir).collect(),
        [(1, 1, 0, 0.0), (2, 1, 0, 0.0)],
    )

"""Tests for result file summaries and the jobs that read saved summaries."""

import json
from decimal import Decimal

import pytest

from pingloom.plans.summaries import by_key, statistics
from pingloom.plans.summaries.facets import merge_chunks
from pingloom.plans.summaries.running_summary import run_summary_merge
from pingloom.plans.summaries.saved import explode_origin_counts, run_summary_import
from pingloom.plans.timing.activity import run_time_distribution
from pingloom.plans.timing.gaps import run_gap_analysis
from pingloom.sources import dictionaries
from tests.comparing import assert_same_rows
from tests.made_up import (
    MARCH_1,
    read_exported_csv,
    read_exported_json,
    make_measurement,
    ping,
    record,
    write_files,
)


@pytest.fixture
def inputs(tables, tmp_path):
    """Write a directory of result files and a measurement catalog, and return their paths."""
    records = [
        record(rcvd=2),
        record(rcvd=2),
        record(msm_id=2, type=..., origin="3fff:1:2:3:4:5:6:7", timestamp=MARCH_1 + 30),
        record(type="http", timestamp=MARCH_1 + 31),
        record(timestamp=MARCH_1 + 90),
        record(prb_id=11, msm_id=9, origin=None),
    ]
    catalog_path = (
        tables(msm_catalog=[make_measurement(1), make_measurement(2, "dns", "b,c")])
        + "/msm_catalog.parquet"
    )
    return write_files(tmp_path / "downloads", {"day.1": records}), catalog_path


def test_probe_summary_is_exported_and_overwritten(spark, inputs, output):
    by_key.run_probe_summary(spark, *inputs, output)
    by_key.run_probe_summary(spark, *inputs, output, probe_id=10)
    (summary,) = read_exported_json(output, "summary.json")
    assert (summary["origins"], summary["targets"]) == (
        {"240.1.2.3": 4, "3fff:1:2:3:4:5:6:7": 1},
        {"b,c": 1, "one.example": 4},
    )
    assert read_exported_csv(output, "summary.csv") == (
        "probe_id ping dns traceroute other num_targets targets_list num_origins origins_list piece pieces".split(),
        [
            [
                "10",
                "3",
                "1",
                "0",
                "1",
                "2",
                "b,c;one.example",
                "2",
                "240.1.2.3;3fff:1:2:3:4:5:6:7",
                "0",
                "1",
            ]
        ],
    )


def test_attribute_name_is_case_insensitive_and_validated(spark, inputs, output):
    summary_df = by_key.run_attribute_summary(
        spark, *inputs, output, "LOSS_rate"
    ).select("loss_rate", "ping", "num_origins")
    assert_same_rows(
        summary_df.collect(), [(Decimal("0.333"), 2, 1), (Decimal("0.000"), 2, 2)]
    )
    stats_df = statistics.run_summary_statistics(
        spark, output, summary=f"{output}/summary.json"
    )
    assert ("ping", 2, 4, 2.0, 2, 2) in stats_df.collect()
    with pytest.raises(
        ValueError, match="Unknown attribute 'colour'; choose one of filename, "
    ):
        by_key.run_attribute_summary(spark, *inputs, output, "colour")


def test_compound_summary_names_columns_after_attributes(spark, inputs, output):
    by_key.run_compound_summary(
        spark, *inputs, output, "Filename", "TARGET", probe_id=11
    )
    header, rows = read_exported_csv(output, "summary.csv")
    assert header[:3] == ["filename ; target", "filename", "target"]
    assert rows == [
        ["day.1 ; None", "day.1", "None", "1", "0", "0", "0", "0", "", "0", "1"]
    ]


def test_address_census_from_saved_summary_matches_archive(spark, inputs, output):
    by_key.run_probe_summary(spark, *inputs, output)
    expected = [("length", 0, 0, 1, 1, 0, 0), ("syntax", 0, 0, 1, 1, 0, 0)]
    assert_same_rows(
        statistics.run_address_census(
            spark, output, summary=f"{output}/summary.json"
        ).collect(),
        expected,
    )
    assert_same_rows(
        statistics.run_address_census(spark, output, archive=inputs[0]).collect(),
        expected,
    )
    with pytest.raises(ValueError, match="exactly one of: archive, summary"):
        statistics.run_address_census(spark, output)


def test_histograms_from_saved_probe_target_summary_match_archive(
    spark, inputs, output
):
    expected = statistics.run_origin_multiplicity(spark, output, *inputs).collect()
    by_key.run_compound_summary(spark, *inputs, output)
    assert len(expected) == 150
    assert_same_rows(
        statistics.run_origin_multiplicity(
            spark, output, summary=f"{output}/summary.json"
        ).collect(),
        expected,
    )
    ping_counts_df = spark.read.parquet(f"{output}/result_counts").filter(
        "msm_type = 'ping'"
    )
    assert_same_rows(ping_counts_df.collect(), [(1, "ping", 3), (1, "ping", 0)])


def test_gap_analysis_reads_saved_probe_timestamp_summary(spark, inputs, output):
    by_key.run_compound_summary(
        spark, *inputs, f"{output}/probe10", "probe_id", "timestamp", probe_id=10
    )
    gap_stats = run_gap_analysis(
        spark, output, summary=f"{output}/probe*/summary.json"
    ).first()
    assert (gap_stats["gaps"], gap_stats["p50"], gap_stats["rank_of_30"]) == (
        3,
        30.0,
        pytest.approx(200 / 3),
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/gap_cdf").collect(),
        [(0, 1, 1, 1 / 3), (30, 1, 2, 2 / 3), (60, 1, 3, 1.0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/gap_histogram").collect(),
        [(0, 1, 1), (30, 31, 1), (59, 60, 1)],
    )


def test_summaries_saved_as_dictionaries_can_be_imported(spark, tmp_path, output):
    counts = {"ping": 2, "dns": 0, "traceroute": 0, "origins": {"240.1.2.3": 1, "": 1}}
    by_time = {
        f"7 ; {ts}": counts | {"probe_id": 7, "timestamp": ts} for ts in (100, 130)
    }
    summary_dir = write_files(
        tmp_path / "saved",
        {"by_probe": [{"7": counts, "None": counts}], "by_time": [by_time]},
    )

    probes_df = run_summary_import(
        spark, f"{summary_dir}/by_probe", output, ["probe_id"]
    )
    assert_same_rows(
        probes_df.select("probe_id", "other", "num_origins").collect(),
        [(7, 0, 2), (None, 0, 2)],
    )
    run_summary_import(
        spark, f"{summary_dir}/by_time", output, ["probe_id", "timestamp"]
    )
    assert run_gap_analysis(spark, output, summary=f"{output}/summary.json").first()[
        "p90"
    ] == pytest.approx(24)


def test_downloads_are_merged_into_saved_summary_exactly_once(
    spark, inputs, tmp_path, output, stopping
):
    seed_dir = write_files(tmp_path / "archive", {"day.1": [record()]})

    def merge_and_get_ping_counts():
        merged_df = run_summary_merge(spark, *inputs, output, seed_archive=seed_dir)
        return (
            merged_df.filter("prb_id = 10 AND facet = 'type' AND facet_value = 'ping'")
            .select("added", "total")
            .collect()
        )

    assert merge_and_get_ping_counts() == [(3, 4)]
    write_files(tmp_path / "downloads", {"day.2": [record()]})
    with stopping("probe_summary", "staged"):
        merge_and_get_ping_counts()
    assert merge_and_get_ping_counts() == [(1, 5)]
    write_files(tmp_path / "downloads", {"day.3": [record()]})
    with stopping("probe_summary", "published"):
        merge_and_get_ping_counts()
    assert merge_and_get_ping_counts() == [(0, 6)]


def test_time_distribution_for_single_probe(spark, tables, output):
    data_dir = tables(
        probe_results=[ping(0), ping(3599), ping(3600), ping(None), ping(0, prb_id=11)]
    )
    run_time_distribution(
        spark,
        f"{data_dir}/probe_results.parquet",
        f"{data_dir}/msm_catalog.parquet",
        output,
        10,
    )
    _, rows = read_exported_csv(output, "time_distribution.csv")
    assert rows == [
        ["0", "ping", "2", "1", "0.5"],
        ["3600", "ping", "1", "1", "0.25"],
        ["None", "ping", "1", "1", "0.25"],
    ]


def test_download_is_identified_by_path_and_content(spark, tmp_path, output):
    def merge_and_get_total(subdir, records):
        merged_df = run_summary_merge(
            spark, write_files(tmp_path / subdir, {"f_ping.1": records}), None, output
        )
        return merged_df.filter("facet = 'origin'").first()["total"]

    assert merge_and_get_total("r1", [record()]) == 1
    assert merge_and_get_total("r2", [record(), record(lts=1)]) == 3
    assert merge_and_get_total("r2", [record(), record(lts=1)]) == 3
    with pytest.raises(ValueError, match="r2/f_ping.1 has changed"):
        merge_and_get_total("r2", [record(), record(lts=2)])


def test_address_census_rejects_summary_without_origins(spark, tmp_path, output):
    summary_dir = write_files(
        tmp_path / "saved", {"a": [{"probe_id": 10, "ping": 1, "num_origins": 1}]}
    )
    with pytest.raises(Exception, match="lacks origins"):
        statistics.run_address_census(spark, output, summary=summary_dir)


def test_all_origins_of_skewed_key_are_exported_in_ordered_chunks(
    spark, tmp_path, output, either_join
):
    origins = sorted(["", "é", *(f"240.0.0.{host}" for host in range(23))])
    records = [
        *(record(origin=origin, sent=...) for origin in origins[::-1] + origins[:1]),
        record(rcvd=0),
    ]
    downloads_dir = write_files(tmp_path / "many", {"a": records})
    chunks_df = by_key.run_compound_summary(
        spark, downloads_dir, None, output, "packets_sent", "target", piece_values=10
    )
    lines = sorted(
        read_exported_json(output, "summary.json"),
        key=lambda line: (line["key_text"], line["piece"]),
    )
    assert [
        (line["piece"], line["pieces"], line["ping"], line["num_origins"])
        for line in lines
    ] == [*((0, 1, 1, 1), (0, 3, 26, 25), (1, 3, 26, 25), (2, 3, 26, 25))]
    assert [list(line["origins"]) for line in lines[1:]] == [
        origins[:10],
        origins[10:20],
        origins[20:],
    ]
    assert (
        lines[1]["origins"][""] == 2
        and len(read_exported_csv(output, "summary.csv")[1]) == 4
    )
    merged_df = merge_chunks(chunks_df).select("key_text", "origins_list")
    assert_same_rows(
        merged_df.collect(),
        [("None ; None", ";".join(origins)), ("3 ; None", "240.1.2.3")],
    )
    stats_df = statistics.run_summary_statistics(
        spark, output, summary=f"{output}/summary.json"
    )
    assert ("ping", 2, 27, 13.5, 1, 26) in stats_df.collect()


def test_chunking_does_not_change_lists_or_census(spark, inputs, tmp_path, output):
    write_files(tmp_path / "downloads", {"day.2": [record(origin="")]})
    expected = merge_chunks(by_key.run_probe_summary(spark, *inputs, output)).collect()
    chunks_df = by_key.run_probe_summary(spark, *inputs, output, piece_values=1)
    assert chunks_df.count() == 4
    assert_same_rows(merge_chunks(chunks_df).collect(), expected)
    census_df = statistics.run_address_census(
        spark, output, summary=f"{output}/summary.json"
    )
    assert ("syntax", 0, 0, 1, 1, 0, 0) in census_df.collect()


@pytest.mark.parametrize("whole_file_bytes", [0, dictionaries.WHOLE_FILE_BYTES])
def test_import_preserves_special_characters_and_reports_bad_files(
    spark, tmp_path, output, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(dictionaries, "WHOLE_FILE_BYTES", whole_file_bytes)
    target = ' "É,}\\ '
    entries = {
        f"7 ; {target}": {
            "origins": {"": 1, "a,b": 2},
            "ping": 3,
            "dns": 0,
            "target": target,
            "probe_id": 7,
        },
        "None ; None": {"probe_id": None, "traceroute": 1, "origins": {}},
    }
    duplicate_key_prefix = '{"None ; None": {"ping": 9},'
    contents = {
        "good": [duplicate_key_prefix + json.dumps(entries, indent=2)[1:]],
        "no members": ["{ }"],
        "empty": [],
    }
    contents |= {
        "cut": [json.dumps(entries)[:-1]],
        "no counts": ['{"1 ; a": 5}'],
        "text": ['{"1 ; a": {"ping": "x"}}'],
    }
    imported_df = run_summary_import(
        spark, write_files(tmp_path / "saved", contents), output, ["probe_id", "target"]
    )
    assert_same_rows(
        explode_origin_counts(imported_df)
        .select("key_text", "target", "ping", "traceroute", "origin", "results")
        .collect(),
        [
            *(
                (f"7 ; {target}", target, 3, 0, *origin_count)
                for origin_count in [("", 1), ("a,b", 2)]
            ),
            ("None ; None", None, 0, 1, None, 0),
        ],
    )
    unreadable_files = spark.read.parquet(f"{output}/unreadable_dictionaries").collect()
    assert {source.rsplit("/")[-1]: reason for source, reason in unreadable_files} == {
        "empty": "empty",
        "cut": "unreadable",
        "no counts": "unreadable",
        "text": "unreadable",
    }


def test_missing_dictionary_file_is_treated_as_empty(spark, tmp_path, output, caplog):
    assert (
        run_summary_import(
            spark, f"{tmp_path}/absent.json", output, ["probe_id"]
        ).collect()
        == []
    )
    assert spark.read.parquet(f"{output}/unreadable_dictionaries").collect() == [
        (f"{tmp_path}/absent.json", "missing")
    ]
    assert "1 files hold no summary" in caplog.text

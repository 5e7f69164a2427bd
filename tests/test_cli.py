"""Tests for the command-line interface."""

from datetime import date

import pytest

from pingloom import cli, registry
from tests.made_up import read_exported_lines, ping, record, write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_accepts_parameters_as_options(tmp_path, output):
    downloads = write_files(tmp_path / "in", {"day.1": [record(rcvd=2)]})
    cli.main(
        [
            "loss_by_probe",
            "--downloads",
            downloads,
            "--output",
            output,
            "--no-with-rate",
        ]
    )
    assert read_exported_lines(output, "loss_by_probe") == ["10\t3\t2"]


def test_query_prints_and_saves_results(spark, tables, output, capsys):
    cli.main(
        [
            "query",
            "failure_rates_all_types",
            "--data-dir",
            tables(probe_results=[ping(0, 1)]),
            "--output",
            output,
        ]
    )
    assert "failure_rate" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/failure_rates_all_types").collect() == [
        (10, "ping", 1, 1, 1, 1.0)
    ]


def test_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        "lifetime_plan --catalog c --listing l --output o --today 2016-03-04".split()
    ).today == date(2016, 3, 4)
    assert parse(
        "loss_study --reports r --units u --output o --peak-hours 18 19".split()
    ).peak_hours == [18, 19]
    assert (
        parse(
            "ping_export --downloads d --catalog c --output o --probe-id 7".split()
        ).probe_id
        == 7
    )
    args = parse(
        "slice_plan --ids 1 2 --start 0 --catalog c --output o --folder f".split()
    )
    assert (args.ids, args.requests) == ([1, 2], None)
    assert (
        parse(
            "query first_results_per_measurement --data-dir d --limit 2".split()
        ).limit
        == 2
    )


@pytest.mark.parametrize(
    "command", [[], ["query"], *([name] for name in registry.get_jobs())], ids=" ".join
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: pingloom" in capsys.readouterr().out

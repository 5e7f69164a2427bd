"""Tests for reading result files: line classification and field parsing."""

import gzip
import json

from pingloom.sources.records import (
    parse_lines,
    parse_records,
    read_lines,
    read_records,
)
from pingloom.sources.schemas import RECORD
from tests.comparing import assert_same_rows, get_physical_plan
from tests.made_up import record, read_table_rows, write_files


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_id bigint, line_text string"
    )


def parse_texts(spark, lines, *columns):
    rows = (
        parse_lines(make_lines_df(spark, lines), *columns)
        .orderBy("line_id")
        .select("status", *columns)
        .collect()
    )
    return [row.asDict(recursive=True) for row in rows]


def to_service_json(value, schema):
    """Convert a typed value to the JSON structure the service returns."""
    if value is None or isinstance(schema, str):
        return value
    if isinstance(schema, list):
        return [to_service_json(item, schema[0]) for item in value]
    return {
        key: to_service_json(value[name], spec)
        for name, (key, spec) in schema.items()
        if value[name] is not None
    }


def test_record_requires_exactly_one_json_object(spark):
    # The malformed lines are synthetic test data.
    lines_by_status = {
        "record": [
            "{}",
            ' {"sent": 1}\t',
            '\f{"sent": 1}\v',
            '"{}"',
            ' " {} " ',
            '{"sent": 1, "sent": 2}',
        ],
        "blank": [None, "", " \t\r\n\f\v"],
        "corrupt": [
            *(
                '{"sent": 1} x',
                '{"sent": 1}{"sent": 2}',
                '{"sent": 1},{"sent": 2}',
                '{"sent": 1}]}',
                '{"sent": 1',
            ),
            *(
                "{'sent': 1}",
                '{"sent": NaN}',
                '{"sent": 01}',
                '{"sent": 1,}',
                '{"other": "\\q"}',
                '{"other": "\t"}',
            ),
            *(
                '[{"sent": 1}]',
                "null",
                "17",
                '""',
                '"words"',
                '"{}" x',
                '"{} x"',
                " ",
                "<html>",
            ),
        ],
    }
    expected = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    lines = [line for line, _ in expected]
    assert (
        list(zip(lines, (row["status"] for row in parse_texts(spark, lines, "sent"))))
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        *(
            ("sent", "sent", text, None)
            for text in ('"3"', "3.0", "3e0", "true", "[3]", '""', str(2**63))
        ),
        *(
            ("from", "origin", text, None)
            for text in ("4", "-2.5", "1e400", "false", "[]", '{"a": "b"}', "null")
        ),
        *(
            ("from", "origin", json.dumps(text), text)
            for text in ("4", "true", "[]", "{", '"', "", "null", "1.2.3")
        ),
        *(
            ("avg", "rtt_avg", text, None)
            for text in ('"1.5"', '"NaN"', '"Infinity"', "true", "[1]")
        ),
        ("avg", "rtt_avg", "-1", -1.0),
        ("avg", "rtt_avg", "1e2", 100.0),
        ("af", "af", str(2**31), None),
        ("Sent", "sent", "3", None),
        ("s\\u0065nt", "sent", "3", 3),
    ]
    lines = [f'{{"fw": 1, "{key}": {value}, "lts": 2}}' for key, _, value, _ in cases]
    for (_, column, value, expected), row in zip(
        cases, parse_texts(spark, lines, "fw", "sent", "origin", "rtt_avg", "af", "lts")
    ):
        assert (row["status"], row["fw"], row[column], row["lts"]) == (
            "record",
            1,
            expected,
            2,
        ), value


def test_mistyped_nested_values_are_null(spark):
    ping = {"type": "ping", "result": [{"rtt": "1", "ttl": 5}, 7, {"rtt": 2, "x": 1}]}
    dns_lookup = {
        "type": "dns",
        "result": {"abuf": 5, "ID": 9, "answers": {}},
        "error": "text",
        "resultset": "[]",
    }
    ping_row, dns_row = parse_texts(spark, map(json.dumps, (ping, dns_lookup)), *RECORD)
    assert [
        packet and (packet["rtt"], packet["ttl"], packet["x"])
        for packet in ping_row["packets"]
    ] == [
        (None, 5, None),
        None,
        (2.0, None, None),
    ]
    assert {
        name: value
        for name, value in dns_row["dns_result"].items()
        if value is not None
    } == {"id": 9}
    assert dns_row["dns_error"] is dns_row["resultset"] is dns_row["packets"] is None


def test_decodes_repeatedly_string_encoded_json(spark):
    encoded = plain_json = json.dumps(record())
    for _ in range(40):
        encoded = '"' + encoded.replace("\\", "\\u005c").replace('"', "\\u0022") + '"'
    assert parse_texts(spark, [encoded], "sent", "record_text") == [
        {"status": "record", "sent": 3, "record_text": plain_json}
    ]


def test_archived_results_round_trip_through_json(spark, sample_dir):
    results = [
        row
        for row in read_table_rows(sample_dir, "probe_results")
        if row["msm_type"] in ("ping", "dns", "traceroute")
    ]
    json_lines = [json.dumps(to_service_json(row, RECORD)) for row in results]
    expected = [
        {"status": "record"} | {column: row[column] for column in RECORD}
        for row in results
    ]
    assert (
        parse_texts(
            spark, json_lines + [json.dumps(line) for line in json_lines], *RECORD
        )
        == expected * 2
    )


def test_missing_result_type_is_inferred_from_hop_numbers(spark):
    ping, trace = parse_texts(
        spark,
        ['{"result": [{"rtt": 1}]}', '{"result": [{"hop": 1}]}'],
        "packets",
        "hops",
    )
    assert (
        len(ping["packets"]),
        ping["hops"],
        trace["packets"],
        len(trace["hops"]),
    ) == (1, None, None, 1)


def test_reads_directories_non_recursively_and_supports_globs(spark, tmp_path):
    contents = {
        "a b+c.1": [record(sent=1), record(sent=2)],
        "empty.1": [],
        "year=2015/x.1": [record(sent=9)],
    }
    input_dir = write_files(tmp_path, contents)
    (tmp_path / "packed.gz").write_bytes(
        gzip.compress(json.dumps(record(sent=3)).encode())
    )
    records_df = (
        read_records(spark, input_dir, "sent")
        .orderBy("file_name", "line_id")
        .select("file_name", "sent")
    )
    assert list(map(tuple, records_df.collect())) == [
        ("a b+c.1", 1),
        ("a b+c.1", 2),
        ("packed.gz", 3),
    ]
    assert_same_rows(
        read_records(spark, f"{input_dir}/*/*.1", "sent").select("sent").collect(),
        [(9,)],
    )


def test_probe_filter_matches_unicode_escaped_ids(spark, tmp_path):
    escaped = '"{\\"prb_id\\": \\u0034\\u0032, \\"sent\\": 2}"'
    input_dir = write_files(
        tmp_path,
        {
            "a": [
                record(prb_id=42, sent=1),
                escaped,
                record(prb_id=420),
                record(sent=42),
            ]
        },
    )
    assert_same_rows(
        read_records(spark, input_dir, "sent", probe_id=42).select("sent").collect(),
        [(1,), (2,)],
    )


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    records_df = parse_records(
        read_lines(spark, write_files(tmp_path, {"a": [record()]})), "sent", "origin"
    )
    filtered_df = records_df.filter("sent > 0 AND origin <> ''")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(records_df).count("from_json")
        == 2
    )


def test_duplicate_nested_key_parses_without_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    (row,) = parse_texts(
        spark,
        ['{"from":"a","fw":"x","sent":3,"rcvd":2,"result":[{"rtt":1,"rtt":2}]}'],
        *RECORD,
    )
    assert (row["status"], row["origin"], row["fw"], row["packets"][0]["rtt"]) == (
        "record",
        "a",
        None,
        2.0,
    )


def test_json_injection_cannot_escape_parser_wrapper(spark):
    # The malformed lines are synthetic test data.
    payloads = [
        '{"from":"c"}],"values":[{"from":"d","sent":1,"rcvd":1}',
        '{"from":"d"},{"__end_of_text__":"."}]}',
    ]
    assert (
        parse_texts(spark, payloads, "origin")
        == [{"status": "corrupt", "origin": None}] * 2
    )

"""Tests for reading a single JSON object in parts. All files are synthetic, and some are intentionally malformed."""

import gzip
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from pingloom.plans.summaries.saved import (
    ENTRIES_PER_ROW,
    explode_origin_counts,
    run_summary_import,
)
from pingloom.session import session_settings
from pingloom.sources import dictionaries
from pingloom.sources.dictionaries import read_dictionaries
from tests.comparing import assert_same_rows

INVALID_JSON_OBJECTS = [
    *(
        '{"a": 1, "b": {"c": 2}',
        '{"a": 1, "b": "open}',
        '{"a": 1,}',
        '{,"a": 1}',
        '{"a": 1,, "b": 2}',
        "[1, 2]",
        " ",
    ),
    *(
        '{"a": 1} {"b": 2}',
        '{"a": 1}, {"b": 2}',
        '{"a": 1, "b": 2}}',
        '{"a": [1, 2}, "b": {]}',
        '{"a": 1, b: 2}',
    ),
    *('x{"a": 1, "b": 2}', '{"a": 1, "b": 2} x', "<html>busy, come back later</html>"),
]
MALFORMED_JSON_VALUES = [
    *(
        '{"x": 1,, "y": 2}',
        '{, "x": 1, "y": 2}',
        '{"x": 1, "y": 2, }',
        '{"x": [1, 2,]}',
        '{"x": [, 1, 2]}',
    ),
    *(
        '{"x": [1,, 2]}',
        '{"x": {"p": 1, 2}}',
        '{"x": [1, 2}}',
        '{"x": [1, 2] [3, 4]}',
        "1 [2, 3]",
        '{"x": 1, 2}',
    ),
]


def generate_json_value(rng, depth=0):
    text = "".join(
        rng.choices(
            ['"', "\\", ",", "{", "}", "[", "]", ":", " ", "\n", "é"],
            k=rng.randint(0, 6),
        )
    )
    if depth == 3 or rng.random() < 0.4:
        return rng.choice([text, text, 1.5, None, True])
    children = [generate_json_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return (
        children
        if rng.random() < 0.3
        else {f"{text}{i}": value for i, value in enumerate(children)}
    )


def read_parts_by_file(spark, input_dir, piece_entries=None):
    bodies = defaultdict(list)
    rows = read_dictionaries(spark, input_dir, piece_entries).collect()
    for row in sorted(rows, key=lambda row: (row["part"], row["piece"] or 0)):
        bodies[row["source"].rsplit("/", 1)[1]].append(row["body"])
    return bodies


def flatten_entries(value, max_depth=3):
    """Flatten nested JSON into ordered (*key_path, value) tuples, using None as the key for array elements."""
    if not (max_depth and value and isinstance(value, dict | list)):
        return [(value,)]
    children = (
        value.items()
        if isinstance(value, dict)
        else ((None, element) for element in value)
    )
    return [
        (key, *entry)
        for key, element in children
        for entry in flatten_entries(element, max_depth - 1)
    ]


@pytest.fixture
def always_in_parts(monkeypatch):
    monkeypatch.setattr(dictionaries, "WHOLE_FILE_BYTES", 0)


def test_members_are_parsed_across_split_boundaries(
    spark, tmp_path, always_in_parts, either_join
):
    rng = random.Random(2)
    members = {
        f"{generate_json_value(rng, 3)} {i}": generate_json_value(rng)
        for i in range(150)
    }
    (tmp_path / "dense").write_text(
        json.dumps(members, separators=(",", ":"), ensure_ascii=False)
    )
    (tmp_path / "indented").write_text(
        f"\n {json.dumps(members, indent=2, separators=(' , ', ' : '))}\r\n"
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(json.dumps(members).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        parts_by_file = read_parts_by_file(spark, tmp_path)
    assert {
        name: list(map(json.loads, bodies)) for name, bodies in parts_by_file.items()
    } == dict.fromkeys(
        ("dense", "indented", "packed.gz"),
        [{key: value} for key, value in members.items()],
    )


def test_invalid_json_object_yields_no_members(spark, tmp_path, always_in_parts):
    for name, text in [*enumerate(INVALID_JSON_OBJECTS), ("bare", "{}")]:
        (tmp_path / str(name)).write_text(text)
    assert read_parts_by_file(spark, tmp_path) == {"bare": ["{}"]} | {
        str(name): [None] for name in range(len(INVALID_JSON_OBJECTS))
    }


def test_large_dictionary_is_split_into_one_row_per_member(spark, tmp_path):
    (tmp_path / "large").write_text(
        json.dumps({i: {"text": "x" * 200, "n": i} for i in range(20_000)})
    )
    (tmp_path / "small").write_text('{"a": 1, "b": 2}')
    sizes_df = (
        read_dictionaries(spark, tmp_path)
        .groupBy("source")
        .agg(count("*"), F.max(length("body")))
    )
    assert [row[1:] for row in sorted(sizes_df.collect())] == [(20_000, 236), (1, 16)]


def test_pieces_contain_each_entry_once_with_its_key_path(
    spark, tmp_path, always_in_parts, either_join
):
    rng = random.Random(4)
    members = {
        f"{generate_json_value(rng, 3)} {i}": generate_json_value(rng)
        for i in range(120)
    }
    members = {
        'first, "{': {
            "a,[": list(range(40)),
            "b": {f"{n},}}": [n, n] for n in range(40)},
        }
    } | members
    members["last"] = [dict.fromkeys("abcdefg", {}), 1, [[1, 2]] * 7]
    (tmp_path / "dense").write_text(
        json.dumps(members, separators=(",", ":"), ensure_ascii=False)
    )
    (tmp_path / "indented").write_text(
        f" {json.dumps(members, indent=1, separators=(' , ', ' : '))}\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1999"}):
        parts_by_file = read_parts_by_file(spark, tmp_path, piece_entries=3)
    for name in ("dense", "indented"):
        pieces = [flatten_entries(json.loads(body)) for body in parts_by_file[name]]
        assert [entry for piece in pieces for entry in piece] == flatten_entries(
            members
        )
        assert max(map(len, pieces)) == 3


def test_syntax_errors_are_detected_at_piece_boundaries(
    spark, tmp_path, always_in_parts
):
    texts = [
        *INVALID_JSON_OBJECTS,
        *(f'{{"a": 1, "b": {value}}}' for value in MALFORMED_JSON_VALUES),
    ]
    for name, text in enumerate(texts):
        (tmp_path / str(name)).write_text(text)
    assert read_parts_by_file(spark, tmp_path, piece_entries=1) == {
        str(name): [None] for name in range(len(texts))
    }


def test_summary_import_handles_skewed_origins(
    spark, tmp_path, output, always_in_parts, no_broadcast
):
    def format_member(probe_id, origins):
        counts = {
            "origins": origins,
            "ping": len(origins),
            "probe_id": probe_id,
            "target": "t",
            "targets": {"t": 1},
        }
        return f'"{probe_id} ; t": {json.dumps(counts)}'

    many_origins, stale_origins = (
        {f"{net}::{n:x}": n + 1 for n in range(4 * ENTRIES_PER_ROW)}
        for net in ("3fff", "3fff:1")
    )
    few_origins = {"240.0.0.1": 5}
    probe_origins = [
        (1, many_origins),
        (2, stale_origins),
        (3, few_origins),
        (4, stale_origins),
        (2, few_origins),
        (3, many_origins),
        (4, many_origins),
        (5, {}),
    ]
    (tmp_path / "saved").write_text(
        f"{{{', '.join(format_member(*pair) for pair in probe_origins)}}}"
    )
    imported_df = run_summary_import(
        spark, str(tmp_path / "saved"), output, ["probe_id", "target"], piece_values=300
    )
    expected = [
        (probe_id, "t", len(origins), *entry)
        for probe_id, origins in dict(probe_origins).items()
        for entry in (origins or {None: 0}).items()
    ]
    origin_counts_df = explode_origin_counts(imported_df).select(
        "probe_id", "target", "ping", "origin", "results"
    )
    assert_same_rows(origin_counts_df.collect(), expected)

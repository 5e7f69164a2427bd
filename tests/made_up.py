"""Test data builders. All addresses, names and messages are synthetic."""

import base64
import csv
import json
import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pingloom.sources.schemas import MEASUREMENT_SUMMARY, RECORD, TABLE_SCHEMAS
from pingloom.sources.tables import get_table_path

# 2016-03-01 00:00:00 UTC
MARCH_1 = 1456790400
HOUR, DAY = 3600, 86400

_SCALARS = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {"file_name": "2016-03-01-00-00_ping.1", "fetched_at": datetime(2016, 3, 2)}
_ROW_IDS = (
    "result_id",
    "line_id",
    "file_id",
    "request_id",
    "range_id",
    "entry_id",
    "response_id",
)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a standard table's schema. Missing IDs default to the 1-based row number."""
    records = [
        _DEFAULTS | dict.fromkeys(_ROW_IDS, row_id) | dict(row)
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, _arrow_schema(name))


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all standard tables as Parquet. Tables with no rows supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), get_table_path(folder, name)
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a standard table as a list of dicts."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def write_files(folder: Path, contents: Mapping[str, Sequence[Mapping | str]]) -> str:
    """Write text files with one line per item, serialising non-string items as JSON."""
    for name, lines in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                f"{line if isinstance(line, str) else json.dumps(line)}\n"
                for line in lines
            )
        )
    return str(folder)


def read_exported_lines(output_dir: str, name: str) -> list[str]:
    """Read the lines of an export in part-file order."""
    return [
        line
        for part in sorted(Path(output_dir, name).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_exported_json(output_dir: str, name: str) -> list[dict]:
    """Read a JSON Lines export as a list of dicts."""
    return [json.loads(line) for line in read_exported_lines(output_dir, name)]


def read_exported_csv(output_dir: str, name: str) -> tuple[list[str], list[list[str]]]:
    """Return the header and sorted rows of a CSV export. All part files must have the same header."""
    parts = [
        list(csv.reader(part.open(newline="")))
        for part in Path(output_dir, name).glob("part-*")
    ]
    (header,) = {tuple(part[0]) for part in parts}
    return list(header), sorted(row for part in parts for row in part[1:])


def list_data_files(*folder: str) -> set[Path]:
    """List the Parquet part files under a directory, recursively. File names change when the data is rewritten."""
    return set(Path(*folder).rglob("part-*.parquet"))


def simulate_interrupted_write(*folder: str) -> None:
    """Delete the ``_SUCCESS`` marker to simulate a write interrupted just before completion."""
    Path(*folder, "_SUCCESS").unlink()


def record(**changes) -> dict:
    """Build a raw downloaded ping record. ``origin`` sets the ``from`` key, and a value of ``...`` omits its key."""
    defaults = {
        "msm_id": 1,
        "prb_id": 10,
        "timestamp": MARCH_1,
        "type": "ping",
        "af": 4,
        "sent": 3,
        "rcvd": 3,
    }
    fields = defaults | {"from": changes.pop("origin", "240.1.2.3")} | changes
    return {key: value for key, value in fields.items() if value is not ...}


def ping(ts: int | None, lost: int = 0, **changes) -> dict:
    """Build an archived ping result with ten packets sent."""
    defaults = {
        "msm_id": 1,
        "prb_id": 10,
        "origin": "240.1.2.3",
        "af": 4,
        "dst_addr": "241.0.0.1",
    }
    return (
        defaults
        | {"msm_type": "ping", "ts": ts, "sent": 10, "rcvd": 10 - lost}
        | changes
    )


def lookup(ts: int | None, abuf: str | None = None, **changes) -> dict:
    """Build an archived DNS result. The query is unanswered unless a reply buffer (``abuf``) is given."""
    answer = None if abuf is None else {"abuf": abuf}
    return {
        "msm_id": 2,
        "prb_id": 10,
        "msm_type": "dns",
        "ts": ts,
        "dns_result": answer,
    } | changes


def traceroute(*addresses: str | None, **changes) -> dict:
    """Build an archived traceroute result with one reply per hop."""
    hops = [
        {"hop": hop, "replies": [{"addr": addr, "rtt": float(hop)}]}
        for hop, addr in enumerate(addresses, start=1)
    ]
    defaults = {"msm_id": 3, "prb_id": 10, "ts": MARCH_1, "dst_addr": addresses[-1]}
    return defaults | {"msm_type": "traceroute", "hops": hops} | changes


def make_measurement(
    msm_id: int,
    kind: str | None = "ping",
    target: str | None = "one.example",
    **changes,
) -> dict:
    """Build a measurement catalog row."""
    return {"msm_id": msm_id, "msm_kind": {"name": kind}, "dst_name": target} | changes


def dns_name(domain: str) -> bytes:
    """Encode a domain name in uncompressed DNS wire format."""
    return (
        b"".join(
            bytes([len(label)]) + label
            for label in domain.encode("latin-1").split(b".")
            if label
        )
        + b"\0"
    )


def dns_question(name: bytes, type_code: int) -> bytes:
    """Encode a DNS question of class IN."""
    return name + struct.pack(">HH", type_code, 1)


def dns_record(
    owner: bytes, type_code: int, rdata: bytes, class_code: int = 1, ttl: int = 300
) -> bytes:
    """Encode a DNS resource record."""
    return owner + struct.pack(">HHIH", type_code, class_code, ttl, len(rdata)) + rdata


def dns_message(
    *sections: Sequence[bytes], message_id: int = 1, flags: int = 0x8180
) -> bytes:
    """Encode a DNS message from its question, answer, authority and additional sections."""
    counts = [*map(len, sections), 0, 0, 0, 0][:4]
    return struct.pack(">6H", message_id, flags, *counts) + b"".join(
        entry for section in sections for entry in section
    )


def b64(message: bytes) -> str:
    """Base64-encode a message for use in a buffer field."""
    return base64.b64encode(message).decode()


def _arrow_schema(name: str) -> pa.Schema:
    if name == "probe_results":
        return pa.schema(
            [
                *_parse_flat_schema(
                    "result_id bigint, file_name string, fetched_at timestamp_ntz"
                ),
                *_arrow_type(RECORD),
            ]
        )
    if name == "msm_catalog":
        return pa.schema(
            [*_parse_flat_schema("msm_id bigint"), *_arrow_type(MEASUREMENT_SUMMARY)]
        )
    return pa.schema(_parse_flat_schema(TABLE_SCHEMAS[name]))


def _parse_flat_schema(schema: str) -> list[pa.Field]:
    return [
        pa.field(name, _SCALARS[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    ]


def _arrow_type(type_spec) -> pa.DataType:
    if isinstance(type_spec, str):
        return _SCALARS[type_spec]
    if isinstance(type_spec, list):
        return pa.list_(_arrow_type(type_spec[0]))
    return pa.struct(
        [(name, _arrow_type(field_spec)) for name, (_, field_spec) in type_spec.items()]
    )

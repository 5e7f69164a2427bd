"""Tests for DNS decoding, using a naive reference parser and hand-built messages.

The test data built here is synthetic and includes intentionally malformed buffers.
"""

import base64
import io
import json
import re
import struct
from collections import defaultdict
from ipaddress import ip_address

import pytest

from pingloom.functions.dns_wire import parse_message
from pingloom.plans.dns import messages
from pingloom.registry import get_sql_definition
from tests.comparing import assert_same_rows, connect
from tests.made_up import (
    b64,
    dns_message,
    dns_name,
    dns_question,
    dns_record,
    read_exported_csv,
    lookup,
    make_measurement,
    record,
    read_table_rows,
    write_files,
)

QUESTION_NAME_POINTER = b"\xc0\x0c"
QUESTION = dns_question(dns_name("Zone.example"), 6)


class ReferenceDnsParser(io.BytesIO):
    """Naive DNS message parser that raises ValueError on malformed input."""

    def take(self, size):
        data = self.read(size)
        if len(data) < size:
            raise ValueError
        return data

    def number(self, size):
        return int.from_bytes(self.take(size))

    def at(self, offset):
        parser = ReferenceDnsParser(self.getvalue())
        parser.seek(offset)
        return parser

    def labels(self, jumps=0):
        size = self.number(1)
        if 64 <= size < 192 or jumps > 50:
            raise ValueError
        if size >= 192:
            return self.at((size & 63) << 8 | self.number(1)).labels(jumps + 1)
        return [self.take(size).decode("latin-1"), *self.labels(jumps)] if size else []

    def name(self):
        return ".".join(self.labels()) or "."


def decode(text, sections=("question", "answer", "authority", "additional")):
    """Decode a base64 DNS buffer into (header fields, entries, parser), or return None if it is malformed."""
    if not re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", text
    ):
        return None
    parser = ReferenceDnsParser(base64.b64decode(text))
    entries = []
    try:
        header = [parser.number(2) for _ in range(6)]
        for section, count in zip(sections, header[2:]):
            for entry_no in range(count):
                entry = {
                    "section": section,
                    "no": entry_no,
                    "owner": parser.name(),
                    "type": parser.number(2),
                }
                entry |= {"class": parser.number(2), "ttl": None, "hex": None}
                if section != "question":
                    entry |= {
                        "ttl": parser.number(4),
                        "hex": parser.take(parser.number(2)).hex(),
                    }
                entries.append((entry, parser.tell()))
    except ValueError:
        return None
    return header, entries, parser


def iter_dns_buffers(data_dir, table="probe_results"):
    for row in read_table_rows(data_dir, table):
        if row["msm_type"] == "dns":
            for attempt_no, attempt in enumerate(
                [row] if row["resultset"] is None else row["resultset"]
            ):
                buffers = (
                    {
                        "qbuf": attempt["qbuf"],
                        "abuf": (attempt["dns_result"] or {}).get("abuf"),
                    }
                    if attempt
                    else {}
                )
                yield from (
                    (row, attempt_no, kind, decode(text))
                    for kind, text in buffers.items()
                    if text is not None
                )


def answer_text(entry, end_offset, message_parser):
    rdata = bytes.fromhex(entry["hex"])
    parser = message_parser.at(end_offset - len(rdata))
    try:
        if entry["type"] in (1, 28):
            text = ip_address(parser.take(4 if entry["type"] == 1 else 16)).exploded
        elif entry["type"] in (2, 5, 12):
            text = parser.name()
        elif entry["type"] == 15:
            text = f"{parser.number(2)} {parser.name()}"
        elif entry["type"] == 6:
            primary, _, serial, _ = (
                parser.name(),
                parser.name(),
                parser.number(4),
                parser.take(16),
            )
            text = f"{primary} {serial}"
        elif entry["type"] == 16:
            txt_data = b""
            while parser.tell() < end_offset:
                txt_data += parser.take(parser.number(1))
            text = txt_data.decode()
        else:
            return entry["hex"]
    except ValueError:
        return entry["hex"]
    return text if parser.tell() == end_offset else entry["hex"]


def test_headers_match_reference_parser(spark, data_dir):
    expected = []
    for row, attempt_no, kind, decoded in iter_dns_buffers(data_dir):
        fields = [None] * 15
        if decoded:
            (message_id, flags, *counts), entries, _ = decoded
            opts = [
                entry
                for entry, _ in entries
                if entry["section"] == "additional" and entry["type"] == 41
            ]
            edns = (
                [
                    opts[0]["class"],
                    opts[0]["ttl"] >> 16 & 255,
                    bool(opts[0]["ttl"] & 0x8000),
                ]
                if opts
                else [None] * 3
            )
            flag_bits = [
                bool(flags & mask) for mask in (0x8000, 0x400, 0x200, 0x100, 0x80)
            ]
            fields = [
                message_id,
                *flag_bits,
                flags >> 11 & 15,
                flags & 15,
                *counts,
                *edns,
            ]
        expected.append((row["result_id"], attempt_no, kind, bool(decoded), *fields))
    assert_same_rows(messages.dns_message_headers(spark, data_dir).collect(), expected)


def test_sections_match_reference_parser(spark, data_dir):
    expected = [
        (row["result_id"], attempt_no, kind, *entry.values())
        for row, attempt_no, kind, decoded in iter_dns_buffers(data_dir)
        if decoded
        for entry, _ in decoded[1]
    ]
    assert_same_rows(messages.dns_message_sections(spark, data_dir).collect(), expected)
    records = (
        messages.dns_typed_record_fields(spark, data_dir)
        .filter("coalesce(option_no, 0) = 0")
        .collect()
    )
    assert_same_rows(
        [row[:9] for row in records],
        [row[:9] for row in expected if row[3] != "question"],
    )


def test_decodes_dnssec_and_srv_fields(spark, sample_dir):
    expected = {}
    for row, attempt_no, kind, decoded in iter_dns_buffers(sample_dir, "zone_lookups"):
        for entry, _ in decoded[1] if decoded else []:
            if entry["section"] != "question":
                expected[
                    row["result_id"], attempt_no, kind, entry["section"], entry["no"]
                ] = bytes.fromhex(entry["hex"])
    lookups_df = spark.read.parquet(f"{sample_dir}/zone_lookups.parquet")
    records = (
        messages.flatten_records(lookups_df)
        .filter("coalesce(option_no, 0) = 0")
        .collect()
    )
    assert_same_rows([row[:5] for row in records], expected)

    layouts = {
        "DS": (">HBB", "key_tag", "algorithm", "digest_type"),
        "DNSKEY": (">HBB", "key_flags", "key_protocol", "algorithm"),
        "RRSIG": (
            ">xxBBIIIH",
            "algorithm",
            "labels",
            "original_ttl",
            "expiration",
            "inception",
            "key_tag",
        ),
        "SRV": (">HHH", "priority", "weight", "port"),
    }
    for type_name, (fmt, *columns) in layouts.items():
        type_records = [row for row in records if row["type_name"] == type_name]
        parsed = [row for row in type_records if row[columns[0]] is not None]
        assert len(parsed) > 0.8 * len(type_records)
        assert all(
            tuple(row[name] for name in columns)
            == struct.unpack_from(fmt, expected[row[:5]])
            for row in parsed
        )


def test_answer_values_match_reference_parser(spark, data_dir):
    probes_by_answer = defaultdict(list)
    for row, _, kind, decoded in iter_dns_buffers(data_dir):
        for entry, end in decoded[1] if decoded and kind == "abuf" else []:
            if entry["section"] == "answer":
                probes_by_answer[
                    row["msm_id"], entry["type"], answer_text(entry, end, decoded[2])
                ].append(row["prb_id"])
    expected = [
        (*key, len(probes), len(set(probes) - {None}))
        for key, probes in probes_by_answer.items()
    ]
    assert_same_rows(messages.dns_answer_values(spark, data_dir).collect(), expected)


def test_query_types_match_reference_parser(spark, data_dir):
    type_names = {
        1: "A",
        2: "NS",
        5: "CNAME",
        6: "SOA",
        12: "PTR",
        15: "MX",
        16: "TXT",
        28: "AAAA",
        48: "DNSKEY",
        255: "ANY",
    }
    records_sql = get_sql_definition("described_records")
    lookups_sql = f"SELECT line_id, file_name, msm_id, doc FROM ({records_sql}) WHERE msm_type = 'dns'"
    expected = []
    with connect(data_dir) as conn:
        for line_id, file_name, msm_id, text in conn.execute(lookups_sql).fetchall():
            document = json.loads(text)
            attempts = (
                document["resultset"]
                if isinstance(document.get("resultset"), list)
                else [document]
            )
            for attempt_no, attempt in enumerate(attempts):
                match attempt:
                    case {"result": {"abuf": str(abuf)}} if decoded := decode(
                        abuf, ["question"]
                    ):
                        for entry, _ in decoded[1]:
                            qtype = type_names.get(entry["type"], str(entry["type"]))
                            expected.append(
                                (
                                    line_id,
                                    attempt_no,
                                    entry["no"],
                                    file_name,
                                    msm_id,
                                    qtype,
                                )
                            )
    assert expected
    assert_same_rows(messages.dns_qtypes_export(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("message", "questions_complete", "well_formed"),
    [
        (dns_message(), True, True),
        (dns_message()[:11], False, False),
        (dns_message([QUESTION]) + b"trailing", True, True),
        (dns_message([QUESTION])[:-1], False, False),
        (
            dns_message([QUESTION], [dns_record(QUESTION_NAME_POINTER, 1, b"1234")])[
                :-1
            ],
            True,
            False,
        ),
        (dns_message([dns_question(QUESTION_NAME_POINTER, 1)]), False, False),
        (
            dns_message([dns_question(b"\x01a" + QUESTION_NAME_POINTER, 1)]),
            False,
            False,
        ),
        (dns_message([dns_question(b"\xc0\xff", 1)]), False, False),
        (dns_message([dns_question(b"\xc0\x12", 1)]) + dns_name("later"), True, True),
        (dns_message([dns_question(b"\x40" + bytes(65), 1)]), False, False),
        (
            dns_message(
                [QUESTION], [dns_record(QUESTION_NAME_POINTER, 5, b"\xc0\xff")]
            ),
            True,
            True,
        ),
    ],
)
def test_parse_message_detects_malformed_input(
    message, questions_complete, well_formed
):
    assert parse_message(message)[:2] == (questions_complete, well_formed)


def test_decodes_type_specific_fields(spark, tables):
    # The keys, digests and signatures are dummy test values.
    key = bytes(range(1, 100))
    signature = (
        struct.pack(">HBBIIIH", 6, 8, 2, 3600, 2**32 - 1, 1456790400, 4711)
        + dns_name("signer.example")
        + b"sig"
    )
    word_sum = sum(
        byte << 8 * (1 - offset % 2)
        for offset, byte in enumerate(b"\x01\x01\x03\x08" + key)
    )
    cases = [
        (1, bytes([240, 0, 0, 1]), {"type_name": "A", "address": "240.0.0.1"}),
        (1, b"\x01", {"type_name": "A"}),
        (
            28,
            b"\x3f\xff" + bytes(14),
            {"type_name": "AAAA", "address": "3fff" + ":0000" * 7},
        ),
        (
            2,
            b"\x02ns" + QUESTION_NAME_POINTER,
            {"type_name": "NS", "target_name": "ns.Zone.example"},
        ),
        (15, b"\x00\x0a\x00", {"type_name": "MX", "priority": 10, "target_name": "."}),
        (16, b"\x02ab\x02\xc3\xa9", {"type_name": "TXT", "text": "abé"}),
        (13, b"\x03cpu\x02os", {"type_name": "HINFO", "cpu": "cpu", "os": "os"}),
        (
            33,
            struct.pack(">3H", 1, 2, 443) + QUESTION_NAME_POINTER,
            {
                "type_name": "SRV",
                "priority": 1,
                "weight": 2,
                "port": 443,
                "target_name": "Zone.example",
            },
        ),
        (
            6,
            QUESTION_NAME_POINTER
            + b"\x04root"
            + QUESTION_NAME_POINTER
            + struct.pack(">5I", 2**32 - 1, 2, 3, 4, 5),
            {
                "type_name": "SOA",
                "primary_name": "Zone.example",
                "mailbox": "root.Zone.example",
                "serial": 2**32 - 1,
            }
            | {"refresh": 2, "retry": 3, "expire": 4, "minimum_ttl": 5},
        ),
        (
            48,
            b"\x01\x01\x03\x08" + key,
            {
                "type_name": "DNSKEY",
                "key_flags": 257,
                "key_protocol": 3,
                "algorithm": 8,
                "public_key": b64(key),
            }
            | {"key_tag": (word_sum + (word_sum >> 16)) & 0xFFFF},
        ),
        (
            43,
            b"\x12\x67\x08\x02\xab",
            {
                "type_name": "DS",
                "key_tag": 4711,
                "algorithm": 8,
                "digest_type": 2,
                "digest": "ab",
            },
        ),
        (
            44,
            b"\x04\x02\xcd",
            {"type_name": "SSHFP", "algorithm": 4, "digest_type": 2, "digest": "cd"},
        ),
        (
            46,
            signature,
            {
                "type_name": "RRSIG",
                "type_covered": "SOA",
                "algorithm": 8,
                "labels": 2,
                "original_ttl": 3600,
            }
            | {
                "expiration": 2**32 - 1,
                "inception": 1456790400,
                "key_tag": 4711,
                "signer_name": "signer.example",
            }
            | {"signature": b64(b"sig")},
        ),
        (
            47,
            dns_name("next.example") + b"\x00\x01\x40",
            {
                "type_name": "NSEC",
                "target_name": "next.example",
                "type_bitmap": "000140",
            },
        ),
        (65281, b"\x00", {"type_name": "65281"}),
    ]
    options = (
        b"\x00\x03\x00\x05site1"
        + b"\x00\x08\x00\x07\x00\x01\x18\x10\xf0\x01\x02"
        + b"\xfd\xe9\x00\x00"
    )
    opt = dns_record(b"\0", 41, options, class_code=4096, ttl=0x8000)
    message = dns_message(
        [QUESTION],
        [dns_record(QUESTION_NAME_POINTER, code, rdata) for code, rdata, _ in cases],
        [],
        [opt],
    )
    edns = {
        "type_name": "OPT",
        "edns_udp_size": 4096,
        "edns_version": 0,
        "edns_do": True,
    }
    expected = [fields for _, _, fields in cases] + [
        edns
        | {
            "option_no": 0,
            "option_code": 3,
            "option_name": "NSID",
            "option_hex": "7369746531",
            "server_id": "site1",
        },
        edns
        | {
            "option_no": 1,
            "option_code": 8,
            "option_name": "CLIENT-SUBNET",
            "option_hex": "00011810f00102",
        }
        | {"client_subnet": "240.1.2.0/24", "subnet_scope": 16},
        edns
        | {
            "option_no": 2,
            "option_code": 65001,
            "option_name": "65001",
            "option_hex": "",
        },
    ]
    decoded_df = messages.dns_typed_record_fields(
        spark, tables(probe_results=[lookup(0, b64(message))])
    )
    actual = decoded_df.drop(*decoded_df.columns[:9], "rdata_hex").collect()
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in actual
    ] == expected


def test_malformed_buffers_are_quarantined(spark, tables, output):
    data_dir = tables(
        probe_results=[
            lookup(0, b64(dns_message([QUESTION]))),
            lookup(0, "not base64"),
            lookup(0, b64(dns_message())),
        ]
    )
    assert (
        messages.run_dns_sections(
            spark, f"{data_dir}/probe_results.parquet", output
        ).count()
        == 1
    )
    quarantine_df = spark.read.parquet(f"{output}/dns_sections/side=quarantine")
    assert_same_rows(
        quarantine_df.select("result_id", "buffer", "malformed").collect(),
        [(2, "abuf", "not base64")],
    )


def test_query_type_export(spark, tables, tmp_path, output):
    reply = {
        "abuf": b64(dns_message([QUESTION, dns_question(QUESTION_NAME_POINTER, 99)]))
    }
    downloads = write_files(
        tmp_path / "in",
        {"day.2": [record(msm_id=2, type=..., result=reply), record(result=reply)]},
    )
    catalog_path = (
        f"{tables(msm_catalog=[make_measurement(2, 'dns')])}/msm_catalog.parquet"
    )
    for _ in range(2):
        messages.run_query_type_export(spark, downloads, catalog_path, output)
    rows = [["day.2", "2", "99"], ["day.2", "2", "SOA"]]
    assert read_exported_csv(output, "qtypes.csv") == (
        ["Filename", "Measurement_ID", "Qtype"],
        rows,
    )

"""Parse DNS wire-format messages (RFC 1035) into questions and records.

Name decompression requires a loop, so this step runs in Python on Arrow batches. Record fields
are then decoded with built-in Spark functions in :mod:`pingloom.functions.dns_records`.
"""

import struct
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    conv,
    length,
    lit,
    nullif,
    regexp_extract,
    unbase64,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pingloom.functions.dns_records import (
    CNAME,
    DNAME,
    HINFO,
    MX,
    NS,
    NSEC,
    OPT,
    PTR,
    RRSIG,
    SOA,
    SRV,
    TXT,
)

QUESTION, ANSWER, AUTHORITY, ADDITIONAL = SECTIONS = (
    "question",
    "answer",
    "authority",
    "additional",
)

_MESSAGE_SCHEMA = """questions_complete boolean, well_formed boolean, entries array<struct<
    section: string, entry_no: int, owner: string, type_code: int, class_code: int, ttl: bigint,
    rdata: binary, names: array<string>, parts: array<binary>>>"""
_STRICT_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_HEADER_SIZE = 12
# Match a hex-encoded message: a header with QDCOUNT = 1, labels of 1 to 63 bytes, the root label, QTYPE and QCLASS.
_LABEL = "|".join(f"{size:02X}.{{{2 * size}}}" for size in range(1, 64))
_SINGLE_QUESTION_PATTERN = rf"\A.{{8}}0001.{{12}}(?:{_LABEL})*+00(.{{4}}).{{4}}"

# Record types whose RDATA contains domain names, mapped to (offset of the first name, number of names).
_RDATA_NAME_LAYOUTS = {
    NS: (0, 1),
    CNAME: (0, 1),
    SOA: (0, 2),
    PTR: (0, 1),
    MX: (2, 1),
    SRV: (6, 1),
    DNAME: (0, 1),
    RRSIG: (18, 1),
    NSEC: (0, 1),
}
# Record types whose RDATA is a list of items, mapped to the item header format. Its last field is the item length.
_ITEM_HEADER_FORMATS = {HINFO: ">B", TXT: ">B", OPT: ">HH"}
_PARSE_ERRORS = (IndexError, ValueError, struct.error)

# Pickle this module by value with the task closure so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_message(
    buffer: Column, sections: Sequence[str] = SECTIONS, parse_rdata: bool = True
) -> Column:
    """Decode a base64 buffer into ``questions_complete``, ``well_formed`` and the requested sections' ``entries``.

    A record's ``names`` are the decompressed domain names in its RDATA. Its ``parts`` are the bytes after
    those names or, for a list of items, the items with their headers. Both are null if the RDATA is
    malformed for its type or ``parse_rdata`` is False.
    """
    result_type = StructType.fromDDL(_MESSAGE_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def parse_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_message(message or b"", sections, parse_rdata)
                for message in messages.to_pylist()
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it when filtering on its result.
    return arrow_udf(parse_batch, result_type).asNondeterministic()(
        _decode_base64(buffer)
    )


def question_types(buffer: Column) -> Column:
    """Extract the type of each question in a base64 buffer; null if any question cannot be parsed.

    Nearly every message has a single uncompressed question, which a regex fast path handles. The rest
    fall back to a Python UDF that parses only the question section.
    """
    fast_path_type = nullif(
        regexp_extract(F.hex(_decode_base64(buffer)), _SINGLE_QUESTION_PATTERN, 1),
        lit(""),
    )

    def parse_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _read_question_types(message) if message else None
                for message in messages.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    fallback_types = arrow_udf(parse_batch, "array<int>").asNondeterministic()(
        when(fast_path_type.isNull(), _decode_base64(buffer))
    )
    return when(fast_path_type.isNull(), fallback_types).otherwise(
        array(conv(fast_path_type, 16, 10).cast("int"))
    )


def parse_message(
    message: bytes, sections: Sequence[str] = SECTIONS, parse_rdata: bool = True
) -> tuple[bool, bool, list[tuple]]:
    """Return whether all questions parsed, whether all entries parsed, and the entries parsed from ``sections``."""
    entries = []
    questions_complete = False
    offset = _HEADER_SIZE
    try:
        for section, entry_count in zip(
            SECTIONS, struct.unpack_from(">4H", message, 4)
        ):
            for entry_no in range(entry_count):
                owner, offset = _read_name(message, offset)
                if section == QUESTION:
                    fields = (
                        *struct.unpack_from(">HH", message, offset),
                        None,
                        None,
                        None,
                        None,
                    )
                    offset += 4
                else:
                    fields, offset = _read_record(
                        message, offset, parse_rdata and section in sections
                    )
                if section in sections:
                    entries.append((section, entry_no, owner, *fields))
            questions_complete = True
    except _PARSE_ERRORS:
        return questions_complete, False, entries
    return True, True, entries


def _decode_base64(buffer: Column) -> Column:
    return when(
        (length(buffer) % 4 == 0) & buffer.rlike(_STRICT_BASE64), unbase64(buffer)
    )


def _read_question_types(message: bytes) -> list[int] | None:
    types, offset = [], _HEADER_SIZE
    try:
        for _ in range(struct.unpack_from(">4H", message, 4)[0]):
            _, offset = _read_name(message, offset)
            types.append(struct.unpack_from(">HH", message, offset)[0])
            offset += 4
    except _PARSE_ERRORS:
        return None
    return types


def _read_name(message: bytes, offset: int) -> tuple[str, int]:
    labels, pointers_seen, end = [], set(), None
    while size := message[offset]:
        if size < 64:
            labels.append(message[offset + 1 : offset + 1 + size])
            offset += 1 + size
        elif size >= 192 and offset not in pointers_seen:
            pointers_seen.add(offset)
            end = end or offset + 2
            offset = (size - 192) * 256 + message[offset + 1]
        else:
            raise ValueError("reserved label type or pointer loop")
    return b".".join(labels).decode("latin-1") or ".", end or offset + 1


def _read_record(message: bytes, offset: int, parse_rdata: bool) -> tuple[tuple, int]:
    type_code, class_code, ttl, size = struct.unpack_from(">HHIH", message, offset)
    start, end = offset + 10, offset + 10 + size
    if end > len(message):
        raise ValueError("record data is cut off")
    try:
        names, parts = (
            _split_rdata(message, type_code, start, end)
            if parse_rdata
            else (None, None)
        )
    except _PARSE_ERRORS:
        names = parts = None
    return (type_code, class_code, ttl, message[start:end], names, parts), end


def _split_rdata(
    message: bytes, type_code: int, offset: int, end: int
) -> tuple[list[str], list[bytes]]:
    names, parts = [], []
    if type_code in _RDATA_NAME_LAYOUTS:
        name_offset, name_count = _RDATA_NAME_LAYOUTS[type_code]
        offset += name_offset
        for _ in range(name_count):
            name, offset = _read_name(message, offset)
            names.append(name)
        parts.append(message[offset:end])
    elif header_format := _ITEM_HEADER_FORMATS.get(type_code):
        while offset < end:
            size = (
                struct.calcsize(header_format)
                + struct.unpack_from(header_format, message, offset)[-1]
            )
            parts.append(message[offset : offset + size])
            offset += size
    if offset > end:
        raise ValueError("content runs past the record's data")
    return names, parts

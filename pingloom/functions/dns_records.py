"""Decode DNS header and record fields from the columns produced by the message parser."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    substr,
    substring,
    try_validate_utf8,
    when,
)

A = 1
NS = 2
CNAME = 5
SOA = 6
PTR = 12
HINFO = 13
MX = 15
TXT = 16
AAAA = 28
SRV = 33
DNAME = 39
OPT = 41
DS = 43
SSHFP = 44
RRSIG = 46
NSEC = 47
DNSKEY = 48
ANY = 255

# IANA mnemonics: first those used by the query type export, then all types whose fields are decoded.
QUERY_TYPE_NAMES = {
    A: "A",
    NS: "NS",
    CNAME: "CNAME",
    SOA: "SOA",
    PTR: "PTR",
    MX: "MX",
    TXT: "TXT",
    AAAA: "AAAA",
    DNSKEY: "DNSKEY",
    ANY: "ANY",
}
RECORD_TYPE_NAMES = QUERY_TYPE_NAMES | {
    HINFO: "HINFO",
    SRV: "SRV",
    DNAME: "DNAME",
    OPT: "OPT",
    DS: "DS",
    SSHFP: "SSHFP",
    RRSIG: "RRSIG",
    NSEC: "NSEC",
}

NSID, CLIENT_SUBNET = 3, 8
OPTION_NAMES = {
    NSID: "NSID",
    CLIENT_SUBNET: "CLIENT-SUBNET",
    9: "EXPIRE",
    10: "COOKIE",
    11: "KEEPALIVE",
    12: "PADDING",
}


def code_to_name(code: Column, names: Mapping[int, str]) -> Column:
    """Look up the name of a code, falling back to the code as a decimal string."""
    return coalesce(
        map_from_arrays(lit(list(names)), lit(list(names.values())))[code],
        code.cast("string"),
    )


def lower_hex(data: Column) -> Column:
    """Encode bytes as lowercase hex."""
    return lower(F.hex(data))


def read_unsigned_int(data: Column, offset: Column | int, size: int) -> Column:
    """Read ``size`` bytes at ``offset`` as a big-endian unsigned integer: int up to three bytes, else bigint."""
    number = conv(F.hex(substring(data, offset + 1, size)), 16, 10)
    return number.try_cast("int" if size < 4 else "bigint")


def bits(number: Column, start_bit: int, num_bits: int) -> Column:
    """Extract ``num_bits`` bits starting at ``start_bit``, where bit 0 is the least significant."""
    return shiftright(number, start_bit).bitwiseAND(2**num_bits - 1).cast("int")


def header_fields(header: Column) -> dict[str, Column]:
    """Decode the fields of the 12-byte DNS message header."""
    flags = read_unsigned_int(header, 2, 2)
    count_fields = ("qdcount", "ancount", "nscount", "arcount")
    return {
        "message_id": read_unsigned_int(header, 0, 2),
        **{
            name: bits(flags, bit, 1) == 1
            for name, bit in {"qr": 15, "aa": 10, "tc": 9, "rd": 8, "ra": 7}.items()
        },
        "opcode": bits(flags, 11, 4),
        "rcode": bits(flags, 0, 4),
        **{
            name: read_unsigned_int(header, 4 + 2 * index, 2)
            for index, name in enumerate(count_fields)
        },
    }


def edns_fields(class_code: Column, ttl: Column) -> dict[str, Column]:
    """Decode the EDNS0 settings from an OPT record's class and TTL fields (RFC 6891)."""
    return {
        "edns_udp_size": class_code,
        "edns_version": bits(ttl, 16, 8),
        "edns_do": bits(ttl, 15, 1) == 1,
    }


def answer_text() -> Column:
    """Return a record's address, name or text, falling back to hex RDATA for other types and malformed data."""
    record = _RecordColumns()
    return coalesce(
        record.address(),
        when(record.ends_with_name(NS, CNAME, PTR), record.name),
        when(
            record.ends_with_name(MX),
            concat_ws(
                " ", read_unsigned_int(record.data, 0, 2).cast("string"), record.name
            ),
        ),
        when(
            record.is_zone_start(),
            concat_ws(
                " ", record.name, read_unsigned_int(record.rest, 0, 4).cast("string")
            ),
        ),
        record.text(),
        lower_hex(record.data),
    )


def record_fields() -> dict[str, Column]:
    """Decode all named record fields. Fields that do not apply to the type or cannot be parsed are null."""
    record = _RecordColumns()
    data = record.data
    rest = record.rest
    name = record.name
    is_soa = record.is_zone_start()
    is_mx = record.ends_with_name(MX)
    is_srv = record.ends_with_name(SRV)
    is_dnskey = record.has_bytes(DNSKEY, 4)
    is_ds = record.has_bytes(DS, 4)
    is_sshfp = record.has_bytes(SSHFP, 2)
    is_rrsig = record.is_type(RRSIG) & name.isNotNull()
    soa_fields = ("serial", "refresh", "retry", "expire", "minimum_ttl")
    return {
        "address": record.address(),
        "target_name": when(
            record.ends_with_name(NS, CNAME, PTR, DNAME, MX, SRV)
            | record.is_type(NSEC),
            name,
        ),
        "text": record.text(),
        **{
            field: when(
                record.is_type(HINFO), _decode_utf8(_after(get("parts", index), 1))
            )
            for index, field in enumerate(("cpu", "os"))
        },
        "priority": when(is_mx | is_srv, read_unsigned_int(data, 0, 2)),
        "weight": when(is_srv, read_unsigned_int(data, 2, 2)),
        "port": when(is_srv, read_unsigned_int(data, 4, 2)),
        "primary_name": when(is_soa, name),
        "mailbox": when(is_soa, get("names", 1)),
        **{
            field: when(is_soa, read_unsigned_int(rest, 4 * index, 4))
            for index, field in enumerate(soa_fields)
        },
        "key_flags": when(is_dnskey, read_unsigned_int(data, 0, 2)),
        "key_protocol": when(is_dnskey, read_unsigned_int(data, 2, 1)),
        "algorithm": read_unsigned_int(
            data, when(is_dnskey, 3).when(is_ds | is_rrsig, 2).when(is_sshfp, 0), 1
        ),
        "key_tag": when(is_dnskey, _key_tag(data)).otherwise(
            read_unsigned_int(data, when(is_ds, 0).when(is_rrsig, 16), 2)
        ),
        "public_key": when(is_dnskey, _encode_base64(_after(data, 4))),
        "digest_type": read_unsigned_int(data, when(is_ds, 3).when(is_sshfp, 1), 1),
        "digest": lower_hex(
            when(is_ds, _after(data, 4)).when(is_sshfp, _after(data, 2))
        ),
        "type_covered": when(
            is_rrsig, code_to_name(read_unsigned_int(data, 0, 2), RECORD_TYPE_NAMES)
        ),
        "labels": when(is_rrsig, read_unsigned_int(data, 3, 1)),
        "original_ttl": when(is_rrsig, read_unsigned_int(data, 4, 4)),
        "expiration": when(is_rrsig, read_unsigned_int(data, 8, 4)),
        "inception": when(is_rrsig, read_unsigned_int(data, 12, 4)),
        "signer_name": when(is_rrsig, name),
        "signature": when(is_rrsig, _encode_base64(rest)),
        "type_bitmap": when(record.is_type(NSEC), lower_hex(rest)),
        **{
            field: when(record.is_type(OPT), value)
            for field, value in edns_fields(col("class_code"), col("ttl")).items()
        },
    }


def option_fields(option: Column) -> dict[str, Column]:
    """Decode one EDNS0 option from bytes that include its code and length header (RFC 5001, 6891 and 7871)."""
    code = read_unsigned_int(option, 0, 2)
    data = _after(option, 4)
    family = read_unsigned_int(data, 0, 2)
    network = concat(_after(data, 4), lit(bytes(16)))
    address = when(family == 1, _format_ipv4(network)).when(
        family == 2, _format_ipv6(network)
    )
    is_subnet = (code == CLIENT_SUBNET) & (length(data) >= 4)
    return {
        "option_code": code,
        "option_name": code_to_name(code, OPTION_NAMES),
        "option_hex": lower_hex(data),
        "server_id": when(code == NSID, _decode_utf8(data)),
        "client_subnet": when(
            is_subnet,
            concat(address, lit("/"), read_unsigned_int(data, 2, 1).cast("string")),
        ),
        "subnet_scope": when(is_subnet, read_unsigned_int(data, 3, 1)),
    }


class _RecordColumns:
    """Column accessors for a parsed record, with predicates that validate its RDATA against its type."""

    def __init__(self) -> None:
        self.data = col("rdata")
        self.name = get("names", 0)
        self.rest = get("parts", 0)

    def is_type(self, *codes: int) -> Column:
        return col("type_code").isin(*codes)

    def has_bytes(self, code: int, min_length: int) -> Column:
        return self.is_type(code) & (length(self.data) >= min_length)

    def ends_with_name(self, *codes: int) -> Column:
        return self.is_type(*codes) & (length(self.rest) == 0)

    def is_zone_start(self) -> Column:
        return self.is_type(SOA) & (length(self.rest) == 20)

    def address(self) -> Column:
        size = length(self.data)
        ipv4 = when(self.is_type(A) & (size == 4), _format_ipv4(self.data))
        return ipv4.when(self.is_type(AAAA) & (size == 16), _format_ipv6(self.data))

    def text(self) -> Column:
        text_bytes = aggregate(
            "parts", lit(b""), lambda acc, part: concat(acc, _after(part, 1))
        )
        return when(self.is_type(TXT), _decode_utf8(text_bytes))


def _after(data: Column, offset: int) -> Column:
    return substr(data, lit(offset + 1))


def _decode_utf8(data: Column) -> Column:
    return try_validate_utf8(data.cast("string"))


def _encode_base64(data: Column) -> Column:
    return replace(base64(data), lit("\r\n"))


def _format_ipv4(data: Column) -> Column:
    return concat_ws(
        ".", *(read_unsigned_int(data, offset, 1).cast("string") for offset in range(4))
    )


def _format_ipv6(data: Column) -> Column:
    return regexp_replace(lower_hex(substring(data, 1, 16)), "(.{4})(?!$)", "$1:")


def _key_tag(data: Column) -> Column:
    """Compute the key tag checksum that RRSIG and DS records use to reference a DNSKEY (RFC 4034, appendix B)."""
    words = regexp_extract_all(concat(F.hex(data), lit("00")), lit(".{4}"), 0)
    total = aggregate(
        words,
        lit(0).cast("bigint"),
        lambda acc, word: acc + conv(word, 16, 10).cast("int"),
    )
    return bits(total + bits(total, 16, 16), 0, 16)

"""Parse, validate and classify IPv4 and IPv6 addresses."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    lower,
    lpad,
    overlay,
    regexp_count,
    repeat,
    replace,
    split,
    substring_index,
    transform,
    when,
)

IPV4_MAX = 2**32 - 1

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_GROUP = "[0-9A-Fa-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,7}})?"
_IPV6_GROUPS = rf"\A{_GROUPS}(?:::{_GROUPS})?\z"


def is_dotted_quad(address: Column) -> Column:
    """Check whether the string is exactly four dot-separated octets (0 to 255)."""
    return address.rlike(_DOTTED_QUAD)


def ipv4_value(address: Column) -> Column:
    """Convert a dotted quad to its 32-bit integer value; null for any other string."""
    halves = (substring_index(address, ".", 2), substring_index(address, ".", -2))
    a, b, c, d = (
        substring_index(half, ".", end).try_cast("bigint")
        for half in halves
        for end in (1, -1)
    )
    return when(is_dotted_quad(address), ((a * 256 + b) * 256 + c) * 256 + d)


def prefix16(address: Column) -> Column:
    """Return the /16 prefix of an IPv4 address (the substring before the second dot)."""
    return substring_index(address, ".", 2)


def ipv6_hex(address: Column) -> Column:
    """Convert an RFC 4291 address to 32 lowercase hex digits, which sort in numeric order; null if invalid."""
    return _evaluate_once(_dotted_quad_to_hex_groups(address), _expand_groups)


def class_by_length(address: Column) -> Column:
    """Infer the address family from string length: shorter, ipv4, ipv6 or longer; null if empty."""
    length = F.length(address)
    return (
        when(length > 39, "longer")
        .when(length > 15, "ipv6")
        .when(length > 6, "ipv4")
        .when(length > 0, "shorter")
    )


def class_by_syntax(address: Column) -> Column:
    """Return ``ipv6`` if the address contains a colon, ``ipv4`` for a dotted quad, otherwise null."""
    return when(address.contains(":"), "ipv6").when(is_dotted_quad(address), "ipv4")


def _dotted_quad_to_hex_groups(address: Column) -> Column:
    """Rewrite a trailing dotted quad as two hex groups."""
    tail = substring_index(address, ":", -1)
    head = left(address, F.length(address) - F.length(tail))
    hex_groups = overlay(lpad(F.hex(ipv4_value(tail)), 8, "0"), lit(":"), 5, 0)
    return coalesce(concat(head, hex_groups), address)


def _expand_groups(text: Column) -> Column:
    num_omitted = 8 - regexp_count(text, lit(_GROUP))
    is_valid = text.rlike(_IPV6_GROUPS) & when(
        text.contains("::"), num_omitted > 0
    ).otherwise(num_omitted == 0)
    zeros = concat(lit(":"), repeat(lit("0:"), num_omitted))
    groups = split(btrim(replace(text, lit("::"), zeros), lit(":")), ":")
    return when(
        is_valid,
        lower(array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]

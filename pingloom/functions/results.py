"""Row-level predicates and expressions for measurement results in the archive schema."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    get,
    lit,
    try_element_at,
    when,
    zip_with,
)

from pingloom.functions.text import to_display_string

PING, DNS, TRACEROUTE = MAIN_TYPES = ("ping", "dns", "traceroute")

# A series is one probe's results for one measurement. Duplicate results share the same RESULT_KEY.
SERIES_KEY = ("msm_id", "prb_id")
SERIES_POINT_KEY = (*SERIES_KEY, "ts")
RESULT_KEY = (*SERIES_POINT_KEY, "origin")

# Placeholder string keys for records with no probe id or timestamp.
NO_PROBE_ID = "NO_PROBE_ID"
NO_TIMESTAMP = "NO_TIMESTAMP"


def is_type(msm_type: str) -> Column:
    """Check whether the result has exactly the given measurement type."""
    return col("msm_type") == msm_type


def is_type_or_null(msm_type: str) -> Column:
    """Check whether the result's type matches or is null, in which case it inherits its measurement's type."""
    return is_type(msm_type) | col("msm_type").isNull()


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def probe_key() -> Column:
    """Return the probe id as a string key, or ``NO_PROBE_ID`` if it is null."""
    return to_display_string(col("prb_id"), NO_PROBE_ID).alias("probe_key")


def time_key() -> Column:
    """Return the timestamp as a string key, or ``NO_TIMESTAMP`` if it is null."""
    return to_display_string(col("ts"), NO_TIMESTAMP).alias("time_key")


def is_valid_rtt(rtt: Column) -> Column:
    """Check whether a round-trip time is finite and non-negative. Probes report -1 when there is no reply."""
    return (rtt >= 0) & (rtt < float("inf"))


def null_if_negative(rtt: Column) -> Column:
    """Replace a negative round-trip time (the no-reply sentinel) with null."""
    return when(rtt >= 0, rtt)


def is_duplicate(dup: Column) -> Column:
    """Check whether a packet's ``dup`` flag marks it as a duplicate reply."""
    return coalesce(dup != 0, lit(False))


def first_reply_rtts() -> Column:
    """Return the round-trip time of each ping packet; null for lost packets and duplicate replies."""
    return zip_with(
        "packets.rtt", "packets.dup", lambda rtt, dup: when(~is_duplicate(dup), rtt)
    )


def is_unanswered_lookup() -> Column:
    """Check whether a DNS lookup got no response from any resolver."""
    any_attempt_answered = exists(
        "resultset.dns_result", lambda answer: answer.isNotNull()
    )
    return col("dns_result").isNull() & ~coalesce(any_attempt_answered, lit(False))


def present(values: Column) -> Column:
    """Remove nulls from an array, preserving order."""
    return F.filter(values, lambda value: value.isNotNull())


def last_element(values: Column) -> Column:
    """Return the last element of an array; null if it is empty."""
    return try_element_at(values, lit(-1))


def first_responder_address(hop: Column) -> Column:
    """Return the first address that replied at a traceroute hop."""
    return get(present(hop["replies"]["addr"]), 0)


def reached_destination() -> Column:
    """Check whether the destination replied at a traceroute's final hop; never null."""
    addresses = last_element(col("hops"))["replies"]["addr"]
    return coalesce(array_contains(addresses, col("dst_addr")), lit(False))

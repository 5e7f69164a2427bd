"""Tests for column expressions, using Python arithmetic, datetime and ipaddress as references."""

import random
from datetime import UTC, datetime, timedelta
from ipaddress import IPv6Address

from pyspark.sql.functions import col, unix_micros

from pingloom.functions.addresses import (
    class_by_length,
    class_by_syntax,
    ipv4_value,
    ipv6_hex,
)
from pingloom.functions.clock import as_utc, minute_stamp, utc_day


def evaluate_column_function(spark, data_type, values, func):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(func(col("value"))).collect()]


def test_ipv4_value_parses_only_valid_addresses(spark):
    expected = {"0.0.0.0": 0, "255.255.255.255": 2**32 - 1, "001.02.3.040": 0x01020328}
    expected |= dict.fromkeys(
        [
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.256",
            "1.2.3.0004",
            " 1.2.3.4",
            "1.2.3.4\n",
            "1.2.3.٤",
            "",
            None,
        ]
    )
    assert evaluate_column_function(spark, "string", expected, ipv4_value) == list(
        expected.values()
    )


def test_ipv6_hex_matches_standard_library(spark):
    def get_expected_hex(text):
        try:
            return IPv6Address(text).packed.hex()
        except ValueError:
            return None

    rng = random.Random(1)
    groups = ["0", "1", "3fff", "00Ab", "FFFF"] * 6 + [
        "",
        "",
        "",
        "12345",
        "g",
        " 1",
        "240.1.2.3",
    ]
    inputs = [":".join(rng.choices(groups, k=rng.randint(1, 9))) for _ in range(3000)]
    inputs += [
        text + suffix
        for text in inputs[:700]
        for suffix in ("::", ":240.1.2.3", ":240.1.2.256")
    ] + ["::", "::1"]
    actual = evaluate_column_function(spark, "string", inputs, ipv6_hex)
    assert list(zip(inputs, actual)) == [
        (text, get_expected_hex(text)) for text in inputs
    ]
    assert sum(address is not None for address in actual) > 500
    assert (
        evaluate_column_function(
            spark, "string", ["3fff::1%eth0", "[3fff::1]", "3fff::1\n", None], ipv6_hex
        )
        == [None] * 4
    )


def test_short_ipv6_address_is_misclassified_by_length_but_not_by_syntax(spark):
    addresses = [
        "",
        "n/a",
        "3fff:7fd::1",
        "240.100.200.250",
        "3fff:1:2:3:4:5:6:7",
        "x" * 40,
    ]
    assert evaluate_column_function(spark, "string", addresses, class_by_length) == [
        None,
        "shorter",
        "ipv4",
        "ipv4",
        "ipv6",
        "longer",
    ]
    assert evaluate_column_function(spark, "string", addresses, class_by_syntax) == [
        None,
        None,
        "ipv6",
        "ipv4",
        "ipv6",
        None,
    ]


def test_date_functions_use_utc_before_and_after_epoch(spark):
    epoch_seconds = [-86401, -1, 0, 86399, 1456790399, 1457836200]
    timestamps = [datetime.fromtimestamp(seconds, UTC) for seconds in epoch_seconds]
    assert evaluate_column_function(
        spark, "bigint", [*epoch_seconds, 2**62], utc_day
    ) == [*(ts.date() for ts in timestamps), None]
    assert evaluate_column_function(spark, "bigint", epoch_seconds, minute_stamp) == [
        f"{ts:%Y-%m-%d-%H-%M}" for ts in timestamps
    ]


def test_timestamp_ntz_is_treated_as_utc_during_dst_transition(spark):
    timestamps = [
        datetime(2016, 3, 13, 2, 30, 5, 250),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        evaluate_column_function(
            spark, "timestamp_ntz", timestamps, lambda ts: unix_micros(as_utc(ts))
        )
        == micros
    )

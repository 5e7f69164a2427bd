"""Test the Bloom filter cascade and URL filtering rules. The URLs are synthetic."""

import pyarrow as pa
import pytest

from pingloom.llm.bloom_cascade import build_cascade
from pingloom.llm.definitions import URL_VERDICTS_SQL
from pingloom.llm.queries import URL_RULES, url_verdicts
from pingloom.llm.url_filter import apply_url_rules
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import add_conflicting_columns


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def make_pages_df(spark, urls):
    return add_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_cascade_membership_is_exact_over_key_universe(spark):
    universe = spark.range(120_000).selectExpr("CAST(id % 60000 AS string) AS key")
    member_keys = spark.range(0, 70_000, 7).selectExpr("CAST(id AS string) AS key")
    cascade = build_cascade(member_keys, universe)
    lookup_keys = [*range(60_000), *range(60_004, 70_000, 7)]
    assert cascade.contains(pa.array(map(str, lookup_keys))).tolist() == [
        key % 7 == 0 for key in lookup_keys
    ]
    assert len(cascade.levels) > 2
    assert 64 * sum(level.size for level in cascade.levels) < 16 * 10_000


def test_longest_matching_rule_takes_precedence(spark):
    extra_rules = [
        ("A.example", None, "allow"),
        ("a.example", "", "block"),
        ("b.example", "/", "allow"),
        ("example", "/xy", "block"),
    ]
    ignored_rules = [(None, "/", "block"), ("", "", "block"), ("net", "/", None)]
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "review"),
        (
            "x://com/de/" + "long" * 50_000,
            "com",
            "/de/" + "long" * 50_000,
            "com/de/",
            "block",
        ),
        (
            "http://É.com/fr/http://b.org/",
            "É.com",
            "/fr/http://b.org/",
            "com/fr/",
            "allow",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "review"),
        ("http://a.example", "a.example", "", "a.example", "block"),
        ("http://b.example/xy", "b.example", "/xy", "b.example/", "allow"),
        ("http://example.net/", "example.net", "/", None, "review"),
        *((url, "", "", None, "review") for url in (None, None, "", "example.org/es/")),
    ]
    actual = apply_url_rules(
        make_pages_df(spark, [row[0] for row in expected]),
        make_rules_df(spark, URL_RULES + extra_rules + ignored_rules),
        "review",
    )
    assert_same_rows(
        actual.select("url", "host", "path", "rule", "verdict").collect(), expected
    )
    assert "Join" not in get_physical_plan(
        actual
    ) and "Exchange" not in get_physical_plan(actual)


def test_handles_empty_inputs_and_rejects_malformed_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            make_pages_df(spark, ["http://a.org/"]), make_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("org", "/", "maybe")])
        )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), URL_VERDICTS_SQL, sample_dir)

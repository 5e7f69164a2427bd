"""Allow or block URLs by host and path without joining the corpus to the rules.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. Each URL therefore
has a few *lookup keys*, one per combination of host suffix, path prefix and verdict that a rule could
have. A Bloom filter cascade built over all keys in the corpus identifies exactly which ones are rules.

The longest rule takes precedence. Ties go to the longer host, and block overrides allow for the same
host and path. A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules
with a null or empty host or a null verdict are ignored, and a null path is treated as empty. Each row is
evaluated independently, so duplicate rows and null ids pass through. Input columns that collide with an
output column are overwritten. Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    regexp_count,
    size,
    split,
    transform,
)

from pingloom.llm.bloom_cascade import BloomCascade, build_cascade
from pingloom.llm.frames import ascii_lower
from pingloom.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, best matching ``rule`` (or null) and ``verdict`` (or ``default``).

    ``rules`` must have the columns ``host``, ``path`` and ``verdict``.
    """
    normalised_rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isNotNull())
    is_malformed = (
        ~col("verdict").isin(ALLOW, BLOCK)
        | col("host").contains("/")
        | col("path").rlike("^[^/]")
    )
    rule_stats = normalised_rules.agg(
        collect_set(_count_host_labels(col("host"))).alias("labels"),
        collect_set(F.length("path")).alias("lengths"),
        count_if(is_malformed).alias("malformed"),
    ).first()
    if rule_stats.malformed:
        raise ValueError(
            "A rule needs a host without slashes, a path that starts with one, and allow or block"
        )

    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = _build_lookup_keys(rule_stats.labels, rule_stats.lengths)
    cascade = build_cascade(
        normalised_rules.select(
            concat("verdict", lit(" "), "host", "path").alias("key")
        ),
        parsed.select(explode(keys).alias("key")),
    )
    broadcast_cascade = pages.sparkSession.sparkContext.broadcast(cascade)

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_find_best_rules(broadcast_cascade.value, batch) for batch in batches)

    # The explode keeps the keys' higher-order functions out of the Python UDF call, where Spark cannot evaluate them.
    with_keys = parsed.withColumn("rule", explode(array(keys)))
    best_match = match_rules("rule")
    return with_keys.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        }
    )


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _build_lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a row's lookup keys for the host label counts and path lengths that occur in the rules."""

    def filter_at_most(values: list[int], limit: Column) -> Column:
        return F.filter(
            lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
        )

    def cross_concat(prefixes: Column, suffixes: Column) -> Column:
        return flatten(
            transform(
                prefixes,
                lambda prefix: transform(
                    suffixes, lambda suffix: concat(prefix, suffix)
                ),
            )
        )

    labels = split("host", r"\.")
    host_suffixes = transform(
        filter_at_most(label_counts, size(labels)),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    path_prefixes = transform(
        filter_at_most(path_lengths, F.length("path")),
        lambda length: left("path", length),
    )
    return cross_concat(
        lit([f"{ALLOW} ", f"{BLOCK} "]), cross_concat(host_suffixes, path_prefixes)
    )


def _find_best_rules(cascade: BloomCascade, keys: pa.ListArray) -> pa.StructArray:
    """Return each row's highest-precedence matching rule and its verdict, or null if no rule matches."""
    is_match = cascade.contains(keys.flatten())
    row_indices = pc.list_parent_indices(keys).to_numpy()[is_match]
    parts = pc.extract_regex(
        keys.flatten().filter(is_match),
        r"(?s)(?P<verdict>\w+) (?P<rule>(?P<host>[^/]*).*)",
    )
    verdicts, rules, hosts = parts.flatten()
    sort_keys = [
        pc.equal(verdicts, BLOCK),
        pc.utf8_length(hosts),
        pc.utf8_length(rules),
    ]
    order = np.lexsort([column.to_numpy(zero_copy_only=False) for column in sort_keys])[
        ::-1
    ]
    matched_rows, first_indices = np.unique(row_indices[order], return_index=True)
    best_indices = np.full(len(keys), -1)
    best_indices[matched_rows] = order[first_indices]
    return pa.StructArray.from_arrays([rules, verdicts], ["rule", "verdict"]).take(
        pa.array(best_indices, mask=best_indices < 0)
    )

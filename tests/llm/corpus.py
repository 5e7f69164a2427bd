"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "token_ids",
    "decoded",
    "n_lines",
    "host",
    "path",
    "rule",
    "verdict",
    "key",
    "row",
    "label",
    "shard",
    "version",
    "lines",
    "tokens",
    "template",
    "position",
    "width",
    "grams",
    "family",
    "pool",
    "members",
    "repeat",
    "sketch",
    "rank",
    "count",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to the DataFrame to test for column name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))

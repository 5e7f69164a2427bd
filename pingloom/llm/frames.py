"""DataFrame helpers shared by several corpus operators."""

from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
)

from pingloom.operators.sizing import can_broadcast
from pingloom.scratch import materialize, materialize_with_metrics
from pingloom.session import session_settings

# Keys with more than HOT_MEMBERS rows are hot. Up to MAX_HOT_KEYS of them use a broadcast join.
HOT_MEMBERS = 1_000
MAX_HOT_KEYS = 100_000

# Once a table is checkpointed to shared storage, retries no longer need its upstream shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory, clean up shuffle files, and return a scan of the checkpoint."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like :func:`checkpoint_to_storage` and compute global aggregates in the same pass."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(rows, **aggregates)


def skew_join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``groups`` on a possibly skewed join key.

    ``groups`` must be checkpointed and have one narrow row per key, with the key's row count in ``members``.
    Rows with the hottest keys use a broadcast join of bounded size and are never shuffled by key.
    ``rows`` is read twice, so it should be cheap to compute.
    """
    if can_broadcast(groups):
        return rows.join(broadcast(groups), key)
    hot_groups = (
        groups.filter(col("members") > HOT_MEMBERS)
        .orderBy(desc("members"), key)
        .limit(MAX_HOT_KEYS)
    )
    remaining_rows = rows.join(broadcast(hot_groups.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_groups), key).unionByName(
        remaining_rows.join(groups, key)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that sampling is stable across task retries."""
    return pmod(xxhash64(*columns), lit(1 << 40)) / float(1 << 40)


def sample_per_class(
    rows: DataFrame, label: str, limit: int, chosen_by: str
) -> DataFrame:
    """Take a stratified sample of about ``limit`` rows per class, keeping all rows of smaller classes.

    The ``label`` column should have low cardinality.
    """
    class_counts = dict(rows.groupBy(label).count().collect())
    fraction_entries = [
        lit(item)
        for name, count in class_counts.items()
        for item in (name, limit / count)
    ]
    return (
        rows.filter(
            deterministic_uniform(chosen_by) < create_map(*fraction_entries)[col(label)]
        )
        if class_counts
        else rows
    )

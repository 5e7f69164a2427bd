"""Build a prefix trie of conversations to measure the savings from training on each shared prefix only once.

Each distinct prefix of turns is a node, with the empty prefix as the root; its members are the conversations
that start with it. Conversations are sharded by id, so a common prefix is distributed across all shards. Each shard
has a vertical index (Zaki, "Scalable Algorithms for Association Mining", 2000) that maps a position and turn to a
bitset of conversations. A depth-first traversal finds a node's children by intersecting its bitset with the postings
of the next position; a popcount gives its member count, and one more intersection gives the members that end there.
The per-shard results are then aggregated by node. Texts are hashed map-side and never shuffled to build the trie.

Turns are ordered by ``turn``, nulls first. A null role or text is treated as empty. Rows with the same ``turn``,
including duplicates, are separate turns, ordered deterministically by content. Rows with a null ``conv_id``
are ignored. There is no length limit on conversations or texts. Extra columns are ignored. Empty input
produces no nodes, not even a root.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    row_number,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pingloom.llm.frames import skew_join_groups, checkpoint_to_storage
from pingloom.llm.workers import distribute_package
from pingloom.scratch import release

# A shard is closed after the conversation that brings its count of conversations plus turns to this threshold.
SHARD_SIZE = 8_192

_NODE_ID_BYTES = 16
_ROOT_NODE_ID = bytes(_NODE_ID_BYTES)
_ROWS_PER_BATCH = 4_096
# One shard's partial result for a node. ``visit`` is the node's depth-first index within the shard.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "visit": pa.int32(),
        "parent_visit": pa.int32(),
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        "depth": pa.int64(),
        "length": pa.int64(),
        "n_convs": pa.int64(),
        "first_member": pa.int64(),
        "has_children": pa.bool_(),
        "conv_ids": pa.list_(pa.int64()),
    }
)
_SHARD_STATS_SCHEMA = "node_id binary, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_END_DIGEST_SCHEMA = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})


class Trie(NamedTuple):
    """A trie stored as two DataFrames with ``node_id`` as the join key."""

    # One row per node: ``parent_id``; ``depth``; ``conv_id`` (its smallest member id); ``parent_conv_id``; ``n_convs``;
    # ``n_children``; and the subtree totals ``n_leaves`` and ``saved_tokens`` (code points saved by prefix sharing).
    nodes: DataFrame
    # The sorted ``conv_ids`` that end at a node, one row per shard. A node's rows cover disjoint id ranges.
    ends: DataFrame


class _Conversation(NamedTuple):
    conv_id: int
    # One (digest, text length) pair per turn.
    turns: list[tuple[bytes, int]]


def build_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    shard_size: int = SHARD_SIZE,
) -> Trie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Every ``conv_id`` in ``conversations_df`` is a member of the root, even if it has no turns.
    """
    distribute_package(turns_df.sparkSession)
    conv_id = col("conv_id").cast("bigint")
    hashed_df = _with_turn_digests(turns_df).select(
        "conv_id", "turn", "said", F.length("text").alias("length")
    )
    if conversations_df is not None:
        hashed_df = hashed_df.unionByName(
            conversations_df.select(conv_id), allowMissingColumns=True
        )
    hashed_df = checkpoint_to_storage(hashed_df.where(conv_id.isNotNull()))

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (
                node
                for shard in _group_into_shards(_batches_to_rows(batches), shard_size)
                for node in _traverse_shard(shard)
            ),
            _PARTIAL_NODE_SCHEMA,
        )

    sorted_df = hashed_df.repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", "turn", "said"
    )
    partials_df = checkpoint_to_storage(
        sorted_df.select("conv_id", "said", "length").mapInArrow(
            traverse_shards, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
        )
    )
    release(hashed_df)
    return Trie(
        _merge_shards(partials_df),
        partials_df.where(F.size("conv_ids") > 0).select("node_id", "conv_ids"),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the conversation ids that end at each node.

    Ids are hashed as comma-separated decimals in ascending order. Partial SHA-256 digests cannot be combined,
    so a node's per-shard id lists are streamed through a single hasher.
    """

    def compute_digests(
        id_lists: Iterable[tuple[bytes, str]],
    ) -> Iterator[tuple[bytes, str]]:
        for node_id, node_rows in groupby(id_lists, itemgetter(0)):
            hasher = sha256(next(node_rows)[1].encode())
            for _, ids_csv in node_rows:
                hasher.update(f",{ids_csv}".encode())
            yield node_id, hasher.hexdigest()

    def hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            compute_digests(_batches_to_rows(batches)), _END_DIGEST_SCHEMA
        )

    digests_df = (
        trie.ends.repartition("node_id")
        .sortWithinPartitions("node_id", col("conv_ids")[0])
        .select("node_id", array_join(col("conv_ids").cast("array<string>"), ","))
        .mapInArrow(hash_id_lists, from_arrow_schema(_END_DIGEST_SCHEMA))
    )
    return trie.nodes.join(digests_df, "node_id", "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def with_turns(nodes_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn from the trie's source turns; both are null for the root.

    The result stores each shared prefix once. To reconstruct a conversation, follow parent links from its end node.
    Each node takes its turn from its smallest member id, so the join is one-to-one however many members it has.
    """
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "said"))
        .cast("bigint")
    )
    numbered_turns_df = _with_turn_digests(turns_df).select(
        "conv_id", depth.alias("depth"), "role", "text"
    )
    return nodes_df.join(numbered_turns_df, ["conv_id", "depth"], "left")


def _with_turn_digests(turns_df: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings, and add a digest of both as ``said``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = unhex(sha2(concat_ws(":", F.length(role).cast("string"), role, text), 256))
    conv_id = col("conv_id").cast("bigint")
    return turns_df.select(
        conv_id, "turn", role.alias("role"), text.alias("text"), digest.alias("said")
    )


def _group_into_shards(
    turns: Iterable[tuple], shard_size: int
) -> Iterator[list[_Conversation]]:
    """Group sorted (conv_id, digest, length) rows into conversations, and batch those into shards."""
    shard, size = [], 0
    for conv_id, rows in groupby(turns, itemgetter(0)):
        shard.append(
            _Conversation(
                conv_id,
                [(digest, length) for _, digest, length in rows if digest is not None],
            )
        )
        size += 1 + len(shard[-1].turns)
        if size >= shard_size:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _traverse_shard(shard: list[_Conversation]) -> Iterator[tuple]:
    """Yield the shard's partial nodes in depth-first order. Bit ``i`` of each bitset represents ``shard[i]``."""
    postings = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for bit, conversation in enumerate(shard):
        ends_by_depth[len(conversation.turns)] |= 1 << bit
        for position, (digest, _) in enumerate(conversation.turns):
            postings[position, digest] |= 1 << bit

    def get_first_member(bitset: int) -> _Conversation:
        return shard[(bitset & -bitset).bit_length() - 1]

    stack = [((1 << len(shard)) - 1, 0, 0, _ROOT_NODE_ID, None, None)]
    visit_idx = 0
    while stack:
        member_bits, depth, length, node_id, parent_id, parent_idx = stack.pop()
        ending_bits = member_bits & ends_by_depth.get(depth, 0)
        ending_ids = []
        remaining_bits = member_bits ^ ending_bits
        while ending_bits:
            ending_ids.append(get_first_member(ending_bits).conv_id)
            ending_bits &= ending_bits - 1
        node_fields = (
            shard[0].conv_id,
            visit_idx,
            parent_idx,
            node_id,
            parent_id,
            depth,
        )
        yield *node_fields, length, member_bits.bit_count(), get_first_member(
            member_bits
        ).conv_id, bool(remaining_bits), ending_ids
        while remaining_bits:
            digest, length = get_first_member(remaining_bits).turns[depth]
            child_bits = member_bits & postings[depth, digest]
            remaining_bits ^= child_bits
            child_id = blake2b(node_id + digest, digest_size=_NODE_ID_BYTES).digest()
            stack.append((child_bits, depth + 1, length, child_id, node_id, visit_idx))
        visit_idx += 1


def _merge_shards(parts: DataFrame) -> DataFrame:
    """Aggregate the per-shard partial nodes into one row per node.

    A node that appears in several shards must be counted only once in its ancestors' totals, so it is owned by the
    shard with its smallest member id. Once ownership is assigned, subtree totals can be summed across shards.
    """
    nodes_df = checkpoint_to_storage(
        parts.groupBy("node_id", "parent_id", "depth").agg(
            F.min("first_member").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            (~bool_or("has_children")).alias("is_leaf"),
            F.count("*").alias("members"),
        )
    )
    shard_nodes_df = parts.select(
        "shard", "visit", "parent_visit", "node_id", "length", "n_convs", "first_member"
    )
    totals_df = (
        skew_join_groups(
            shard_nodes_df,
            nodes_df.select("node_id", "conv_id", "is_leaf", "members"),
            "node_id",
        )
        .groupBy("shard")
        .applyInArrow(_compute_shard_stats, _SHARD_STATS_SCHEMA)
        .groupBy("node_id", "parent_conv_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_children", "n_leaves", "saved_tokens")
            )
        )
    )
    return nodes_df.drop("is_leaf", "members").join(totals_df, "node_id")


def _compute_shard_stats(parts: pa.Table) -> pa.Table:
    """Compute one shard's contribution to each node's child count, leaf count and savings, aggregating bottom-up."""
    parts = parts.sort_by("visit")
    columns = parts.to_pydict()
    is_owned = [
        shard_min == global_min
        for shard_min, global_min in zip(columns["first_member"], columns["conv_id"])
    ]
    leaf_counts = [
        int(owned and is_leaf) for owned, is_leaf in zip(is_owned, columns["is_leaf"])
    ]
    savings = [
        (count - owned) * length
        for owned, count, length in zip(is_owned, columns["n_convs"], columns["length"])
    ]
    child_counts = [0] * len(parts)
    for visit_idx in range(len(parts) - 1, 0, -1):
        parent_idx = columns["parent_visit"][visit_idx]
        child_counts[parent_idx] += is_owned[visit_idx]
        leaf_counts[parent_idx] += leaf_counts[visit_idx]
        savings[parent_idx] += savings[visit_idx]
    key_columns = {
        "node_id": parts["node_id"],
        "parent_conv_id": parts["conv_id"].take(parts["parent_visit"]),
    }
    return pa.table(
        key_columns
        | {"n_children": child_counts, "n_leaves": leaf_counts, "saved_tokens": savings}
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)

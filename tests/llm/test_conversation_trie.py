"""Test the conversation trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from pingloom.llm.conversation_trie import build_trie, with_end_digests, with_turns
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def hash_conv_ids(*conv_ids):
    return sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def brute_force_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        yield (
            *(
                min(ids),
                len(node),
                min(ids_by_prefix[node[:-1]]) if node else None,
                len(ids),
                parents.count(node),
            ),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hash_conv_ids(
                *(
                    conv_id
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )


def run_build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return build_trie(spark.createDataFrame(rows, SCHEMA), conv_ids_df, **options)


def nodes(trie):
    return with_end_digests(trie).select(*COLUMNS).collect()


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    expected = [
        (2, 0, None, 5, 1, 2, 18, hash_conv_ids(30)),
        (2, 1, 2, 4, 2, 2, 18, hash_conv_ids(2)),
        (9, 2, 2, 2, 0, 1, 3, sha256(b"9,10").hexdigest()),
        (11, 2, 2, 1, 0, 1, 0, hash_conv_ids(11)),
    ]
    conversations = {
        2: [hello],
        9: [hello, yes],
        10: [hello, yes],
        11: [hello, no],
        30: [],
    }
    assert_same_rows(nodes(run_build_trie(spark, conversations)), expected)


@pytest.mark.parametrize("shard_size", [1, 40, 100_000])
def test_nodes_are_independent_of_shard_size(spark, no_broadcast, shard_size):
    rng = random.Random(5)
    turns = [("user", "hi"), ("use", "rhi"), ("assistant", "hi"), ("", "\U0001f600é")]
    conv_ids = rng.sample(range(-(10**12), 10**12), 200) + list(range(100))
    conversations = {
        conv_id: rng.choices(turns, [6, 1, 2, 1], k=rng.randint(0, 6))
        for conv_id in conv_ids
    }
    assert_same_rows(
        nodes(run_build_trie(spark, conversations, shard_size=shard_size)),
        brute_force_nodes(conversations),
    )


def test_duplicate_conversations_produce_bounded_id_arrays(spark):
    conversations = {conv_id: [("user", "same")] for conv_id in range(3_000)}
    trie = run_build_trie(spark, conversations, shard_size=100)
    assert trie.ends.agg(F.max(size("conv_ids")), F.sum(size("conv_ids"))).first() == (
        50,
        3_000,
    )
    assert_same_rows(nodes(trie), brute_force_nodes(conversations))


def test_handles_conversation_deeper_than_recursion_limit(spark):
    turns = [("user", str(i % 10)) for i in range(5_000)]
    actual = sorted(
        nodes(run_build_trie(spark, {1: turns, 2: turns[:4_000]})),
        key=lambda node: node["depth"],
    )
    assert (
        len(actual) == 5_001
        and actual[0][3:7] == (2, 1, 1, 4_000)
        and actual[4_000][-1] == hash_conv_ids(2)
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 5, "user", long_text),
    ]
    rows += [(3, 0, "a", "b"), (3, 0, "a", "b"), (None, 0, "a", "c")]
    tied_rows = [(4, 0, "x", "1"), (4, 0, "y", "2"), (5, 7, "y", "2"), (5, 7, "x", "1")]
    long_turns = [("", ""), ("user", long_text)]
    tied_turns = [("x", "1"), ("y", "2")]
    expected = brute_force_nodes(
        {
            1: long_turns,
            2: long_turns,
            3: [("a", "b")] * 2,
            4: tied_turns,
            5: tied_turns,
        }
    )
    turns = add_conflicting_columns(
        spark.createDataFrame(rows + tied_rows, SCHEMA)
    ).withColumn("said", lit(1))
    assert_same_rows(nodes(build_trie(turns)), expected)


def test_conversations_can_be_reconstructed_from_trie(spark, no_broadcast):
    rng = random.Random(8)
    messages = [("user", "hi"), ("assistant", "hello"), (None, "é"), ("user", None)]
    conversations = {
        conv_id: rng.choices(messages, [5, 2, 1, 1], k=rng.randint(1, 6))
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i or None, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns = add_conflicting_columns(
        spark.createDataFrame([*rows, (None, 0, "a", "b")], SCHEMA)
    ).withColumn("depth", lit(1))
    trie = build_trie(turns, shard_size=50)
    nodes_by_id = {
        bytes(node["node_id"]): node for node in with_turns(trie.nodes, turns).collect()
    }

    def reconstruct_turns(node_id):
        node = nodes_by_id[bytes(node_id)]
        return (
            [*reconstruct_turns(node["parent_id"]), (node["role"], node["text"])]
            if node["depth"]
            else []
        )

    actual = {
        conv_id: reconstruct_turns(node_id)
        for node_id, conv_ids in trie.ends.collect()
        for conv_id in conv_ids
    }
    assert actual == {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }
    saved_tokens = sum(len(row[3] or "") for row in rows) - sum(
        len(node["text"] or "") for node in nodes_by_id.values()
    )
    assert [
        node["saved_tokens"] for node in nodes_by_id.values() if node["depth"] == 0
    ] == [saved_tokens]


def test_empty_input_produces_no_nodes(spark):
    assert nodes(build_trie(spark.createDataFrame([], SCHEMA))) == []

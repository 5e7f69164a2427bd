"""Test substring deduplication against a brute-force sliding-window reference. All texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingloom.llm import substring_dedup
from pingloom.llm.definitions import KEPT_WORD_DIGESTS_SQL
from pingloom.llm.queries import kept_word_digests
from pingloom.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from pingloom.llm.suffix_tree import build_suffix_tree, choose_suffixes
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)


def brute_force_passages(texts, min_words):
    first_seen, passages = {}, []
    for doc_id, words in enumerate(text.split() for text in texts):
        for start in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + min_words]), doc_id)
                == doc_id
            ):
                continue
            if passages and passages[-1][0] == doc_id and start <= passages[-1][2]:
                passages[-1][2] = start + min_words
            else:
                passages.append([doc_id, start, start + min_words])
    return passages


def generate_overlapping_texts(seed, count, max_segment_length):
    """Generate small-vocabulary texts from random segments, periodic segments and edited excerpts of earlier texts."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefgh", k=max_segment_length) for _ in range(3)]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 4)):
            length = rng.randint(1, max_segment_length)
            source = rng.choice(texts[:6])
            start = rng.randrange(len(source) + 1)
            segments = [
                source[start : start + length],
                source,
                rng.choices("abcdefgh", k=length),
                ["a", "b"] * length,
            ]
            words += rng.choices(segments, [6, 2, 3, 1])[0]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1, max_size=12
    )
)
def test_lowest_common_ancestor_depth_equals_common_prefix_length(suffixes):
    ends = np.cumsum([len(suffix) for suffix in suffixes])
    tree = build_suffix_tree(
        np.concatenate(suffixes),
        np.append(0, ends[:-1]),
        ends,
        np.arange(len(suffixes)),
    )

    def get_ancestors(node):
        return (
            {node}
            if tree.parent[node] == node
            else {node} | get_ancestors(tree.parent[node])
        )

    for j, second in enumerate(suffixes):
        for i, first in enumerate(suffixes[:j]):
            prefix_length = max(
                n
                for n in range(min(len(first), len(second)) + 1)
                if first[:n] == second[:n]
            )
            lca = max(get_ancestors(i) & get_ancestors(j), key=tree.depth.__getitem__)
            assert tree.depth[lca] == prefix_length and tree.first_doc[lca] <= i


@pytest.mark.parametrize("min_words", [1, 3, 12, 50])
def test_identical_windows_select_the_same_suffix(min_words):
    texts = generate_overlapping_texts(1, 40, 2 * min_words)
    suffixes_by_window = defaultdict(set)
    for text, suffixes in zip(
        texts, choose_suffixes(min_words, pa.array(texts)).to_pylist()
    ):
        windows = [
            (start, row)
            for row in suffixes
            for start in range(row["begin"], row["end"] - min_words + 1)
        ]
        assert [start for start, _ in windows] == list(
            range(len(text.split()) - min_words + 1)
        )
        for start, row in windows:
            suffixes_by_window[tuple(text.split()[start : start + min_words])].add(
                (row["start"] - start, row["prefix"])
            )
    assert {len(selected) for selected in suffixes_by_window.values()} == {1}


@pytest.mark.parametrize(
    ("min_words", "subtree_suffixes"), [(50, 5_000), (7, 5_000), (12, 3), (1, 2)]
)
def test_repeated_passages_match_brute_force(
    spark, monkeypatch, min_words, subtree_suffixes
):
    monkeypatch.setattr(substring_dedup, "GROUP_WORDS", 2_000)
    texts = generate_overlapping_texts(min_words, 120, 3 * min_words)
    actual = find_repeated_passages(
        documents(spark, texts), min_words, subtree_suffixes
    ).collect()
    assert len(actual) > 50
    assert_same_rows(actual, brute_force_passages(texts, min_words))


def test_high_frequency_passage_is_split_into_small_subtrees(
    spark, no_broadcast, monkeypatch
):
    find_repeats = substring_dedup._repeats_of_group

    def find_repeats_with_size_check(suffixes, min_words):
        assert (
            max(
                entry["counts"]
                for entry in suffixes["prefix"].value_counts().to_pylist()
            )
            <= 20
        )
        return find_repeats(suffixes, min_words)

    monkeypatch.setattr(
        substring_dedup, "_repeats_of_group", find_repeats_with_size_check
    )
    # Every second text also shares its ending with the previous text.
    texts = [
        f"{prose(seed, 9)} {prose(-1, 20)} {prose(1_000 + seed // 2, 5)}"
        for seed in range(2, 300)
    ]
    actual = find_repeated_passages(
        documents(spark, texts), min_words=6, subtree_suffixes=20
    ).collect()
    assert_same_rows(actual, brute_force_passages(texts, 6))


def test_deduplication_requires_exact_match_on_every_word_in_window(spark):
    passage = prose(1, 50)
    texts = [
        f"{passage} {passage}",
        passage.rsplit(" ", 1)[0],
        passage.capitalize(),
        " first\n\n{}\tlast word \n".format(passage.replace(" ", " \r\n\x0b\x0c")),
    ]
    actual = drop_repeated_passages(documents(spark, texts)).collect()
    unchanged = [(0, texts[0], 100, 0), (1, texts[1], 49, 0), (2, texts[2], 50, 0)]
    assert_same_rows(actual, [*unchanged, (3, " first\n\nlast word \n", 52, 50)])


def test_handles_edge_case_rows(spark):
    passage = prose(1, 60)
    long_text = prose(2, 100_000)
    repetitive = "again " * 12_000
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"{passage} two"),
        (2, f"other {passage}"),
        (2, "short"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (-5, long_text),
        (6, f"{long_text} end"),
        (7, repetitive),
        (8, "again " * 51),
    ]
    actual = drop_repeated_passages(
        add_conflicting_columns(make_docs_with_ids(spark, rows))
    )
    expected = [
        (None, passage, 0),
        *[(1, passage, 0)] * 2,
        (2, "two", 60),
        (2, "other ", 60),
        (2, "short", 0),
    ]
    expected += [
        (3, None, 0),
        (4, "", 0),
        (-5, long_text, 0),
        (6, "end", 100_000),
        (7, repetitive, 0),
        (8, "", 51),
    ]
    assert_same_rows(
        actual.select("doc_id", "text", "n_removed", "version").collect(),
        [(*e, "extra") for e in expected],
    )


def test_handles_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        kept_word_digests(spark, sample_dir), KEPT_WORD_DIGESTS_SQL, sample_dir
    )

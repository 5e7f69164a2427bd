"""Test near-duplicate clustering against a brute-force reference. The texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pingloom.llm import frames, near_duplicates
from pingloom.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from pingloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pingloom.llm.queries import near_duplicate_components
from pingloom.llm.shingles import SimilarityConfig
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, threshold_pct):
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold_pct * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = prose(rng.getrandbits(40), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base_text = prose(1, 150)
    long_text = prose(4, 30_000)
    edit_chain = [prose(2, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    # Jaccard similarity is exactly 85% for the first pair and just below that for the second.
    borderline = [prose(3, 104), prose(3, 89), prose(6, 104), prose(6, 88)]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB",
        "a b c",
        "É b",
        "é b",
        "x\xa0y",
        "x y",
        "z " * 5,
        "z " * 50,
        "z " * 4,
    ]
    corpus = [
        *(apply_random_edits(base_text, rng.randint(0, 6), rng) for _ in range(120)),
        *(
            f"{prose(7, 60)} {prose(100 + seed, rng.randint(1, 25))}"
            for seed in range(40)
        ),
        *(
            *edit_chain,
            *borderline,
            *edge_cases,
            long_text,
            apply_random_edits(long_text, 300, rng),
            long_text[:100_000],
        ),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture
def tile_rows(monkeypatch):
    """Record input row counts for the within-block comparison, followed by any cross-block comparisons."""
    counts, original_link = [], near_duplicates._link
    monkeypatch.setattr(
        near_duplicates,
        "_link",
        lambda *args: counts.append(args[0].count()) or original_link(*args),
    )
    return counts


def test_groups_match_brute_force(spark, texts):
    groups = near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts)), SimilarityConfig(percent=85)
    )
    assert_same_rows(groups.collect(), brute_force_clusters(texts, 85))


def test_splitting_skewed_groups_into_blocks_preserves_matches(
    spark, texts, no_broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_MEMBERS", 10)
    groups = near_duplicate_groups(documents(spark, texts), block_shingles=3_000)
    assert_same_rows(groups.collect(), brute_force_clusters(texts, 80))


def test_large_candidate_groups_skip_cross_block_comparisons(spark, tile_rows):
    rng, original = random.Random(1), prose(1, 300)
    near_copies = [
        apply_random_edits(original, 15, rng),
        *(apply_random_edits(original, 1, rng) for _ in range(300)),
    ]
    templated_texts = [
        f"{prose(2, 150)} {prose(1000 + seed, 30)}" for seed in range(300)
    ]
    groups = near_duplicate_groups(
        documents(spark, near_copies + templated_texts), block_shingles=5_000
    )
    assert groups.filter("doc_id = component_id").count() == 2 + 300
    assert tile_rows[0] < 1_000 and sum(tile_rows[1:]) == 0


def test_handles_split_candidate_group_with_no_possible_matches(spark):
    texts = [f"{prose(2, 150)} {prose(1000 + seed, 45)}" for seed in range(60)]
    groups = near_duplicate_groups(documents(spark, texts), block_shingles=2_000)
    assert_same_rows(groups.collect(), brute_force_clusters(texts, 80))


def test_templated_duplicate_pairs_probe_only_matching_blocks(spark, tile_rows):
    texts = [
        f"{prose(2, 150)} {prose(1000 + seed, 30)} {suffix}"
        for seed in range(200)
        for suffix in ("old", "new")
    ]
    groups = near_duplicate_groups(documents(spark, texts), block_shingles=5_000)
    assert_same_rows(
        groups.collect(), [(doc_id, 177, doc_id // 2 * 2) for doc_id in range(400)]
    )
    assert 0 < tile_rows[1] <= 4 * len(texts)


def test_boilerplate_pages_are_partitioned_by_rarest_section(
    spark, tile_rows, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "RARE_HOLDERS", 1)
    headers, footers = (
        [prose(base_seed + seed, 30) for seed in range(20)]
        for base_seed in (1000, 2000)
    )
    pages = [
        f"{header} {prose(2, 150)} {footer}" for header in headers for footer in footers
    ]
    pages += [f"{page} updated" for page in pages[::7]]
    groups = near_duplicate_groups(documents(spark, pages), block_shingles=12_000)
    assert_same_rows(groups.collect(), brute_force_clusters(pages, 80))
    assert groups.filter("doc_id = component_id").count() == 400
    assert sum(tile_rows) <= 4 * len(pages)


def test_half_key_collision_rate_matches_expected_probability():
    config = SimilarityConfig(percent=80)
    longer, shorter = (
        pa.array([prose(seed, num_words) for seed in range(300)])
        for num_words in (104, 84)
    )
    collisions = np.equal(
        *(
            np.array(config.sketch(batch).field("halves").to_pylist())
            for batch in (longer, shorter)
        )
    )
    assert collisions.mean() == pytest.approx(0.8**4, abs=0.02)
    assert collisions.sum(axis=1).min() >= 2


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, None),
        (5, None),
        (None, text),
        (7, f"{text} more"),
        (8, text.upper()),
    ]
    docs = add_conflicting_columns(make_docs_with_ids(spark, rows))
    assert_same_rows(drop_near_duplicates(docs).collect(), docs.collect()[1:5])


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_components(spark, sample_dir),
        NEAR_DUPLICATE_COMPONENTS_SQL,
        sample_dir,
    )

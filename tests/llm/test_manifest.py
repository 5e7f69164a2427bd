"""Test the Merkle manifest against a reference tree built level by level in Python. All documents are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, isnull, lit

from pingloom.llm.manifest import build_manifest, butterfly_exchange, verify_documents
from pingloom.session import session_settings
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import add_conflicting_columns, prose

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def brute_force_merkle_tree(nodes, fanout):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (group, pos) in zip(
            proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append((pos, groups[group][:pos] + groups[group][pos + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def brute_force_manifest(rows, fanout=8):
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    rows_by_lang = [[row for row in rows if row[2] == lang] for lang in languages]
    leaves = [
        sorted((row[0] is not None, row[0], compute_leaf_hash(row)) for row in group)
        for group in rows_by_lang
    ]
    trees = [
        brute_force_merkle_tree([leaf for *_, leaf in lang_leaves], fanout)
        for lang_leaves in leaves
    ]
    root, subroot_proofs = brute_force_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for lang_leaves, (subroot, proofs), subroot_proof in zip(
            leaves, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(lang_leaves, proofs)
    ]


def entries(manifest):
    return [
        (*row[:4], [tuple(step) for step in row["proof"]]) for row in manifest.collect()
    ]


def make_corpus(counts_by_lang):
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        ((i * 7919) % 10_007 - 50, "web", lang, 4, f"t{i}")
        for i, lang in enumerate(languages)
    ]


@pytest.mark.parametrize(
    ("fanout", "partition_levels"), [(8, 3), (8, 1), (3, 1), (2, 0)]
)
def test_incomplete_trees_match_brute_force(
    spark, no_broadcast, fanout, partition_levels
):
    # U+FF5E sorts before U+1F600 in UTF-8, and after it in UTF-16.
    languages = [None, "", "Z", "a", "de", "en", "é", "～", "\U0001f600"]
    rows = make_corpus(dict(zip(languages, [3, 1, 8, 9, 64, 65, 513, 28, 2])))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = build_manifest(
            spark.createDataFrame(rows, SCHEMA),
            fanout=fanout,
            partition_levels=partition_levels,
        )
        assert_same_rows(entries(manifest), brute_force_manifest(rows, fanout))


def test_single_document_root_equals_leaf_hash(spark):
    leaf = digest("1:7", "-", "2:fr", "1:2", "3:où")
    docs = spark.createDataFrame([(7, None, "fr", 2, "où")], SCHEMA)
    assert verify_documents(docs, build_manifest(docs)).collect() == [
        (7, leaf, leaf, leaf, [], leaf, True)
    ]


def test_butterfly_exchange_uses_one_shuffle_per_round_and_no_join(spark):
    roots = spark.range(65).selectExpr(
        "0 AS tree", "id AS partition", "65L AS partitions", "string(id) AS node"
    )
    plan = get_physical_plan(butterfly_exchange(roots, 8, 65))
    assert plan.count(") Exchange") == 3 and "Join" not in plan


def test_saved_manifest_detects_modified_missing_and_added_documents(spark, output):
    rows = [(doc_id, "web", "en", 1, "x") for doc_id in range(20)]
    build_manifest(spark.createDataFrame(rows, SCHEMA)).write.parquet(output)
    modified = [
        (0, "web", "en", 1, "X"),
        (1, "web", "de", 1, "x"),
        (3, "", "en", 1, "x"),
        (99, "web", "en", 1, "x"),
    ]
    audit = verify_documents(
        spark.createDataFrame([*modified, *rows[3:]], SCHEMA),
        spark.read.parquet(output),
    )
    failed = audit.filter(~col("verified")).select(
        "doc_id", isnull("leaf"), isnull("folded_root")
    )
    expected = [
        (0, False, False),
        (1, False, False),
        (2, False, True),
        (3, False, False),
        (99, True, True),
    ]
    assert_same_rows(failed.collect(), expected)
    assert audit.count() == 21


def test_rebuilt_manifest_fails_verification_against_trusted_root(spark):
    rows = make_corpus({"de": 3, "en": 9})
    published_root, rebuilt_root = (
        brute_force_manifest(corpus)[0][3] for corpus in (rows, rows[1:])
    )
    tampered_docs = spark.createDataFrame(rows[1:], SCHEMA)
    manifest = build_manifest(tampered_docs)
    audits = (
        verify_documents(tampered_docs, manifest, trusted_root=root)
        for root in (published_root, rebuilt_root)
    )
    assert [audit.filter("verified").count() for audit in audits] == [0, 11]


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 5,
        *[(1, "", "", 0, "")] * 2,
        (2, "-", None, -1, prose(1, 200_000)),
        (3, *[None] * 4),
    ]
    same_id_rows = [(4, "a", "en", 1, "one"), (4, "a", "en", 1, "other")]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows + same_id_rows, SCHEMA)
    ).withColumns({"leaf": lit(1), "tree": lit(2)})
    audit = verify_documents(docs, build_manifest(docs))
    assert_same_rows(entries(audit), brute_force_manifest(rows + same_id_rows))
    assert audit.filter(~col("verified")).collect() == []


def test_only_modified_and_missing_rows_fail_with_duplicate_ids(spark, either_join):
    rows = [
        (doc_id, "web", "en", 1, f"t{i}") for doc_id in (None, 1, 2) for i in range(30)
    ]
    modified = (*rows[3][:-1], "T3")
    missing = rows[40]
    tampered = [modified, *(row for row in rows if row not in (rows[3], missing))]
    audit = verify_documents(
        spark.createDataFrame(tampered, SCHEMA),
        build_manifest(spark.createDataFrame(rows, SCHEMA)),
    )
    actual = audit.collect()
    failed = {row["leaf"]: row for row in actual if not row["verified"]}
    assert len(actual) == len(rows) and set(failed) == {
        compute_leaf_hash(rows[3]),
        compute_leaf_hash(missing),
    }
    node = compute_leaf_hash(modified)
    for pos, siblings in failed[compute_leaf_hash(rows[3])]["proof"]:
        node = digest(*siblings[:pos], node, *siblings[pos:])
    assert [
        failed[compute_leaf_hash(row)]["folded_root"] for row in (rows[3], missing)
    ] == [node, None]


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert verify_documents(empty_df, build_manifest(empty_df)).collect() == []

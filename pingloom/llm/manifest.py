"""Merkle manifest for a dataset: a single root digest, plus an inclusion proof for every document.

Each language has a tree with leaves sorted by ``doc_id``. At each level, every group of ``fanout`` consecutive nodes
is replaced by the SHA-256 of their concatenated hex digests; the last group may be smaller, even a single node. The
final node is the language's *subroot*. Subroots are sorted by language (null first, then bytewise) and combined into
the root in the same way.

Leaves are split into aligned partitions, each a whole subtree. The partitions then run a butterfly exchange: in
round r, partitions whose numbers differ only in digit r exchange their current roots, and each computes the parent
digest locally. Every partition therefore builds its upper proof bottom-up with no top-down pass, and no partition
sends or receives more than ``fanout`` digests per round. Subroots are exchanged between languages in the same way.

Null fields hash differently from empty ones. A null language gets its own tree, and null ids sort first. Texts are
hashed in full on the map side and never shuffled. Duplicate rows become separate leaves, and rows that share an id
are sorted by digest. Extra columns are ignored. Empty input has no root and produces no rows.
"""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_compact,
    array_insert,
    array_join,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pingloom.llm.frames import checkpoint_to_storage, checkpoint_with_metrics
from pingloom.operators.joins import lookup
from pingloom.operators.ranking import with_group_positions
from pingloom.scratch import release

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
# Height of each partition's subtree.
PARTITION_LEVELS = 3

# One step per level, from leaf to root: the node's zero-based index within its group, and its sibling digests.
PROOF_SCHEMA = "array<struct<place int, siblings array<string>>>"

_PARTITION_KEY = ["tree", "partition"]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded_values = (
        coalesce(concat(octet_length(v).cast("string"), lit(":"), v), lit("-"))
        for v in values
    )
    return sha2(concat(*encoded_values), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(
            array_insert(step.siblings, step.place + 1, node)
        ),
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    tree_by: str = "lang",
    fanout: int = FANOUT,
    partition_levels: int = PARTITION_LEVELS,
) -> DataFrame:
    """Build one manifest entry per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof``."""
    if fanout < 2 or partition_levels < 0:
        raise ValueError(
            "A tree needs a fanout of at least 2, and its partitions no negative number of levels"
        )
    # Wrap the language in a struct to make the join key null-safe.
    leaves = checkpoint_to_storage(
        docs.select(
            struct(tree_by).alias("tree"), "doc_id", leaf_digest(fields).alias("leaf")
        )
    )
    ranked_leaves = with_group_positions(leaves, ["tree"], ["doc_id", "leaf"])
    subtrees, metrics = checkpoint_with_metrics(
        _build_partition_subtrees(ranked_leaves, fanout, partition_levels),
        most=F.max("partitions"),
        trees=count_if(col("partition") == 0),
    )
    release(leaves, ranked_leaves)

    partition_roots = subtrees.select(*_PARTITION_KEY, "partitions", "node")
    lower_proofs = checkpoint_to_storage(
        butterfly_exchange(partition_roots, fanout, metrics["most"] or 0)
    )
    upper_proofs = _exchange_subroots(
        lower_proofs.filter(col("partition") == 0), metrics["trees"], fanout
    )
    shared_proofs = lookup(
        lower_proofs,
        upper_proofs.drop("count"),
        ["tree"],
        spread_by="partition",
        key_counts=upper_proofs,
    ).select(
        *_PARTITION_KEY,
        col("node").alias("subroot"),
        "root",
        concat("proof", "upper_proof").alias("shared_proof"),
    )

    levels = col("levels")
    non_root_levels = F.slice(levels, 1, size(levels) - 1)

    def build_entry(doc_id: Column, leaf_index: Column) -> Column:
        def build_step(nodes: Column, level: Column) -> Column:
            node_index = (leaf_index / F.pow(lit(fanout), level)).cast("int")
            return _proof_step(
                F.slice(nodes, node_index - node_index % fanout + 1, fanout),
                node_index % fanout,
            )

        local_proof = transform(non_root_levels, build_step).alias("own_proof")
        return struct(
            doc_id.alias("doc_id"), levels[0][leaf_index].alias("leaf"), local_proof
        )

    entries = subtrees.join(shared_proofs, _PARTITION_KEY).select(
        "subroot", "root", "shared_proof", inline(transform("doc_ids", build_entry))
    )
    return entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        concat("own_proof", "shared_proof").alias("proof"),
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Return each manifest entry with the root recomputed from its document (``folded_root``) and a ``verified`` flag.

    Documents are matched to entries by id and digest, so an unchanged table verifies even with duplicate ids. An
    unmatched document is checked against the unmatched entries with its id, or all entries with its id if there are
    none. A missing document has a null ``folded_root``, and an id absent from the manifest gets an otherwise null
    entry; neither is verified. If ``trusted_root`` is set, proofs must resolve to it, which also detects a manifest
    that was rebuilt from modified documents.
    """
    expected_root = col("root") if trusted_root is None else lit(trusted_root)
    join_key = struct("doc_id").alias("key")
    entries = manifest.select(join_key, "leaf", "subroot", "root", "proof")
    mismatches = _find_mismatches(
        entries.select("key", "leaf"),
        docs.select(join_key, leaf_digest(fields).alias("leaf")),
    )
    flagged_entries = entries.join(mismatches, ["key", "leaf"], "left")
    actual_leaf = when(col("is_faulty"), col("stray")).otherwise(col("leaf"))
    return (
        flagged_entries.withColumn(
            "folded_root",
            when(
                actual_leaf.isNotNull(),
                compute_root_from_proof(actual_leaf, col("proof")),
            ),
        )
        .unionByName(mismatches.filter(col("leaf").isNull()), allowMissingColumns=True)
        .withColumn("verified", (col("folded_root") == expected_root).eqNullSafe(True))
        .select(
            "key.doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"
        )
    )


def butterfly_exchange(roots: DataFrame, fanout: int, max_partitions: int) -> DataFrame:
    """For each ``partition`` of each ``tree``, return the tree's root as ``node`` and the partition's ``proof``.

    Each input row holds the partition's root as ``node`` and its tree's partition count as ``partitions``. If a tree's
    last subtree is incomplete, it is padded with empty partitions that relay its root. There are always fewer padding
    partitions than real ones.
    """
    partition_id = col("partition")
    num_partitions = col("partitions")
    children = col("run")
    last_stride = coalesce(array_max(_level_strides(num_partitions, fanout)), lit(1))
    padding_id = when(
        partition_id < col("seats") - num_partitions, partition_id + num_partitions
    )
    state = (
        roots.withColumn("seats", num_partitions + pmod(-num_partitions, last_stride))
        .withColumn(
            "partition", explode(array_compact(array(partition_id, padding_id)))
        )
        .withColumns(
            {
                "node": when(partition_id < num_partitions, col("node")),
                "proof": array().cast(PROOF_SCHEMA),
            }
        )
    )
    for stride in takewhile(
        lambda power: power < max_partitions, (fanout**level for level in count())
    ):
        digit, partner = expr(f"int(partition div {stride} % {fanout})"), col("partner")
        partners = array(
            *(
                partition_id + (partner_digit - digit).cast("bigint") * stride
                for partner_digit in range(fanout)
            )
        )
        received = (
            state.select("*", digit.alias("digit"), explode(partners).alias("partner"))
            .filter(partner < col("seats"))
            .groupBy("tree", "partitions", "seats", "partner")
            .agg(
                array_compact(
                    sort_array(collect_list(struct("digit", "node")))["node"]
                ).alias("run"),
                any_value(
                    when(partner == partition_id, col("proof")), ignoreNulls=True
                ).alias("proof"),
            )
            .withColumnRenamed("partner", "partition")
        )
        has_finished = num_partitions <= stride
        state = received.withColumns(
            {
                "node": when(has_finished, get(children, 0)).when(
                    size(children) > 0, _parent_digest(children)
                ),
                "proof": when(has_finished, col("proof")).otherwise(
                    array_append("proof", _proof_step(children, digit))
                ),
            }
        )
    return state.filter(partition_id < num_partitions).select(
        *_PARTITION_KEY, "partitions", "node", "proof"
    )


def _find_mismatches(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return a checkpointed table of mismatched manifest ``key`` and ``leaf`` pairs, with the actual digest as ``stray``.

    A key absent from the manifest gets one row with a null leaf. Only digests are compared, not proofs.
    """
    in_manifest = col("is_listed")
    in_docs = col("is_presented")
    tagged_digests = expected.withColumn("is_listed", lit(True)).union(
        actual.withColumn("is_listed", lit(False))
    )
    digests = checkpoint_to_storage(
        tagged_digests.groupBy("key", "leaf").agg(
            F.max(in_manifest).alias("is_listed"),
            F.max(~in_manifest).alias("is_presented"),
        )
    )
    changed_keys = checkpoint_to_storage(
        digests.groupBy("key")
        .agg(
            count_if(in_manifest).alias("count"),
            F.min(when(~in_manifest, col("leaf"))).alias("stray"),
            bool_and(in_docs).alias("lacks_none"),
        )
        .filter(col("stray").isNotNull() | ~col("lacks_none"))
    )
    affected_entries = lookup(
        digests.filter(in_manifest),
        changed_keys,
        ["key"],
        "leaf",
        "inner",
        key_counts=changed_keys,
    )
    mismatched_entries = affected_entries.filter(col("lacks_none") | ~in_docs).select(
        "key", "leaf", "stray"
    )
    unexpected_keys = changed_keys.filter(col("count") == 0).select("key", "stray")
    mismatches = checkpoint_to_storage(
        mismatched_entries.unionByName(
            unexpected_keys, allowMissingColumns=True
        ).withColumn("is_faulty", lit(True))
    )
    release(digests, changed_keys)
    return mismatches


def _exchange_subroots(subroots: DataFrame, num_trees: int, fanout: int) -> DataFrame:
    """Return each tree's ``upper_proof`` from its subroot to the ``root``, and its partition ``count``."""
    trees = subroots.selectExpr(
        "tree AS name", "0 AS tree", "node", "partitions AS weight"
    )
    ranked_trees = with_group_positions(trees, ["tree"], ["name"])
    tree_partitions = ranked_trees.withColumnsRenamed(
        {"position": "partition", "group_size": "partitions"}
    )
    exchanged = butterfly_exchange(
        tree_partitions.select(*_PARTITION_KEY, "partitions", "node"), fanout, num_trees
    )
    tree_proofs = exchanged.join(
        tree_partitions.select("partition", "name", "weight"), "partition"
    )
    upper_proofs = checkpoint_to_storage(
        tree_proofs.selectExpr(
            "name AS tree", "weight AS count", "node AS root", "proof AS upper_proof"
        )
    )
    release(ranked_trees)
    return upper_proofs


def _build_partition_subtrees(
    leaves: DataFrame, fanout: int, partition_levels: int
) -> DataFrame:
    """Return one row per partition, with its ``doc_ids``, its subtree's ``levels``, and the subtree root as ``node``."""
    partition_size = fanout**partition_levels

    def add_level(levels: Column, _: Column) -> Column:
        nodes = element_at(levels, -1)
        group_starts = sequence(lit(1), size(nodes), lit(fanout))
        return array_append(
            levels,
            transform(
                group_starts,
                lambda start: _parent_digest(F.slice(nodes, start, fanout)),
            ),
        )

    # A single-partition tree may have fewer than partition_levels levels. In larger trees, every partition is
    # hashed to full height, even if it has only one leaf.
    subtree_strides = F.slice(
        _level_strides(col("group_size"), fanout), 1, partition_levels
    )
    initial_levels = array("members.leaf").cast("array<array<string>>")
    return (
        leaves.groupBy(
            "tree",
            "group_size",
            expr(f"position div {partition_size}").alias("partition"),
        )
        .agg(
            sort_array(collect_list(struct("position", "doc_id", "leaf"))).alias(
                "members"
            )
        )
        .select(
            *_PARTITION_KEY,
            expr(f"(group_size + {partition_size - 1}) div {partition_size}").alias(
                "partitions"
            ),
            col("members.doc_id").alias("doc_ids"),
            aggregate(subtree_strides, initial_levels, add_level).alias("levels"),
        )
        .withColumn("node", element_at("levels", -1)[0])
    )


def _level_strides(num_nodes: Column, fanout: int) -> Column:
    """Return the powers of ``fanout`` less than ``num_nodes``, one for each tree level above those nodes."""
    powers = takewhile(
        lambda power: power < 2**63, (fanout**level for level in count())
    )
    return F.filter(
        expr(f"array({', '.join(f'{power}L' for power in powers)})"),
        lambda power: power < num_nodes,
    )


def _parent_digest(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _proof_step(children: Column, child_index: Column) -> Column:
    siblings = concat(
        F.slice(children, 1, child_index),
        F.slice(children, child_index + 2, size(children)),
    )
    return struct(
        child_index.alias("place"), siblings.cast("array<string>").alias("siblings")
    )

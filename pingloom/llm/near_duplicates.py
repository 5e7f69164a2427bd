"""Cluster near-duplicate documents using MinHash LSH with tensored banding and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each pair of a document's half keys forms an LSH key, and documents with a common key share a bucket.
3. Overlapping buckets are merged into a *pool*, so each text is shuffled once or twice instead of once per LSH table.
4. Each pool is partitioned into bounded-size blocks, which verify candidates on their full shingle sets. The pool's
   most central document, its *anchor*, is replicated to every block, so a near-duplicate cluster takes linear work.
5. Documents not connected to the anchor probe the other blocks that contain one of their rare shingles. They probe
   all blocks only if their common shingles alone could meet the threshold. No candidate match is missed.
6. If that would take too many probes, as with pages built from shared templates, a prefix filter splits the
   pool into smaller pools instead. The split is planned on ids only, and the texts are joined in last.

Tasks return one edge per document rather than all matching pairs.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
size yields one shingle. Null or blank text has no shingles and matches nothing. Texts are never
truncated. Rows with the same ``doc_id`` are treated as duplicates of one row, and rows with a null ``doc_id``
are ignored, as are all other columns. Empty input produces empty output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pingloom.llm.frames import (
    skew_join_groups,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.shingles import SimilarityConfig
from pingloom.llm.workers import make_text_udf
from pingloom.operators.graphs import connected_components
from pingloom.operators.joins import salt
from pingloom.scratch import release

# Target block size in shingles. Each document adds a fixed overhead of _DOCUMENT_WEIGHT shingles.
BLOCK_SHINGLES = 1_000_000
_DOCUMENT_WEIGHT = 200
# Maximum document frequency within a pool for a shingle to count as rare. Affects performance only, not results.
RARE_HOLDERS = 32
# Consider splitting a pool if probing would replicate each text more times than this. Also affects performance only.
SPLIT_ABOVE_VISITS = 4

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, halves: array<bigint>>"
_SLICE_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketch_udf = make_text_udf(
        docs.sparkSession,
        SimilarityConfig.sketch,
        similarity,
        _SKETCH_SCHEMA,
        _SLICE_BYTES,
    )
    sketches = checkpoint_to_storage(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    distinct_sketches = checkpoint_to_storage(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("members"),
            *(first(column).alias(column) for column in ("n_shingles", "halves")),
        )
    )
    representatives = distinct_sketches.filter(col("n_shingles") > 0).drop(
        "digest", "members"
    )
    pools = _build_candidate_pools(representatives)
    candidates = checkpoint_to_storage(
        pools.join(representatives, "doc_id").join(texts, "doc_id")
    )
    components = connected_components(
        _verify_candidates(candidates, similarity, block_shingles)
    )
    digest_components = checkpoint_to_storage(
        distinct_sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "digest", "members", coalesce("component", "doc_id").alias("component")
        )
    )
    release(distinct_sketches, pools, candidates)
    component = when(col("n_shingles") > 0, col("component")).otherwise(col("doc_id"))
    return (
        skew_join_groups(sketches.drop("halves"), digest_components, "digest")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(component).alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row for the minimum ``doc_id`` in each cluster, plus all rows with a null id."""
    duplicates = near_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    canonical_rows = rows.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    ranked_rows = canonical_rows.withColumn(
        "repeat", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        ranked_rows.filter(col("repeat") == 1)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys that occur in multiple rows, with the row count as ``members`` and the minimum id as ``leader``."""
    groups = rows.groupBy(key).agg(
        count("*").alias("members"), F.min("doc_id").alias("leader")
    )
    return groups.filter(col("members") > 1)


def _build_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Return (``pool``, ``doc_id``) assignments such that any two documents sharing an LSH key share a pool.

    ``company`` is the total size of the document's buckets within the pool.
    """
    # An LSH key can only be shared if both its halves are, so most documents skip key generation entirely.
    half_keys = sketches.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = checkpoint_to_storage(
        _find_shared_keys(half_keys, "half").drop("leader")
    )
    half_keys_by_doc = checkpoint_to_storage(
        skew_join_groups(half_keys, shared_half_keys, "half")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .filter(size("halves") > 1)
    )
    first_halves = half_keys_by_doc.select(
        "doc_id", "halves", posexplode("halves").alias("at", "first")
    )
    half_key_pairs = first_halves.withColumn(
        "second", explode(F.slice("halves", 1, "at"))
    )
    lsh_keys = half_key_pairs.select("doc_id", xxhash64("first", "second").alias("key"))
    buckets = checkpoint_to_storage(_find_shared_keys(lsh_keys, "key"))
    memberships = checkpoint_to_storage(
        skew_join_groups(lsh_keys, buckets, "key")
        .groupBy("doc_id", "leader")
        .agg(F.sum("members").alias("company"))
    )

    # Each leader points to the minimum doc_id it shares a bucket with. The root of that chain is its buckets' pool.
    member_edges = memberships.selectExpr(
        "doc_id AS src", "leader AS dst", "0 AS members"
    )
    leader_edges = memberships.selectExpr(
        "leader AS src", "leader AS dst", "1 AS members"
    )
    parent_edges = checkpoint_to_storage(
        member_edges.union(leader_edges)
        .groupBy("src")
        .agg(F.min("dst").alias("dst"), F.sum("members").alias("members"))
        .filter(col("members") > 0)
    )
    roots = connected_components(
        parent_edges.filter(col("src") != col("dst")).select("src", "dst")
    )
    leader_pools = checkpoint_to_storage(
        parent_edges.join(roots.withColumnRenamed("node", "src"), "src", "left").select(
            col("src").alias("leader"),
            coalesce("component", "src").alias("pool"),
            "members",
        )
    )
    pools = checkpoint_to_storage(
        skew_join_groups(memberships, leader_pools, "leader")
        .groupBy("pool", "doc_id")
        .agg(F.sum("company").alias("company"))
    )
    release(
        shared_half_keys,
        half_keys_by_doc,
        buckets,
        memberships,
        parent_edges,
        leader_pools,
    )
    return pools


def _verify_candidates(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    may_split: bool = True,
) -> DataFrame:
    """Return edges with the same connected components as the full set of true matches within the pools."""
    num_blocks = _blocks_needed(block_shingles)
    anchor = when(
        num_blocks > 1, F.max(struct("company", "doc_id"))["doc_id"]
    ).otherwise(F.min("doc_id"))
    pool_stats, metrics = checkpoint_with_metrics(
        _aggregate_per_pool(candidates, blocks=num_blocks, anchor=anchor),
        most=F.max("blocks"),
    )
    pool_docs = skew_join_groups(candidates, pool_stats, "pool").drop("members")

    assigned_block = salt("doc_id", col("blocks"))
    is_anchor = col("doc_id") == col("anchor")
    block = explode(
        when(is_anchor, _index_range("blocks")).otherwise(array(assigned_block))
    )
    intra_block_edges = _link(
        pool_docs.withColumns(
            {"block": block, "label": col("doc_id"), "probe": lit(True)}
        ),
        similarity,
        "block",
    )
    if (metrics["most"] or 1) == 1:
        return intra_block_edges.drop("pool")

    multi_block_docs = _with_shared_shingle_count(
        pool_docs.filter(col("blocks") > 1), similarity
    )
    labelled_docs = checkpoint_to_storage(
        multi_block_docs.filter(
            100 * col("shared") >= similarity.percent * col("n_shingles")
        )
        .join(
            intra_block_edges.withColumnRenamed("src", "doc_id"),
            ["pool", "doc_id"],
            "left",
        )
        .withColumn("label", coalesce("dst", "doc_id"))
    )
    min_sizes = checkpoint_to_storage(
        _aggregate_per_pool(labelled_docs, smallest=F.min("n_shingles"))
    )
    is_unanchored = col("label") != col("anchor")
    docs_with_min_size = (
        skew_join_groups(labelled_docs, min_sizes, "pool")
        .drop("members")
        .withColumn("block", assigned_block)
    )
    eligible_docs, metrics = checkpoint_with_metrics(
        docs_with_min_size.filter(_can_meet_threshold(col("shared"), similarity)),
        apart=count_if(is_unanchored),
    )
    release(labelled_docs, min_sizes)
    if not metrics["apart"]:
        release(eligible_docs)
        return intra_block_edges.drop("pool")

    probe_plan, metrics = checkpoint_with_metrics(
        _with_probe_blocks(
            eligible_docs.filter(is_unanchored), eligible_docs, similarity
        ),
        most=F.max(size("visits")),
    )
    edges = intra_block_edges.drop("pool")
    probe_docs = probe_plan
    if may_split and (metrics["most"] or 0) > SPLIT_ABOVE_VISITS:
        if split := _split_pools(eligible_docs, probe_plan, similarity, block_shingles):
            edges = edges.union(
                _verify_candidates(
                    split.candidates, similarity, block_shingles, may_split=False
                )
            )
            probe_docs = skew_join_groups(probe_plan, split.whole_pools, "pool").drop(
                "members"
            )
            release(split.candidates)
    cross_block_edges = _link_across_blocks(
        probe_docs, eligible_docs, similarity, block_shingles
    )
    release(eligible_docs, probe_plan)
    return edges.union(cross_block_edges.drop("pool"))


def _link_across_blocks(
    probe_docs: DataFrame,
    pool_docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Salt each block's probes into block-sized batches (``side``) and match each against a replica of the block."""
    block_probes = probe_docs.withColumn("block", explode("visits")).drop("visits")
    block_probes, block_docs = (
        df.withColumn("place", xxhash64("pool", "block"))
        for df in (block_probes, pool_docs)
    )
    batch_counts = checkpoint_to_storage(
        block_probes.groupBy("place").agg(
            count("*").alias("members"), _blocks_needed(block_shingles).alias("sides")
        )
    )
    probes = skew_join_groups(block_probes, batch_counts, "place").withColumns(
        {"side": salt(struct("place", "doc_id"), col("sides")), "probe": lit(True)}
    )
    targets = skew_join_groups(block_docs, batch_counts, "place").withColumns(
        {"side": explode(_index_range("sides")), "probe": lit(False)}
    )
    cross_block_edges = _link(probes.unionByName(targets), similarity, "block", "side")
    release(batch_counts)
    return cross_block_edges


class _PoolSplit(NamedTuple):
    # Candidate documents in the new sub-pools, and the pools that were not split.
    candidates: DataFrame
    whole_pools: DataFrame


def _split_pools(
    pool_docs: DataFrame,
    probe_docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> _PoolSplit | None:
    """Split pools whose sub-pools would shuffle less data than probing, even if all their blocks were compared."""
    probe_volumes = probe_docs.select(
        "pool", (_document_weight() * array_size("visits").cast("double")).alias("sent")
    )
    cost_inputs = pool_docs.select(
        "pool", _document_weight().alias("weight")
    ).unionByName(probe_volumes, allowMissingColumns=True)
    is_costly = col("sent") > SPLIT_ABOVE_VISITS * col("weight")
    pool_costs, metrics = checkpoint_with_metrics(
        _aggregate_per_pool(cost_inputs, weight=F.sum("weight"), sent=F.sum("sent")),
        costly=count_if(is_costly),
    )
    if not metrics["costly"]:
        release(pool_costs)
        return None

    costly_pool_docs = skew_join_groups(
        pool_docs, pool_costs.filter(is_costly).select("pool", "members"), "pool"
    )
    prefixes = _build_prefix_index(costly_pool_docs, similarity)
    worst_case_cost = F.sum(_document_weight()) * _blocks_needed(block_shingles).cast(
        "double"
    )
    subpool_stats = prefixes.groupBy("pool", "part").agg(
        count("*").alias("members"), worst_case_cost.alias("cost")
    )
    subpools = checkpoint_to_storage(subpool_stats.filter(col("members") > 1))
    should_split = (is_costly & (zeroifnull("cost") < col("sent"))).eqNullSafe(True)
    cost_comparison = pool_costs.join(
        subpools.groupBy("pool").agg(F.sum("cost").alias("cost")), "pool", "left"
    )
    split_decisions, metrics = checkpoint_with_metrics(
        cost_comparison.select("pool", "members", should_split.alias("pays")),
        split=count_if("pays"),
    )

    split = None
    if metrics["split"]:
        selected_prefixes = skew_join_groups(
            prefixes, split_decisions.filter("pays"), "pool"
        ).select("pool", "doc_id", "part")
        shared_prefixes = skew_join_groups(
            selected_prefixes, subpools.select("part", "members"), "part"
        )
        subpools_by_doc = shared_prefixes.groupBy("pool", "doc_id").agg(
            collect_list("part").alias("parts")
        )
        candidates = subpools_by_doc.join(pool_docs, ["pool", "doc_id"]).select(
            explode("parts").alias("pool"),
            "doc_id",
            "company",
            "n_shingles",
            "halves",
            "text",
        )
        split = _PoolSplit(
            checkpoint_to_storage(candidates),
            checkpoint_to_storage(split_decisions.filter(~col("pays")).drop("pays")),
        )
    release(pool_costs, prefixes, subpools, split_decisions)
    return split


def _build_prefix_index(
    pool_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a checkpointed index of each document's rarest parts, such that any matching pair in a pool shares one.

    A ``part`` groups all shingles that occur in the same set of documents. With parts sorted rarest first, the
    entire overlap of two documents lies at or after their first shared part (Bayardo et al., "Scaling Up All Pairs
    Similarity Search", 2007). So a part is only indexed if the suffix starting at it can still meet the threshold.
    """
    shingles = _explode_shingles(pool_docs, similarity, "n_shingles", "smallest")
    shingles = shingles.withColumn("shingle", xxhash64("pool", "shingle"))
    shared_shingles = checkpoint_to_storage(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("members"),
            bit_xor(xxhash64("pool", "doc_id")).alias("part"),
        )
        .filter(col("members") > 1)
    )
    frequency_desc_window = Window.partitionBy("pool", "doc_id").orderBy(
        desc("members"), "part"
    )
    prefixes = checkpoint_to_storage(
        skew_join_groups(shingles, shared_shingles, "shingle")
        .groupBy("pool", "doc_id", "n_shingles", "smallest", "members", "part")
        .count()
        .withColumn("from_here", F.sum("count").over(frequency_desc_window))
        .filter(_can_meet_threshold(col("from_here"), similarity))
        .select("pool", "doc_id", "n_shingles", "part")
    )
    release(shared_shingles)
    return prefixes


def _can_meet_threshold(overlap: Column, similarity: SimilarityConfig) -> Column:
    """Check whether this overlap meets the Jaccard threshold against the best-case shingle set in the pool."""
    min_union_size = col("n_shingles") + greatest(col("smallest") - overlap, lit(0))
    return 100 * overlap >= similarity.percent * min_union_size


def _with_probe_blocks(
    probe_docs: DataFrame, pool_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a ``visits`` column listing the other blocks in a document's pool that may contain a match."""
    # Spark also applies this window limit before the shuffle, so no task receives all rows of a frequent shingle.
    ranked_shingles = _explode_shingles(pool_docs, similarity, "block").withColumn(
        "number",
        row_number().over(Window.partitionBy("pool", "shingle").orderBy("doc_id")),
    )
    rare_shingles = (
        ranked_shingles.filter(col("number") <= RARE_HOLDERS + 1)
        .groupBy("pool", "shingle")
        .agg(
            collect_list("doc_id").alias("holders"),
            sort_array(collect_set("block")).alias("held_in"),
        )
        .filter(size("holders") <= RARE_HOLDERS)
    )
    candidate_blocks = (
        rare_shingles.select("pool", explode("holders").alias("doc_id"), "held_in")
        .groupBy("pool", "doc_id")
        .agg(count("*").alias("rare"), flatten(collect_set("held_in")).alias("leads"))
    )
    needs_all_blocks = _can_meet_threshold(
        col("n_shingles") - zeroifnull("rare"), similarity
    )
    probe_blocks = array_except(
        when(needs_all_blocks, _index_range("blocks")).otherwise(col("leads")),
        array("block"),
    )
    return (
        probe_docs.join(candidate_blocks, ["pool", "doc_id"], "left")
        .withColumn("visits", probe_blocks)
        .drop("rare", "leads")
    )


def _link(tiles: DataFrame, similarity: SimilarityConfig, *tile_keys: str) -> DataFrame:
    """Return edges from each ``label`` to its component label per tile. The anchor labels its own component."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")]).combine_chunks()
        half_keys = tile["halves"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
        old_labels = tile["label"].to_numpy()
        anchor = tile["anchor"][0].as_py()
        new_labels = similarity.link(
            tile["text"].chunk(0),
            half_keys,
            old_labels,
            np.count_nonzero(tile["probe"].to_numpy()),
        )
        new_labels[np.isin(new_labels, new_labels[old_labels == anchor])] = anchor
        return pa.table(
            {"pool": tile["pool"], "src": old_labels, "dst": new_labels}
        ).filter(old_labels != new_labels)

    rows = tiles.select(
        "pool", *tile_keys, "anchor", "probe", "label", "halves", "text"
    )
    return checkpoint_to_storage(
        rows.groupBy("pool", *tile_keys).applyInArrow(
            link_tile, "pool bigint, src bigint, dst bigint"
        )
    )


def _with_shared_shingle_count(
    rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a ``shared`` column counting a document's shingles that also occur in another document in its pool."""
    doc_id_ranges = (
        _explode_shingles(rows, similarity)
        .groupBy("pool", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    )
    unshared_counts = (
        doc_id_ranges.filter(col("doc_id") == col("last"))
        .groupBy("pool", "doc_id")
        .count()
    )
    docs_with_counts = rows.join(unshared_counts, ["pool", "doc_id"], "left")
    return docs_with_counts.withColumn(
        "shared", col("n_shingles") - zeroifnull("count")
    ).drop("count")


def _explode_shingles(
    rows: DataFrame, similarity: SimilarityConfig, *columns: str
) -> DataFrame:
    shingle_udf = make_text_udf(
        rows.sparkSession,
        SimilarityConfig.hashed_sets,
        similarity,
        "array<bigint>",
        _SLICE_BYTES,
    )
    return rows.select(
        "pool", "doc_id", *columns, explode_outer(shingle_udf("text")).alias("shingle")
    )


def _aggregate_per_pool(rows: DataFrame, **aggregates: Column) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return rows.groupBy("pool").agg(count("*").alias("members"), *agg_exprs)


def _document_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_WEIGHT


def _blocks_needed(block_shingles: int) -> Column:
    return ceil(F.sum(_document_weight()) / block_shingles).cast("int")


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)

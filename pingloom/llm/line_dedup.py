"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

Texts are split on line feeds. A line's *key* is the line with leading and trailing ASCII whitespace trimmed
and A-Z lowercased. The index stores exact tables of document references and document counts per key, plus
one cuckoo filter per shard containing the repeated keys. Lines are probed against the filters first, so
only the few that match are looked up in the counts. Deleting documents decrements the counts and removes
keys from the filters, so the index always behaves as if it had been rebuilt from its current documents.

A null or empty text counts as one empty line and is returned unchanged. Texts are never truncated. A document
counts once per key, regardless of duplicate lines or rows. Rows with a null ``doc_id`` are not indexed
and keep all their lines. Other columns pass through; ``n_lines`` and ``n_dropped`` are overwritten. Empty input
produces no rows.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from pingloom import files
from pingloom.llm.cuckoo import CuckooFilter, FilterFullError
from pingloom.llm.frames import (
    ascii_lower,
    skew_join_groups,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.workers import distribute_package
from pingloom.operators.joins import salt
from pingloom.session import create_empty_df

# Above this total size, filters stay on the executors and lines are shuffled to them instead of broadcasting.
MAX_BROADCAST_BYTES = 64 << 20
# Number of replicas of each non-broadcast filter. A shard's lines are salted across them.
FILTER_COPIES = 64

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, members bigint, keeper bigint",
    "filters": "shard int, content binary",
}


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings.

    A key of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept
    only in the document with the largest id.
    """

    min_length: int = 20
    min_documents: int = 3
    min_shards: int = 16
    keys_per_shard: int = 1_000_000


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index; :meth:`insert` and :meth:`delete` return a new snapshot.

    ``references`` has one row per key and document. ``counts`` stores each key's document count as
    ``members`` and its largest document id as ``keeper``. Keys are stored as SHA-256 truncated to 128 bits.
    """

    rule: LineDedupRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, rule: LineDedupRule = LineDedupRule()
    ) -> "LineIndex":
        """Build an index from the given documents."""
        empty_index = cls(
            rule,
            rule.min_shards,
            *(
                create_empty_df(docs.sparkSession, schema)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )
        return empty_index.insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        settings = json.loads(
            spark.read.text(files.join(folder, "settings")).first().value
        )
        tables = (
            spark.read.schema(schema).parquet(files.join(folder, name))
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(LineDedupRule(**settings["rule"]), settings["shards"], *tables)

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(files.join(folder, name))
        settings = json.dumps({"rule": asdict(self.rule), "shards": self.shards})
        self.counts.sparkSession.range(1).select(lit(settings)).write.text(
            files.join(folder, "settings")
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Inserts are idempotent; to change a document's text, delete it first."""
        lines = _extract_candidate_lines(docs, self.rule).select(
            "key", col("doc_id").cast("bigint")
        )
        new_refs = checkpoint_to_storage(
            lines.distinct().join(self.references, ["key", "doc_id"], "left_anti")
        )
        return self._updated(
            self.references.union(new_refs),
            self.counts.withColumn("before", col("members")),
            new_refs,
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        doc_ids = docs.select("doc_id").dropna()
        remaining_refs = checkpoint_to_storage(
            self.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id")
        )
        affected_keys = (
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select("key")
            .distinct()
        )
        affected_counts = checkpoint_to_storage(
            self.counts.join(affected_keys, "key", "left_semi")
        )
        # Recount the affected keys from scratch, which also recomputes their ``keeper``.
        reset_counts = affected_counts.selectExpr(
            "key", "0L AS members", "NULL AS keeper", "members AS before"
        )
        unchanged_counts = self.counts.join(
            affected_counts, "key", "left_anti"
        ).withColumn("before", col("members"))
        return self._updated(
            remaining_refs,
            unchanged_counts.union(reset_counts),
            skew_join_groups(remaining_refs, affected_counts, "key"),
        )

    def deduplicate(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``."""
        candidates = checkpoint_to_storage(
            self._pass_filters(
                _extract_candidate_lines(docs, self.rule), max_broadcast_bytes
            )
        )
        repeated_keys = self.counts.filter(col("members") >= self.rule.min_documents)
        lines_to_drop = (
            skew_join_groups(candidates, repeated_keys, "key")
            .filter(col("doc_id") != col("keeper"))
            .groupBy("doc_id", "version")
            .agg(collect_set("number").alias("numbers"))
        )
        rows = docs.select(
            struct("*").alias("row"), "doc_id", xxhash64("text").alias("version")
        )
        joined = rows.join(lines_to_drop, ["doc_id", "version"], "left").select(
            "row",
            _split_lines(col("row.text")).alias("lines"),
            coalesce("numbers", array()).alias("numbers"),
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "numbers")
        deduped_text = array_join(
            transform(retained_indices, lambda index: get("lines", index)), "\n"
        )
        updated_row = (
            col("row")
            .withField(
                "text",
                when(size("numbers") > 0, deduped_text).otherwise(col("row.text")),
            )
            .withField("n_lines", size("lines").cast("bigint"))
            .withField("n_dropped", size("numbers").cast("bigint"))
        )
        return joined.select(updated_row.alias("row")).select("row.*")

    def _updated(
        self, references: DataFrame, counts: DataFrame, uncounted_refs: DataFrame
    ) -> "LineIndex":
        """Merge ``uncounted_refs`` into the counts, and update the filters for keys that crossed the threshold."""
        distribute_package(counts.sparkSession)
        min_documents = self.rule.min_documents
        partial_counts = counts.union(
            uncounted_refs.selectExpr(
                "key", "1L AS members", "doc_id AS keeper", "0L AS before"
            )
        )
        totals, metrics = checkpoint_with_metrics(
            partial_counts.groupBy("key").agg(
                F.sum("members").alias("members"),
                F.max("keeper").alias("keeper"),
                (F.sum("before") >= min_documents).alias("was_in"),
            ),
            repeated=count_if(col("members") >= min_documents),
        )
        num_shards = max(
            self.shards,
            1 << ceil(log2(max(metrics["repeated"] / self.rule.keys_per_shard, 1))),
        )
        keys = _with_hash_and_shard(totals, num_shards).select(
            "shard", "hash", "was_in", (col("members") >= min_documents).alias("is_in")
        )
        reusable_filters = self.filters.filter(lit(num_shards == self.shards))
        filters = (
            keys.filter(col("was_in") | col("is_in"))
            .groupBy("shard")
            .cogroup(reusable_filters.groupBy("shard"))
            .applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        counts = totals.filter(col("members") > 0).drop("was_in")
        return replace(
            self,
            shards=num_shards,
            references=references,
            counts=counts,
            filters=checkpoint_to_storage(filters),
        )

    def _pass_filters(self, lines: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the lines whose key matches its shard's cuckoo filter. May include false positives."""
        distribute_package(lines.sparkSession)
        hashed_lines = _with_hash_and_shard(lines, self.shards)
        if (
            self.filters.agg(F.sum(octet_length("content"))).first()[0] or 0
        ) <= max_broadcast_bytes:
            broadcast_filters = lines.sparkSession.sparkContext.broadcast(
                {shard: bytes(content) for shard, content in self.filters.collect()}
            )
            matches = hashed_lines.mapInArrow(
                lambda batches: (
                    _probe_filters(batch, broadcast_filters.value) for batch in batches
                ),
                hashed_lines.schema,
            )
        else:
            filter_replicas = self.filters.withColumn(
                "copy", explode(sequence(lit(0), lit(FILTER_COPIES - 1)))
            )
            lines_and_filters = hashed_lines.withColumn(
                "copy", salt("doc_id", FILTER_COPIES)
            ).unionByName(filter_replicas, True)
            sorted_rows = lines_and_filters.repartition(
                "shard", "copy"
            ).sortWithinPartitions("shard", col("content").isNull())
            matches = sorted_rows.mapInArrow(
                _probe_sorted_partition, lines_and_filters.schema
            )
        return matches.select(*lines.columns)


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index the documents and remove the lines that are repeated across them."""
    return LineIndex.build(docs, rule).deduplicate(docs)


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _extract_candidate_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``number`` and ``key`` of each sufficiently long line, with its document's text hash as ``version``."""
    versioned_docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("version"), "text"
    )
    lines = versioned_docs.select(
        "doc_id",
        "version",
        posexplode(_split_lines(col("text"))).alias("number", "line"),
    )
    trimmed_lines = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    key = substring(unhex(sha2(ascii_lower(col("line")), 256)), 1, 16)
    meets_min_length = length(left("line", lit(rule.min_length))) >= rule.min_length
    return trimmed_lines.filter(meets_min_length).select(
        "doc_id", "version", "number", key.alias("key")
    )


def _with_hash_and_shard(keys: DataFrame, num_shards: int) -> DataFrame:
    return keys.withColumns({"hash": xxhash64("key"), "shard": salt("key", num_shards)})


def _update_filter(shard: tuple, keys: pa.Table, saved: pa.Table) -> pa.Table:
    """Update a shard's filter incrementally, or build it from the exact keys if it is missing or full."""
    hashes, was_repeated, is_repeated = (
        keys.sort_by("hash")[name].to_numpy() for name in ("hash", "was_in", "is_in")
    )
    if len(saved):
        cuckoo_filter = CuckooFilter(saved["content"][0].as_py())
        cuckoo_filter.delete(hashes[was_repeated & ~is_repeated])
        try:
            cuckoo_filter.insert(hashes[is_repeated & ~was_repeated])
        except FilterFullError:
            cuckoo_filter = CuckooFilter.holding(hashes[is_repeated])
    else:
        cuckoo_filter = CuckooFilter.holding(hashes[is_repeated])
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "content": [bytes(cuckoo_filter)]}
    )


def _probe_filters(lines: pa.RecordBatch, filters: dict[int, bytes]) -> pa.RecordBatch:
    shards = lines["shard"].to_numpy()
    hashes = lines["hash"].to_numpy()
    is_match = np.zeros(len(lines), bool)
    for shard in filters.keys() & np.unique(shards).tolist():
        in_shard = shards == shard
        is_match[in_shard] = CuckooFilter(filters[shard]).contains(hashes[in_shard])
    return lines.filter(is_match)


def _probe_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Probe a partition that is sorted so that each shard's filter precedes its lines."""
    filters = {}
    for batch in batches:
        filter_rows = batch.filter(batch["content"].is_valid())
        previous_filter = dict(list(filters.items())[-1:])
        filters = previous_filter | dict(
            zip(filter_rows["shard"].to_pylist(), filter_rows["content"].to_pylist())
        )
        yield _probe_filters(batch.filter(batch["content"].is_null()), filters)

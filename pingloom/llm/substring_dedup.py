"""Deduplicate long substrings across documents using prefix-partitioned suffix trees.

A word is removed if it falls in a window of ``min_words`` words that also appears in a document with a smaller id.
Texts are tokenized on ASCII whitespace, and words are compared exactly.

The suffix tree of a corpus is too large for one machine, so it is partitioned into subtrees by prefix (Mansour et
al., "ERA", 2011). Prefixes are counted first. A subtree is built only if it can contain a maximal repeat: its
suffixes come from multiple documents and do not all share the same left context. Oversized subtrees are split by
extending their prefix until every partition fits. Subtrees are packed into groups that fit in a task's memory, and
repeats are read from their deep internal nodes. Hashes are only used to partition suffixes; the trees compare words.

A null text has no words, and a text shorter than one window is unchanged. Long texts are never truncated. Rows with
the same id are not deduplicated against each other: each is evaluated on its own text and returned. Rows with a null
id are unchanged and do not affect other rows. Extra columns pass through unless they collide with an output column.
Empty input produces empty output.
"""

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pingloom.llm.frames import (
    skew_join_groups,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.suffix_tree import (
    SAMPLED_SUFFIXES_SCHEMA,
    choose_suffixes,
    find_maximal_repeats,
    compute_stride,
)
from pingloom.llm.words import split_words
from pingloom.llm.workers import make_text_udf
from pingloom.operators.joins import lookup
from pingloom.scratch import release

MIN_WORDS = 50
# Subtrees with more suffixes than this are split by extending their prefix.
SUFFIXES_PER_SUBTREE = 5_000
# Target number of words per group of subtrees.
GROUP_WORDS = 250_000
# In subtrees with at most this many suffixes, each suffix extends to the end of its repeat. Larger subtrees split
# long repeats into overlapping chunks to bound their word count, and deduplicate identical suffixes first.
SMALL_SUBTREE_SIZE = 64
# Broadcast up to this many passages (four integers each) to avoid shuffling the texts for the join.
MAX_BROADCAST_PASSAGES = 1_000_000

# The version is a hash of the text, which distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SUFFIX_COLUMNS = [*_DOCUMENT_KEY, "begin", "start", "end", "prefix", "words"]
_REPEAT_SCHEMA = "doc_id bigint, version bigint, begin int, end int"
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    subtree_suffixes: int = SUFFIXES_PER_SUBTREE,
) -> DataFrame:
    """Return the maximal word spans duplicated from earlier documents as ``doc_id``, ``begin`` and ``end``.

    Word offsets are zero-based, and ``end`` is exclusive.
    """
    return _materialize_passages(docs, min_words, subtree_suffixes)[0].drop("version")


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    subtree_suffixes: int = SUFFIXES_PER_SUBTREE,
) -> DataFrame:
    """Remove repeated passages, adding the original word count ``n_words`` and the removed count ``n_removed``.

    Each word is removed together with its trailing whitespace; all other whitespace is preserved.
    """
    passages, passage_count = _materialize_passages(docs, min_words, subtree_suffixes)
    spans = passages.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(array("begin", "end"))).alias("spans")
    )
    passthrough = struct("*").withField("text", lit("")).alias("row")
    docs_with_spans = _with_document_key(
        docs.select("doc_id", "text", passthrough)
    ).join(
        broadcast(spans) if passage_count <= MAX_BROADCAST_PASSAGES else spans,
        _DOCUMENT_KEY,
        "left",
    )
    deduped = arrow_udf(
        _remove_spans, "struct<text string, n_words bigint, n_removed bigint>"
    )("text", "spans")
    row = col("row").withField("text", coalesce("cut.text", "text"))
    output_row = row.withField("n_words", col("cut.n_words")).withField(
        "n_removed", col("cut.n_removed")
    )
    return (
        docs_with_spans.withColumn("cut", deduped)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "version": xxhash64("text")}
    )


def _materialize_passages(
    docs: DataFrame, min_words: int, subtree_suffixes: int
) -> tuple[DataFrame, int]:
    """Checkpoint the repeated passages and return them with their row count."""
    if min_words < 1 or subtree_suffixes < 1:
        raise ValueError(
            "A window needs at least one word, and a subtree room for one suffix"
        )
    texts = _with_document_key(
        docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    )
    small_limit = min(SMALL_SUBTREE_SIZE, subtree_suffixes)
    suffixes, total_words, max_size = _select_candidate_suffixes(
        texts, min_words, small_limit
    )

    assigned = [suffixes.filter(col("members") <= small_limit).select(*_SUFFIX_COLUMNS)]
    duplicates = []
    checkpoints = [suffixes]
    pending = suffixes.filter(col("members") > small_limit).select(*_SUFFIX_COLUMNS)
    stride = compute_stride(min_words)
    while max_size > small_limit:
        # Identical suffixes share their entire path in the tree, so only the earliest needs to be inserted.
        with_sources = _with_source_documents(pending)
        is_duplicate = col("source_id") < col("doc_id")
        duplicates.append(
            with_sources.filter(is_duplicate).select(*_DOCUMENT_KEY, "begin", "end")
        )
        originals = with_sources.filter(~is_duplicate).select(*_SUFFIX_COLUMNS)
        # Once the prefix spans the whole window, each subtree only contains suffixes from one document.
        is_oversized = (col("count") > subtree_suffixes) & lit(stride > 1)
        sizes, metrics = checkpoint_with_metrics(
            originals.groupBy("prefix").count().filter(is_oversized),
            most=F.max("count"),
        )
        assigned.append(
            lookup(
                originals, sizes, ["prefix"], "doc_id", "left_anti", key_counts=sizes
            )
        )
        oversized = lookup(
            originals, sizes, ["prefix"], "doc_id", "left_semi", key_counts=sizes
        )
        max_size = metrics["most"] or 0
        stride = stride // 2
        pending = _extend_prefixes(oversized, min_words, stride)
        checkpoints += [with_sources, sizes]

    group_id = pmod(xxhash64("prefix"), lit(total_words // GROUP_WORDS + 1))
    tree_repeats = (
        reduce(DataFrame.unionByName, assigned)
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(lambda group: _repeats_of_group(group, min_words), _REPEAT_SCHEMA)
    )
    repeats = reduce(DataFrame.unionByName, duplicates, tree_repeats)
    passages, metrics = checkpoint_with_metrics(
        _merge_overlaps(repeats), rows=count("*")
    )
    release(*checkpoints)
    return passages, metrics["rows"]


def _select_candidate_suffixes(
    texts: DataFrame, min_words: int, small_limit: int
) -> tuple[DataFrame, int, int]:
    """Return the candidate suffixes for maximal repeats, their total word count, and the largest subtree size."""
    sample_udf = make_text_udf(
        texts.sparkSession, choose_suffixes, min_words, SAMPLED_SUFFIXES_SCHEMA
    )
    sampled = checkpoint_to_storage(
        texts.select(*_DOCUMENT_KEY, sample_udf("text").alias("chosen")).select(
            *_DOCUMENT_KEY, inline("chosen")
        )
    )
    same_left_context = (count("before") == count("*")) & (
        F.min("before") == F.max("before")
    )
    subtrees = checkpoint_to_storage(
        sampled.groupBy("prefix")
        .agg(
            count("*").alias("members"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            same_left_context.alias("same_before"),
        )
        .filter("is_shared")
    )

    # If all suffixes in a subtree share the same left context, its repeats extend those of the preceding subtree.
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    is_continuation = col("same_before") & (
        lag("members").over(doc_window) <= small_limit
    )
    first_suffix = F.min(struct("start", "begin", "prefix", "members"))
    suffixes_by_doc = (
        skew_join_groups(sampled.drop("before"), subtrees, "prefix")
        .withColumn("opens", ~is_continuation.eqNullSafe(True))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(first_suffix.withField("end", F.max("end")).alias("suffix"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("suffix").alias("suffix"))
    )
    spans = transform("suffix", lambda suffix: array(suffix["begin"], suffix["end"]))
    with_excerpts = (
        texts.join(suffixes_by_doc, _DOCUMENT_KEY)
        .withColumn(
            "words", arrow_udf(_extract_excerpts, "array<string>")("text", spans)
        )
        .select(*_DOCUMENT_KEY, inline(arrays_zip("suffix", "words")))
        .select(*_DOCUMENT_KEY, "suffix.*", "words")
    )
    suffixes, metrics = checkpoint_with_metrics(
        with_excerpts, words=F.sum(col("end") - col("begin")), most=F.max("members")
    )
    release(sampled, subtrees)
    return suffixes, metrics["words"] or 0, metrics["most"] or 0


def _extend_prefixes(suffixes: DataFrame, min_words: int, stride: int) -> DataFrame:
    """Split each suffix, assigning the first half of its windows to a new suffix ``stride`` words earlier.

    Halving the lead makes every window extend that much further past the suffix start, allowing a longer prefix.
    """
    start, begin, end, words = (
        col(name) for name in ("start", "begin", "end", "words")
    )
    split_suffixes = suffixes.select(
        *_DOCUMENT_KEY,
        split(words, " ").alias("words"),
        begin.alias("origin"),
        "end",
        explode(array(start, start - stride)).alias("start"),
    ).withColumns(
        {
            "begin": greatest("origin", start - stride + 1),
            "end": least(end, start + min_words),
        }
    )
    return split_suffixes.filter(end - begin >= min_words).withColumns(
        {
            "prefix": xxhash64(
                F.slice(words, start - col("origin") + 1, min_words - stride + 1)
            ),
            "words": array_join(
                F.slice(words, begin - col("origin") + 1, end - begin), " "
            ),
        }
    )


def _with_source_documents(suffixes: DataFrame) -> DataFrame:
    """Checkpoint the suffixes with ``source_id``, the earliest document containing the same words.

    ``words`` is set to null for all other documents.
    """
    hashed = suffixes.withColumn("digest", unhex(sha2("words", 256)))
    sources = checkpoint_to_storage(
        hashed.groupBy("digest").agg(
            F.min("doc_id").alias("source_id"), count("*").alias("members")
        )
    )
    source_words = when(col("source_id") == col("doc_id"), col("words"))
    with_sources = checkpoint_to_storage(
        skew_join_groups(hashed, sources, "digest")
        .withColumn("words", source_words)
        .select(*_SUFFIX_COLUMNS, "source_id")
    )
    release(sources)
    return with_sources


def _repeats_of_group(suffixes: pa.Table, min_words: int) -> pa.Table:
    doc_ids, begins, starts = (
        suffixes[name].to_numpy() for name in ("doc_id", "begin", "start")
    )
    repeats = find_maximal_repeats(
        split_words(suffixes["words"].combine_chunks()),
        starts - begins,
        doc_ids,
        min_words,
    )
    return (
        suffixes.select(_DOCUMENT_KEY)
        .take(repeats.suffixes)
        .append_column(
            "begin", pa.array(starts[repeats.suffixes] - repeats.left, pa.int32())
        )
        .append_column(
            "end", pa.array(starts[repeats.suffixes] + repeats.right, pa.int32())
        )
    )


def _merge_overlaps(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeats within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("begin")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("opens", col("begin") > prev_max_end)
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "passage")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .drop("passage")
    )


def _extract_excerpts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extract the words in each span of each text, joined by single spaces."""
    tokenized = (text.as_py().split() for text in texts.cast(pa.large_binary()))
    excerpts = [
        [b" ".join(words[begin:end]) for begin, end in doc_spans]
        for words, doc_spans in zip(tokenized, spans.to_pylist())
    ]
    return pa.array(excerpts, pa.list_(pa.string()))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus its original and removed word counts."""

    def remove_from_text(
        text: bytes, doc_spans: list[list[int]] | None
    ) -> tuple[bytes | None, int, int]:
        if not doc_spans:
            return None, len(text.split()), 0
        words = _WORD_WITH_WHITESPACE.findall(text)
        original_count = len(words)
        for begin, end in reversed(doc_spans):
            del words[begin:end]
        return (
            text.removesuffix(text.lstrip()) + b"".join(words),
            original_count,
            original_count - len(words),
        )

    results = [
        remove_from_text(text.as_py() or b"", doc_spans)
        for text, doc_spans in zip(texts.cast(pa.large_binary()), spans.to_pylist())
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )

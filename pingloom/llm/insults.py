"""Infer toxic words from texts that are labelled only at the document level.

The input is a checkpointed vocabulary: each ``word``, its document frequency in ``clean`` texts, and the list
of ``toxic`` texts containing it. Words are selected by *stem*: a prefix, or the whole word plus a trailing space.
"""

import heapq
from collections import Counter, defaultdict
from math import fsum, inf, log

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    median,
    sequence,
    size,
)

from pingloom.llm.frames import checkpoint_to_storage
from pingloom.scratch import release

MIN_STEM_LENGTH = 3
# A stem is a candidate if it is this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 30
# Minimum weighted number of toxic texts a stem must cover. Each word that covers a text halves that text's weight.
MIN_EVIDENCE = 1.5

# A text needs at least this many words that occur in no clean text to be considered a near-duplicate.
_MAX_EXCLUSIVE_WORDS = 8


def find_insults(
    vocabulary: DataFrame, num_toxic_texts: int, num_clean_texts: int
) -> list[str]:
    """Return the sorted words of the stems selected by a greedy set cover of the toxic texts.

    A stem is also selected if it occurs in more toxic texts than any word would by chance.
    """
    if not num_toxic_texts or not num_clean_texts:
        return []
    clean_weight = MIN_LIFT * num_toxic_texts / num_clean_texts
    words_by_stem = _find_candidate_stems(vocabulary, clean_weight)
    if not words_by_stem:
        return []
    duplicate_counts = _estimate_duplicate_counts(vocabulary)
    significance_threshold = _significance_threshold(vocabulary)
    weights: dict[int, float] = defaultdict(lambda: 1.0)
    selected: dict[str, Row] = {}

    queue = sorted(
        (-inf, -sum(len(row.toxic) for row in words), stem)
        for stem, words in words_by_stem.items()
    )
    while queue:
        neg_upper_bound, neg_toxic_count, stem = heapq.heappop(queue)
        counts = Counter(
            text_id
            for row in words_by_stem[stem]
            if row.word not in selected
            for text_id in row.toxic
        )
        dedup_weights = {
            text_id: 1 / duplicate_counts.get(text_id, 1) for text_id in counts
        }
        coverage = fsum(
            dedup_weights[text_id] * weights[text_id] * (2 - 2 * 0.5**count)
            for text_id, count in counts.items()
        )
        purity = (
            1
            + clean_weight
            * sum(row.clean for row in words_by_stem[stem])
            / neg_toxic_count
        )
        evidence = purity * max(
            coverage,
            fsum(dedup_weights.values()) * MIN_EVIDENCE / significance_threshold,
        )
        if evidence < MIN_EVIDENCE:
            continue
        if evidence < -neg_upper_bound:
            heapq.heappush(queue, (-evidence, neg_toxic_count, stem))
            continue
        for text_id, count in counts.items():
            weights[text_id] *= 0.5**count
        selected |= {row.word: row for row in words_by_stem[stem]}
    return sorted(
        word
        for word, row in selected.items()
        if len(row.toxic) > clean_weight * row.clean
    )


def _find_candidate_stems(
    vocabulary: DataFrame, clean_weight: float
) -> dict[str, list[Row]]:
    """Map each candidate stem to the vocabulary rows of its words."""
    padded_word = concat("word", lit(" "))
    lengths = sequence(
        least(lit(MIN_STEM_LENGTH), length(padded_word)), length(padded_word)
    )
    stemmed = vocabulary.withColumn("length", explode(lengths)).withColumn(
        "stem", left(padded_word, "length")
    )
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum(size("toxic")).alias("uses")
    )
    candidates = checkpoint_to_storage(
        stem_counts.filter(
            col("uses") - clean_weight * col("clean") >= MIN_EVIDENCE
        ).select("stem")
    )
    words = (
        stemmed.join(candidates, "stem", "left_semi")
        .groupBy("word", "clean", "toxic")
        .agg(collect_list("stem").alias("stems"))
    )
    words_by_stem = defaultdict(list)
    for row in words.collect():
        for stem in row.stems:
            words_by_stem[stem].append(row)
    release(candidates)
    return words_by_stem


def _estimate_duplicate_counts(vocabulary: DataFrame) -> dict[int, float]:
    """Estimate each toxic text's near-duplicate count as the median document frequency of its toxic-only words."""
    toxic_only_words = vocabulary.filter(col("clean") == 0).select(
        size("toxic").alias("spread"), explode("toxic").alias("text")
    )
    medians = toxic_only_words.groupBy("text").agg(
        median("spread").alias("copies"), F.count("*").alias("words")
    )
    return dict(
        medians.filter(col("words") >= _MAX_EXCLUSIVE_WORDS)
        .select("text", "copies")
        .collect()
    )


def _significance_threshold(vocabulary: DataFrame) -> float:
    """Return the document frequency at which no word is likely to occur only in toxic texts by chance."""
    toxic_count = size("toxic")
    clean_count = col("clean")
    num_words, toxic_total, clean_total = vocabulary.agg(
        count_if(toxic_count + clean_count > 2), F.sum(toxic_count), F.sum(clean_count)
    ).first()
    return log(num_words + 2) / log(1.01 + clean_total / toxic_total)

"""Language identification for mixed-language texts.

A word's script rules out the languages that do not use it. The remaining languages score the word by naive Bayes
over its character n-grams. Viterbi decoding with a penalty per language switch then labels every word, producing
spans. The language with the most letters is the prediction. If a text starts and ends in the same language,
the other languages can be downweighted as quotations.

Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if the model
has no languages. A text in a script that no language uses gets the first language with score 0.
Ties go to the language that sorts first. Rows are classified independently and without truncation, so duplicate
rows and null ids pass through. Output columns overwrite input columns of the same name. Empty input gives no rows.
"""

import logging
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from pingloom.llm.frames import sample_per_class
from pingloom.llm.words import (
    TokenizedTexts,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from pingloom.llm.workers import (
    BATCH_BYTES,
    distribute_package,
    iter_text_batches,
    make_text_udf,
)

UNDETERMINED = "und"
# The code point ranges of each script. Letters outside them are grouped into one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# A language uses a script if at least this fraction of its letters belongs to it.
MIN_SCRIPT_SHARE = 0.01
# A quotation weight for corpora that label a text by its author's language, regardless of how much it quotes.
AUTHOR_LANGUAGE_THRESHOLD = 0.25
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2**BUCKET_BITS buckets, so a model takes half a megabyte per language.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
_NO_LETTER, _OTHER_SCRIPT = 0, len(SCRIPTS) + 1
_NUM_FEATURES = _NUM_BUCKETS + _OTHER_SCRIPT + 1
_EXCLUDED_LOG_PROB = np.float32(-1e4)
# Chunk size for scoring distinct words and decoding Viterbi steps. Bounds memory use on very long texts.
_AT_ONCE = 16_384
_SPAN_SCHEMA = "struct<lang: string, first_word: bigint, words: bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket in each language, and the languages that use each script."""

    languages: list[str]
    gram_scores: np.ndarray
    writers: np.ndarray
    switch_penalty: float
    quotation_weight: float

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score and spans of each text."""
        words = split_words(texts)
        vocab_chunks = (
            words.vocabulary[i : i + _AT_ONCE]
            for i in range(0, len(words.vocabulary) or 1, _AT_ONCE)
        )
        scores, letter_counts, known_letter_counts = map(
            np.concatenate, zip(*map(self._score_words, vocab_chunks))
        )
        labels = viterbi(scores, words, self.switch_penalty)
        text_ids = words.owners
        starts = np.flatnonzero(
            (np.diff(labels, prepend=-1) != 0) | (np.diff(text_ids, prepend=-1) != 0)
        )
        span_text_ids = text_ids[starts]
        span_labels = labels[starts]

        def sum_by_label(values: np.ndarray) -> np.ndarray:
            totals = np.zeros((len(texts), len(self.languages)))
            np.add.at(
                totals,
                (span_text_ids, span_labels),
                np.add.reduceat(values[words.codes], starts, dtype=float),
            )
            return totals

        weights = self._language_weights(labels, words)
        known_letters = sum_by_label(known_letter_counts) * weights
        total_letters = (sum_by_label(letter_counts) * weights).sum(axis=1)
        best_idx = (np.arange(len(texts)), known_letters.argmax(axis=1))
        log_likelihoods = np.column_stack(
            [sum_by_label(column)[best_idx] for column in scores.T]
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        score = (
            known_letters[best_idx]
            / np.where(total_letters > 0, total_letters, 1)
            * odds[best_idx]
            / odds.sum(axis=1)
        )

        names = pa.array([*self.languages, UNDETERMINED])
        spans = pa.StructArray.from_arrays(
            [
                names.take(span_labels),
                starts - words.offsets[span_text_ids],
                np.diff(starts, append=len(labels)),
            ],
            ["lang", "first_word", "words"],
        ).filter(total_letters[span_text_ids] > 0)
        span_counts = np.bincount(span_text_ids, minlength=len(texts)) * (
            total_letters > 0
        )
        return pa.StructArray.from_arrays(
            [
                names.take(
                    np.where(total_letters > 0, best_idx[1], len(self.languages))
                ),
                score,
                pa.ListArray.from_arrays(
                    lengths_to_offsets(span_counts).astype(np.int32), spans
                ),
            ],
            ["lang_pred", "score", "spans"],
        )

    def _language_weights(
        self, labels: np.ndarray, words: TokenizedTexts
    ) -> np.ndarray:
        """Return the letter weight for each text and language, applying ``quotation_weight`` to quoted languages."""
        non_empty = np.flatnonzero(words.counts)
        first_labels = labels[words.offsets[non_empty]]
        last_labels = labels[words.offsets[non_empty + 1] - 1]
        matching_ends = non_empty[first_labels == last_labels]
        weights = np.ones((len(words.counts), len(self.languages)))
        weights[matching_ends] = self.quotation_weight
        weights[matching_ends, first_labels[first_labels == last_labels]] = 1
        return weights

    def _score_words(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's per-language scores, letter count and known-letter count.

        The known-letter count is the letter count, or 0 if no language uses the word's script.
        """
        characters, scripts, offsets = _encode_characters(vocabulary)
        starts = offsets[:-1]
        position_scores = np.zeros((len(characters), len(self.languages)), np.float32)
        for buckets in _ngram_buckets(characters):
            position_scores[: len(buckets)] += self.gram_scores.take(buckets, axis=0)
        scores = np.add.reduceat(position_scores, starts) / MAX_NGRAM_LENGTH
        candidates = self.writers[np.maximum.reduceat(scripts, starts)]
        is_known = candidates.any(axis=1)
        letter_counts = np.add.reduceat(scripts != _NO_LETTER, starts, dtype=np.int32)
        return (
            np.where(candidates, scores, _EXCLUDED_LOG_PROB) * is_known[:, None],
            letter_counts,
            letter_counts * is_known,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 5_000,
    switch_penalty: float = 12.0,
    quotation_weight: float = 1.0,
) -> LanguageModel:
    """Train on rows with non-null ``text`` and ``lang``, sampling about ``texts_per_language`` texts per language.

    ``switch_penalty`` is the log-likelihood cost of switching language between two words.
    ``quotation_weight`` is the weight of each letter in a quotation and must be positive.
    """
    distribute_package(labelled_docs.sparkSession)
    training_docs = labelled_docs.select("lang", "text").filter(
        col("lang") != UNDETERMINED
    )
    if training_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    sample = (
        sample_per_class(training_docs, "lang", texts_per_language, chosen_by="text")
        .dropna()
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        _count_features, "lang string, feature bigint, uses double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["feature"].to_numpy(), language_indices] = totals["uses"].to_numpy()
    ngram_counts = counts[:_NUM_BUCKETS]
    script_counts = counts[_NUM_BUCKETS:]
    ngram_counts[0] = script_counts[_NO_LETTER] = 0
    # Smooth all languages by the same amount so unseen n-grams do not favour the one with the least training data.
    ngram_scores = np.log(
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
        + 0.1 / max(ngram_counts.sum(), 1)
    )
    uses_script = script_counts >= np.maximum(
        MIN_SCRIPT_SHARE * script_counts.sum(axis=0), 1
    )
    return LanguageModel(
        languages,
        ngram_scores.astype(np.float32),
        uses_script,
        switch_penalty,
        quotation_weight,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` for each ``text``.

    The score is the weighted fraction of letters in spans of the predicted language, times the probability
    that those spans are in that language. Spans use zero-based word positions, splitting on ASCII whitespace.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that are predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. An empty model cannot filter by language: this logs
    a warning and keeps every text containing a letter, or raises ``ValueError`` if ``languages`` is given.
    """
    if not model.languages:
        if languages is not None:
            raise ValueError(
                "No text is labelled with a language, so none can be chosen by it"
            )
        logging.getLogger(__name__).warning(
            "No text is labelled with a language; keeping all that have a letter"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def viterbi(scores: np.ndarray, words: TokenizedTexts, penalty: float) -> np.ndarray:
    """Return each word's label on its text's best path, given per-label scores for each distinct word.

    Texts are decoded together, one word per step, sorted longest first so that the active ones form a prefix.
    Scores are held for one chunk of steps at a time; earlier steps keep a one-bit backpointer per word and label.
    """
    order = np.argsort(-words.counts)
    starts = words.offsets[order]
    lengths = words.counts[order]
    num_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(num_active).tolist()
    word_indices = starts[
        concat_ranges(np.zeros(len(num_active), np.int64), num_active)
    ] + np.repeat(np.arange(len(num_active)), num_active)
    chunks = [
        range(len(num_active))[i : i + _AT_ONCE]
        for i in range(0, len(num_active), _AT_ONCE)
    ]

    path = np.empty(len(word_indices), np.int16)
    packed_stay_masks = []
    emission_scores = np.ascontiguousarray(scores.T)
    prev_scores = np.zeros((scores.shape[1], len(order)), scores.dtype)
    for chunk in chunks:
        chunk_slice = slice(step_offsets[chunk.start], step_offsets[chunk.stop])
        # Score of the best path ending in each label, relative to the best path overall.
        relative_scores = emission_scores.take(
            words.codes[word_indices[chunk_slice]], axis=1
        )
        for step in chunk:
            step_scores = relative_scores[
                :,
                step_offsets[step]
                - chunk_slice.start : step_offsets[step + 1]
                - chunk_slice.start,
            ]
            step_scores += np.maximum(prev_scores[:, : step_scores.shape[1]], -penalty)
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        path[chunk_slice] = relative_scores.argmax(axis=0)
        packed_stay_masks.append(np.packbits(relative_scores >= -penalty, axis=1))

    next_labels = path[:0]
    for chunk in reversed(chunks):
        stay_mask = np.unpackbits(packed_stay_masks.pop(), axis=1).view(bool)
        chunk_offset = step_offsets[chunk.start]
        columns = np.arange(stay_mask.shape[1])
        for step in reversed(chunk):
            step_labels = path[step_offsets[step] : step_offsets[step + 1]]
            offset = step_offsets[step] - chunk_offset
            np.copyto(
                step_labels[: len(next_labels)],
                next_labels,
                where=stay_mask[
                    next_labels, columns[offset : offset + len(next_labels)]
                ],
            )
            next_labels = step_labels
    labels = np.empty_like(path)
    labels[word_indices] = path
    return labels


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return_type = (
        f"struct<lang_pred: string, score: double, spans: array<{_SPAN_SCHEMA}>>"
    )
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(return_type)
    batch_bytes = 4 * BATCH_BYTES // max(len(model.languages), 4)
    return make_text_udf(
        docs.sparkSession, LanguageModel.identify, model, return_type, batch_bytes
    )("text")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language in a partition. Script feature ids follow the bucket ids."""
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in batches:
        for language in batch["lang"].unique():
            feature_counts = counts[language.as_py()]
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language)), BATCH_BYTES
            ):
                words = split_words(texts)
                characters, scripts, offsets = _encode_characters(words.vocabulary)
                frequencies = np.repeat(
                    np.bincount(words.codes, minlength=len(words.vocabulary)),
                    np.diff(offsets),
                )
                feature_counts[_NUM_BUCKETS:] += np.bincount(
                    scripts, frequencies, _NUM_FEATURES - _NUM_BUCKETS
                )
                for buckets in _ngram_buckets(characters):
                    feature_counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, frequencies[: len(buckets)], _NUM_BUCKETS
                    )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "uses": feature_counts[feature_ids],
            }
        )


def _encode_characters(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' lowercase code points (0 for non-letters), each character's script id, and word offsets."""
    characters, offsets = to_code_points(pc.utf8_lower(vocabulary))
    scripts = _build_script_lookup()[characters]
    return characters * (scripts != _NO_LETTER), scripts, offsets


def _ngram_buckets(characters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hash bucket of the n-gram at each position.

    The bucket is 0 unless the n-gram consists of letters, optionally with a word boundary at either end.
    """
    is_letter = characters != 0
    hashes = np.ones(len(characters), np.uint32)
    is_valid = is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        last_chars = characters[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
        if length == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            is_valid = is_valid[: len(last_chars)] & is_letter[length - 2 : -1]
        yield (hashes >> np.uint32(32 - BUCKET_BITS)) * is_valid


@cache
def _build_script_lookup() -> np.ndarray:
    scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script
    return scripts * np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )

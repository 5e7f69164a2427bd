"""Score toxicity with string-kernel support vector machines (SVMs) that are robust to obfuscated words and phrases.

A text is scored by its most toxic words and its most toxic sentence, with one SVM for each. The word classifier uses
a character subsequence kernel, which tolerates inserted letters. Normalisation strips non-letters from words and joins
spaced-out letters, which handles ``i.d.i.o.t`` and ``i d i o t``. The sentence classifier uses a word subsequence
kernel and learns from labelled sentences to detect toxic phrases made of benign words, even with words inserted.
Logistic calibration on the labels converts the top margins to probabilities, and the higher of the two is the score.

Labels apply to whole texts rather than words or sentences, so training uses multiple-instance learning: every instance
in a clean text is a negative example. The positive words are those whose stems explain the toxic labels, and the
positive sentence of a toxic text is the one that the current model scores highest.

Null texts and texts without letters score 0, as do all texts if no classifier could be trained. Each row is scored
independently and without truncation, so duplicate rows and null ids pass through. If words tie, the first is reported.
Input columns that collide with an output column are overwritten. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from pingloom.llm.frames import (
    deterministic_uniform,
    sample_per_class,
    checkpoint_to_storage,
    checkpoint_with_metrics,
)
from pingloom.llm.insults import find_insults
from pingloom.llm.sentences import (
    Sentences,
    split_normalised_sentences,
    normalise_words,
)
from pingloom.llm.string_kernel import (
    KernelMachine,
    NystromFeatureMap,
    word_subsequences,
)
from pingloom.llm.words import TokenizedTexts, deduplicate_pairs
from pingloom.llm.workers import (
    BATCH_BYTES,
    distribute_package,
    iter_text_batches,
    make_text_udf,
)
from pingloom.scratch import release

_MINING_PASSES = 2
_POSITIVE_COST, _NEGATIVE_COST = 20.0, 2.0
_SENTENCE_COST = 0.3
# Fraction of texts held out to calibrate the sentence classifier, and the minimum sample size for a holdout split.
_CALIBRATION_SHARE, _ENOUGH_TEXTS = 0.3, 200
_POOLED_WORDS = 3
_SCORE_SCHEMA = "struct<score: double, worst_word: string>"
_SENTENCE_MARGIN_SCHEMA = "struct<margin: double, sentence: string>"


@dataclass(frozen=True)
class CalibratedClassifier:
    """An SVM with logistic regression weights over a text's top margins. The last weight is the intercept."""

    machine: KernelMachine
    pooling: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given one row of margins per text."""
        return 1 / (1 + np.exp(-margins @ self.pooling[:-1] - self.pooling[-1]))

    def can_decide(self) -> bool:
        """Return whether the minimum margins are classified as clean and the maximum margins as toxic."""
        low_prob, high_prob = self.probabilities(
            np.outer([-1, 1], np.ones(len(self.pooling) - 1))
        )
        return low_prob < 0.5 <= high_prob


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level and sentence-level classifiers. Each is None if it could not be trained."""

    of_words: CalibratedClassifier | None
    of_sentences: CalibratedClassifier | None = None

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and, if there is a word classifier, its most toxic word."""
        sentences = split_normalised_sentences(texts)
        scores = np.zeros(len(texts))
        top_words = pa.nulls(len(texts), pa.string())
        if self.of_words:
            margins, top_words = _find_most_toxic_words(
                self.of_words.machine, sentences.words
            )
            scores = self.of_words.probabilities(margins)
        if self.of_sentences:
            margins, _ = _find_most_toxic_sentences(
                self.of_sentences.machine, sentences
            )
            scores = np.maximum(
                scores, self.of_sentences.probabilities(margins[:, None])
            )
        return pa.StructArray.from_arrays(
            [scores * (sentences.words.counts > 0), top_words], ["score", "worst_word"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 8_000,
    examples_per_pass: int = 2_000,
    word_landmarks: int = 640,
    sentence_landmarks: int = 256,
) -> ToxicityModel | None:
    """Train on the texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``. Return None if no classifier fits.

    About ``texts_per_label`` texts are sampled per class. Each SVM is trained in three passes with the given number
    of Nyström landmarks. In each pass, Spark mines ``examples_per_pass`` hard negatives (the clean words hardest to
    distinguish from the insults) and the same number of sentences per class.
    """
    distribute_package(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = sample_per_class(
        valid_labels, "toxic", texts_per_label, chosen_by="doc_id"
    ).distinct()
    sample = checkpoint_to_storage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .dropna()
        .distinct()
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    word_classifier = _fit_word_classifier(
        sample, class_counts, word_landmarks, examples_per_pass
    )
    is_holdout = deterministic_uniform("text") < _CALIBRATION_SHARE
    can_split = sum(class_counts.values()) >= _ENOUGH_TEXTS
    splits = (
        (sample.filter(~is_holdout), sample.filter(is_holdout))
        if can_split
        else (sample, sample)
    )
    sentence_classifier = _fit_sentence_classifier(
        *splits, word_classifier, sentence_landmarks, examples_per_pass
    )
    release(sample)
    return (
        ToxicityModel(word_classifier, sentence_classifier)
        if word_classifier or sentence_classifier
        else None
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``worst_word``, its most toxic word."""
    if model is None:
        prediction = struct(lit(0.0), lit(None)).cast(_SCORE_SCHEMA)
    else:
        prediction = make_text_udf(
            docs.sparkSession, ToxicityModel.score, model, _SCORE_SCHEMA
        )("text")
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "worst_word")}
    )


def _fit_word_classifier(
    sample: DataFrame, texts: dict[bool, int], n_landmarks: int, examples_per_pass: int
) -> CalibratedClassifier | None:
    word_counts = sample.select(
        "text", when(col("toxic"), xxhash64("text")).alias("toxic_text")
    ).mapInArrow(_count_words, "word string, toxic_text bigint, texts bigint")
    clean_count = F.sum(when(col("toxic_text").isNull(), col("texts")).otherwise(0))
    vocabulary = checkpoint_to_storage(
        word_counts.groupBy("word").agg(
            clean_count.alias("clean"), collect_list("toxic_text").alias("toxic")
        )
    )
    classifier = None
    if insults := find_insults(vocabulary, texts.get(True, 0), texts.get(False, 0)):
        machine = _train_on_words(
            insults, vocabulary.filter(col("clean") > 0), n_landmarks, examples_per_pass
        )
        margins_udf = make_text_udf(
            sample.sparkSession, _greatest_margins, machine, "array<double>"
        )
        classifier = _calibrate(machine, sample.select(margins_udf("text"), "toxic"))
    release(vocabulary)
    return classifier


def _fit_sentence_classifier(
    train: DataFrame,
    holdout: DataFrame,
    word_classifier: CalibratedClassifier | None,
    n_landmarks: int,
    examples_per_pass: int,
) -> CalibratedClassifier | None:
    """Train the sentence SVM and calibrate it on holdout texts that the word classifier does not flag.

    Calibration uses separate texts because the SVM overfits its training sentences.
    """
    word_scores = score_toxicity(
        holdout, word_classifier and ToxicityModel(word_classifier)
    )
    unflagged, metrics = checkpoint_with_metrics(
        word_scores.filter(col("score") < 0.5), toxic=count_if("toxic")
    )
    classifier = None
    if metrics["toxic"] and (
        machine := _train_on_sentences(train, n_landmarks, examples_per_pass)
    ):
        top_sentence_udf = make_text_udf(
            train.sparkSession, _worst_sentence, machine, _SENTENCE_MARGIN_SCHEMA
        )
        classifier = _calibrate(
            machine,
            unflagged.select(array(top_sentence_udf("text")["margin"]), "toxic"),
        )
    release(unflagged)
    return classifier if classifier and classifier.can_decide() else None


def _calibrate(
    machine: KernelMachine, margins_and_labels: DataFrame
) -> CalibratedClassifier:
    margins, labels = zip(*sorted(margins_and_labels.collect()))
    return CalibratedClassifier(
        machine, _fit_pooling(np.array(margins), np.array(labels))
    )


def _train_on_sentences(
    texts: DataFrame, n_landmarks: int, examples_per_pass: int
) -> KernelMachine | None:
    """Train on all sentences of the shortest texts, then retrain on each text's highest-scoring sentence.

    Short texts come first because their labels are the most informative about individual sentences.
    """
    sentences_udf = make_text_udf(
        texts.sparkSession, _every_sentence, None, "array<string>"
    )
    candidates = texts.select("toxic", sentences_udf("text").alias("all")).select(
        "toxic", (-size("all")).alias("margin"), explode("all").alias("sentence")
    )
    negatives, machine = [], None
    for _ in range(1 + _MINING_PASSES):
        checkpointed = checkpoint_to_storage(candidates.dropna())
        ranked = checkpointed.orderBy(desc("margin"), xxhash64("sentence"))
        positives, hard_negatives = (
            [
                row.sentence
                for row in ranked.filter(col("toxic") == label)
                .limit(examples_per_pass)
                .collect()
            ]
            for label in (True, False)
        )
        release(checkpointed)
        negatives = list(dict.fromkeys(hard_negatives + negatives))
        if not positives or not negatives:
            return None
        class_landmarks = [
            examples[:: ceil(2 * len(examples) / n_landmarks)]
            for examples in (sorted(set(positives)), negatives)
        ]
        is_positive = np.arange(len(positives) + len(negatives)) < len(positives)
        machine = NystromFeatureMap(
            pa.array(class_landmarks[0] + class_landmarks[1]), word_subsequences
        ).fit(
            pa.array(positives + negatives),
            is_positive,
            np.full(len(is_positive), _SENTENCE_COST),
        )
        top_sentence_udf = make_text_udf(
            texts.sparkSession, _worst_sentence, machine, _SENTENCE_MARGIN_SCHEMA
        )
        candidates = texts.select("toxic", inline(array(top_sentence_udf("text"))))
    return machine


def _every_sentence(_: None, texts: pa.Array) -> pa.Array:
    sentences = split_normalised_sentences(texts)
    sentence_texts = sentences.spelled(np.arange(len(sentences.starts)))
    return pa.ListArray.from_arrays(sentences.offsets.astype(np.int32), sentence_texts)


def _worst_sentence(machine: KernelMachine, texts: pa.Array) -> pa.Array:
    sentences = split_normalised_sentences(texts)
    margins, top_indices = _find_most_toxic_sentences(machine, sentences)
    has_words = sentences.words.counts > 0
    sentence_texts = sentences.spelled(top_indices).take(
        pa.array(np.cumsum(has_words) - 1, mask=~has_words)
    )
    return pa.StructArray.from_arrays([margins, sentence_texts], ["margin", "sentence"])


def _find_most_toxic_sentences(
    machine: KernelMachine, sentences: Sentences
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum margin, clipped to [-1, 1], and the first argmax sentence of each text with words."""
    margins = machine.sentence_margins(
        sentences.words.hashes(), sentences.starts, sentences.ends
    )
    counts = np.diff(sentences.offsets)
    max_margins = np.full(len(counts), -1.0)
    starts = sentences.offsets[:-1][counts > 0]
    max_margins[counts > 0] = np.maximum.reduceat(margins, starts)
    max_indices = np.flatnonzero(margins == np.repeat(max_margins, counts))
    return max_margins.clip(-1, 1), max_indices[np.searchsorted(max_indices, starts)]


def _find_most_toxic_words(
    machine: KernelMachine, words: TokenizedTexts
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's top margins in descending order, clipped to [-1, 1], and its highest-scoring word."""
    margins = machine.margins(words.vocabulary)[words.codes]
    has_words = words.counts > 0
    starts = words.offsets[:-1][has_words]
    top_margins = np.full((len(has_words), _POOLED_WORDS), -1.0)
    codes = np.zeros((len(has_words), _POOLED_WORDS), np.int32)
    for rank in range(_POOLED_WORDS):
        top_margins[has_words, rank] = np.maximum.reduceat(margins, starts)
        max_indices = np.flatnonzero(
            margins == np.repeat(top_margins[:, rank], words.counts)
        )
        top_indices = max_indices[np.searchsorted(max_indices, starts)]
        codes[has_words, rank], margins[top_indices] = words.codes[top_indices], -np.inf
    return top_margins.clip(-1, 1), words.vocabulary.take(
        pa.array(codes[:, 0], mask=~has_words)
    )


def _greatest_margins(machine: KernelMachine, texts: pa.Array) -> pa.Array:
    return pa.array(_find_most_toxic_words(machine, normalise_words(texts))[0].tolist())


def _fit_pooling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty using Newton's method."""
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - ridge @ weights
        )
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words of each toxic text and per-batch document frequencies of words in clean texts."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(batch["text"], BATCH_BYTES):
            words = normalise_words(texts)
            text_indices, codes = deduplicate_pairs(words.owners, words.codes)
            occurrences = pa.table(
                {
                    "word": words.vocabulary.take(codes),
                    "toxic_text": batch["toxic_text"].take(row_offset + text_indices),
                }
            )
            counts = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "texts"}).to_batches()
            row_offset += len(texts)


def _train_on_words(
    insults: list[str], clean_words: DataFrame, n_landmarks: int, examples_per_pass: int
) -> KernelMachine:
    """Train with the most frequent clean words as negatives, then retrain with hard negative mining."""
    insult_landmarks = insults[:: ceil(2 * len(insults) / n_landmarks)]
    negatives = []
    difficulty = col("clean")
    positives = set(insults)
    for _ in range(1 + _MINING_PASSES):
        ranked = clean_words.select("word", difficulty.alias("difficulty")).orderBy(
            desc("difficulty"), "word"
        )
        hard_negatives = [
            row.word
            for row in ranked.limit(examples_per_pass).collect()
            if row.word not in positives
        ]
        negatives = list(dict.fromkeys(hard_negatives + negatives))
        is_positive = np.arange(len(insults) + len(negatives)) < len(insults)
        machine = NystromFeatureMap(
            pa.array((insult_landmarks + negatives)[:n_landmarks])
        ).fit(
            pa.array(insults + negatives),
            is_positive,
            np.where(is_positive, _POSITIVE_COST, _NEGATIVE_COST),
        )
        difficulty = make_text_udf(
            clean_words.sparkSession, _word_margins, machine, "double"
        )("word")
    return machine


def _word_margins(machine: KernelMachine, words: pa.Array) -> pa.Array:
    return pa.array(machine.margins(words))

"""Test the string kernel and toxicity scoring. The sentences, including the offensive ones, are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from pingloom.llm.queries import document_toxicity
from pingloom.llm.sentences import split_normalised_sentences, normalise_words
from pingloom.llm.string_kernel import (
    DECAY_PER_GAP,
    MAX_GAPS,
    NystromFeatureMap,
    word_subsequences,
)
from pingloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)
from tests.made_up import read_table_rows

SENTENCE_TEMPLATES = [
    "you are such a {}",
    "what a {} you are",
    "that {} wrote this post",
    "only a {} would say so",
    "hello, {}!",
]
INSULTS = ["idiot", "moron", "imbecile", "halfwit"]
NEUTRAL = "friend teacher pilot patriot morning baron mobile halfway idea neighbour student witness".split()


def subsequence_weights(word):
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (gaps := indices[2] - indices[0] - 2) <= MAX_GAPS:
            weights["".join(padded[i] for i in indices)] += DECAY_PER_GAP**gaps
    return Counter(
        {key: weight / math.hypot(*weights.values()) for key, weight in weights.items()}
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (template.format(word), int(word in INSULTS))
        for template, word in product(SENTENCE_TEMPLATES, INSULTS + NEUTRAL)
    ]
    sentences += [(None, 1), ("", 0), ("unlabelled idiot", None), (prose(1, 300), 0)]
    labels = [
        *((doc_id, toxic) for doc_id, (_, toxic) in enumerate(sentences)),
        (None, 1),
        (0, 1),
    ]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, [text for text, _ in sentences])),
        add_conflicting_columns(make_labels_df(spark, labels)),
    )


def test_kernel_sums_over_shared_subsequences():
    words = ["idiot", "iddiot", "aaaaaa", "a", "schön", "abababababab"]
    weights = list(map(subsequence_weights, words))
    expected = [
        [sum(left[key] * right[key] for key in left) for right in weights]
        for left in weights
    ]
    assert NystromFeatureMap(pa.array(words)).kernel(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_normalisation_deobfuscates_words_and_chunks_long_words_losslessly():
    words = normalise_words(
        pa.array(["Y.o-u 42 f o o l", "a b", "c d", "x" * 24 + "end"])
    )
    assert words.vocabulary.take(words.codes).to_pylist() == [
        *("you", "fool", "o", "o", "l", "a", "b", "c", "d", "x" * 24, "x" * 12 + "end")
    ]
    assert words.counts.tolist() == [5, 2, 2, 2]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    toxic = [
        "you I.D.I.O.T",
        "such an i d i o t",
        "what an idiiot",
        "mo-ron!",
        "morxon",
        "imbeecile",
        "hallfwitt",
    ]
    benign = [
        "good morning, my friend",
        "a patriot with an idea",
        "nothing that was ever seen",
        "more iron",
    ]
    scores = [
        row.score
        for row in score_toxicity(documents(spark, toxic + benign), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        benign
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (None, "friend " * 100_000 + "moron"),
        (2, ""),
    ]
    actual = score_toxicity(
        add_conflicting_columns(make_docs_with_ids(spark, rows)), model
    ).collect()
    assert [(row.doc_id, round(row.score), row.worst_word) for row in actual] == [
        *((1, 0, None), (2, 0, None), (3, 0, None), (None, 1, "moron"), (2, 0, None))
    ]
    assert score_toxicity(documents(spark, [None]), model).collect() == [
        (0, None, 0.0, None)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    docs = documents(spark, ["you idiot", "an idiot"])
    assert [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, make_labels_df(spark, labels))
        ).collect()
    ] == [0, 0]


def test_held_out_accuracy(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row for row in read_table_rows(large_sample_dir, "labels")}
    actual = document_toxicity(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([label["toxic"] == predicted for label, predicted in outcomes]) >= 0.985
    )
    assert (
        np.mean([label["toxic"] for label, predicted in outcomes if predicted]) >= 0.95
    )
    # Recall excludes low-quality toxic documents because a third of them are truncated before their first insult.
    assert (
        np.mean(
            [
                predicted
                for label, predicted in outcomes
                if label["toxic"] and label["quality"]
            ]
        )
        >= 0.95
    )


def test_splits_on_punctuation_and_chunks_long_sentences_losslessly():
    long_sentence = [f"w{letter}" for letter in "abcdefghijklm"]
    sentences = split_normalised_sentences(
        pa.array(["One two. 3! Four?", "", " ".join(long_sentence)])
    )
    chunks = map(" ".join, (long_sentence[:12], long_sentence[6:]))
    assert sentences.spelled(np.arange(4)).to_pylist() == ["one two", "four", *chunks]
    assert sentences.offsets.tolist() == [0, 2, 2, 4]


def test_nystrom_matches_exact_svm_when_all_sentences_are_landmarks():
    def extract_features(sentence):
        words, weights = sentence.split(), Counter()
        for indices in (
            combo
            for length in (1, 2, 3)
            for combo in combinations(range(len(words)), length)
        ):
            if (span := indices[-1] - indices[0] + 1) <= 4:
                weights[tuple(words[i] for i in indices)] += DECAY_PER_GAP ** (
                    span - len(indices)
                )
        return weights

    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("you are not trash the go".split(), k=rng.randint(1, 7)))
        for _ in range(40)
    ]
    labels = np.array(
        [1 if "are trash" in text or "go" in text else -1 for text in texts[:30]]
    )
    features = list(map(extract_features, texts))
    kernel = 1 + np.array(
        [[sum(x[key] * y[key] for key in x) for y in features[:30]] for x in features]
    )
    # Coordinate ascent on the dual of the squared hinge loss, with a cost of 1.
    duals = np.zeros(30)
    for i in [*range(30)] * 500:
        gradient = 1 - labels[i] * kernel[i] @ (duals * labels) - duals[i]
        duals[i] = max(duals[i] + gradient / (kernel[i, i] + 1), 0)
    svm = NystromFeatureMap(pa.array(texts[:30]), word_subsequences).fit(
        pa.array(texts[:30]), labels > 0, np.ones(30)
    )
    sentences = split_normalised_sentences(pa.array(texts))
    margins = svm.sentence_margins(
        sentences.words.hashes(), sentences.starts, sentences.ends
    )
    assert margins == pytest.approx(kernel @ (duals * labels), abs=1e-3)


@pytest.mark.parametrize("other_sentences", [0, 3])
def test_learns_toxic_phrases_made_of_benign_words(spark, other_sentences):
    rng = random.Random(2)
    fillers = "well now honestly today please friend so really just then".split()
    toxic = ["go kill yourself", "you are trash"]
    benign = [
        "go home",
        "kill the process",
        "do it yourself",
        "you are kind",
        "take out the trash",
        "these are trash",
    ]

    def make_sentence(phrases):
        return (
            " ".join(
                [*rng.sample(fillers, 2), rng.choice(phrases), *rng.sample(fillers, 2)]
            )
            + "."
        )

    def make_text(is_toxic):
        sentences = [
            make_sentence(toxic if is_toxic else benign),
            *(make_sentence(benign) for _ in range(other_sentences)),
        ]
        return " ".join(rng.sample(sentences, len(sentences)))

    gapped_text = f"{prose(1, 500)} go and KILL your-self {prose(2, 500)}"
    docs = documents(
        spark, [*(make_text(doc_id % 2) for doc_id in range(799)), gapped_text, None]
    )
    model = fit_toxicity(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    )
    held_out = sorted(score_toxicity(docs.filter("doc_id >= 600"), model).collect())
    is_correct = [(row.score >= 0.5) == row.doc_id % 2 for row in held_out]
    assert np.mean(is_correct) >= 0.95 and all(is_correct[-2:])


def test_fits_training_set_with_few_distinct_sentences(spark):
    texts = [
        "go kill yourself",
        "you are trash",
        "go kill the process yourself",
        "you are kind",
        "take out the trash",
    ]
    docs = documents(spark, texts * 20)
    model = fit_toxicity(
        docs,
        make_labels_df(spark, [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(100)]),
    )
    assert [
        round(row.score)
        for row in score_toxicity(documents(spark, texts), model).collect()
    ] == [1, 1, 0, 0, 0]

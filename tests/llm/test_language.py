"""Tests for language identification, using synthetic labelled sentences."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from pingloom.llm import language
from pingloom.llm.language import (
    AUTHOR_LANGUAGE_THRESHOLD,
    fit_language_model,
    identify_languages,
    filter_by_language,
    viterbi,
)
from pingloom.llm.queries import document_languages
from pingloom.llm.words import TokenizedTexts, lengths_to_offsets
from tests.llm.corpus import add_conflicting_columns, documents, make_docs_with_ids
from tests.made_up import read_table_rows

ENGLISH = "the weather was nice and the children were playing with their friends in the garden behind the house"
GERMAN = "das Wetter war schön und die Kinder spielten mit ihren Freunden im Garten hinter dem großen Haus"
RUSSIAN = "погода была хорошая и дети играли со своими друзьями в саду за домом"
LABELLED = [
    ("en", ENGLISH),
    ("de", GERMAN),
    ("ru", RUSSIAN),
    (None, "unlabelled"),
    ("fr", None),
    ("it", ""),
]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = add_conflicting_columns(
        spark.createDataFrame(LABELLED, "lang string, text string")
    )
    return fit_language_model(labelled_df, quotation_weight=AUTHOR_LANGUAGE_THRESHOLD)


@pytest.mark.parametrize("steps_at_once", [1, 3, 100])
def test_viterbi_finds_optimal_path(monkeypatch, steps_at_once):
    monkeypatch.setattr(language, "_AT_ONCE", steps_at_once)
    rng = np.random.default_rng(1)
    lengths = [5, 0, 7, 1, 7, 2]
    scores = rng.normal(size=(9, 3)) * 2
    words = TokenizedTexts(
        None, rng.integers(9, size=sum(lengths)), lengths_to_offsets(lengths)
    )
    labels = viterbi(scores, words, penalty=1.5)
    for start, end in pairwise(words.offsets):

        def score_path(path):
            emission_score = sum(
                scores[code, label] for code, label in zip(words.codes[start:end], path)
            )
            return emission_score - 1.5 * sum(a != b for a, b in pairwise(path))

        assert score_path(labels[start:end]) == pytest.approx(
            max(map(score_path, product(range(3), repeat=end - start)))
        )


def test_spans_split_on_language_and_script_changes(spark, model):
    texts = [
        f"{ENGLISH}\n{GERMAN} {ENGLISH}",
        "the children were playing im garden with their friends",
        "the дом was nice",
    ]
    mixed_language, loanword, mixed_script = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert (mixed_language.lang_pred, mixed_language.spans) == (
        "en",
        [("en", 0, 18), ("de", 18, 17), ("en", 35, 18)],
    )
    english_chars, german_chars = (
        len(text.replace(" ", "")) for text in (ENGLISH, GERMAN)
    )
    assert mixed_language.score == pytest.approx(
        2 * english_chars / (2 * english_chars + german_chars / 4)
    )
    assert loanword.spans == [("en", 0, 9)]
    assert mixed_script.spans == [("en", 0, 1), ("ru", 1, 1), ("en", 2, 2)]


def test_long_quotation_does_not_override_surrounding_language(spark, model):
    texts = [
        f"{ENGLISH} {GERMAN} {GERMAN} {GERMAN} {ENGLISH}",
        f"{ENGLISH} {ENGLISH} {GERMAN} {GERMAN} {GERMAN}",
    ]
    assert [
        row.lang_pred
        for row in identify_languages(documents(spark, texts), model).collect()
    ] == ["en", "de"]
    unweighted_df = identify_languages(
        documents(spark, texts), replace(model, quotation_weight=1.0)
    )
    assert [row.lang_pred for row in unweighted_df.collect()] == ["de", "de"]


def predict_by_brute_force(text):
    """Return the language and score, using n-gram counts and an exhaustive search over word label sequences."""

    def extract_ngrams(word):
        padded = f" {word.lower()} "
        return [
            ngram
            for n in range(1, 5)
            for i in range(len(padded) - n + 1)
            if (ngram := padded[i : i + n]) != " "
        ]

    def score_word(word, lang):
        if (lang == "ru") != (word[0] in RUSSIAN):
            return -1e4
        smoothing = 0.1 / sum(counts.total() for counts in ngram_counts.values())
        return (
            sum(
                math.log(
                    ngram_counts[lang][ngram] / ngram_counts[lang].total() + smoothing
                )
                for ngram in extract_ngrams(word)
            )
            / 4
        )

    def score_path(path):
        return sum(scores[lang] for scores, lang in zip(word_scores, path)) - 12 * sum(
            a != b for a, b in pairwise(path)
        )

    ngram_counts = {
        lang: Counter(
            ngram for word in sentence.split() for ngram in extract_ngrams(word)
        )
        for lang, sentence in sorted(LABELLED[:3])
    }
    word_scores = [
        {lang: score_word(word, lang) for lang in ngram_counts} for word in text.split()
    ]
    best_path = max(product(ngram_counts, repeat=len(word_scores)), key=score_path)
    char_counts = Counter()
    for word, lang in zip(text.split(), best_path):
        char_counts[lang] += len(word) * (
            AUTHOR_LANGUAGE_THRESHOLD if lang != best_path[0] == best_path[-1] else 1
        )
    best_lang = max(ngram_counts, key=char_counts.__getitem__)
    log_ratios = [
        sum(
            scores[lang] - scores[best_lang]
            for scores, label in zip(word_scores, best_path)
            if label == best_lang
        )
        for lang in ngram_counts
    ]
    return best_lang, char_counts[best_lang] / char_counts.total() / sum(
        map(math.exp, log_ratios)
    )


def test_predictions_match_brute_force_reference(spark, model):
    texts = ["in", "war was", "the garden"]
    texts += [
        "Kinder spielten hinter Freunden playing with",
        "the друзьями хорошая house",
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    expected = [
        (lang, pytest.approx(score, abs=1e-3))
        for lang, score in map(predict_by_brute_force, texts)
    ]
    assert [(row.lang_pred, row.score) for row in predictions] == expected


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 + 3 ½ 🙂"),
        (4, "日本語"),
        (5, f"{GERMAN} " * 2_000),
        (None, RUSSIAN),
        (2, ""),
    ]
    predictions = identify_languages(
        add_conflicting_columns(make_docs_with_ids(spark, rows)), model
    ).collect()
    assert [
        (row.doc_id, row.lang_pred, round(row.score, 6), len(row.spans))
        for row in predictions
    ] == [
        *((1, "und", 0, 0), (2, "und", 0, 0), (3, "und", 0, 0), (4, "de", 0, 1)),
        *((5, "de", 1, 1), (None, "ru", 1, 1), (2, "und", 0, 0)),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["a"]])
def test_preserves_row_count_for_empty_and_minimal_inputs(spark, model, texts):
    assert len(identify_languages(documents(spark, texts), model).collect()) == len(
        texts
    )


def test_untrained_model_predicts_undetermined_language(spark):
    untrained_model = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_languages(
        documents(spark, [ENGLISH]), untrained_model
    ).collect() == [(0, ENGLISH, "und", 0.0, [])]


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [ENGLISH, GERMAN, "1 2 3", None, "日本語"])
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert (
        filter_by_language(docs, model, languages=["de"]).collect()
        == docs.collect()[1:2]
    )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )

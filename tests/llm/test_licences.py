"""Tests for licence detection, using synthetic notices and copyright holders."""

import re
from itertools import pairwise

import numpy as np
import pytest

from pingloom.llm.licence_notices import CALIBRATION_EXAMPLES, HARD_NEGATIVES, NOTICES
from pingloom.llm.licences import find_notices, fit_licence_model, scan_licences
from pingloom.llm.queries import document_licences
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)
from tests.made_up import read_table_rows

# Examples that do not appear in the training notices.
HELD_OUT = {
    "This project is licensed under the MIT License - see the file for details.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and "
    'associated documentation files (the "Software"), to deal\n# in the Software without restriction.': "MIT",
    "Copyright 2020 Example Ltd. Licenced under the Apache Licence, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The code is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Photo by A. Person, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Content licensed under CC BY-NC 3.0": "CC-BY-NC",
    "© 2019 Example Press. ALL RIGHTS RESERVED.": "Proprietary",
    "Name: example\nLicense: MIT\nVersion: 3": "MIT",
    "This file is not licensed under the MIT License.": "unknown",
    "The fonts aren't released under the GNU General Public License.": "unknown",
    "My driving license was in the car, under the seat.": "unknown",
    "Licensed under the Made Up Public License.": "unknown",
    "Human rights belong to all of us.": "unknown",
}
PLANTED = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General": "GPL",
    "BY-NC": "CC-BY-NC",
    "All rights": "Proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(add_conflicting_columns(documents(spark, [])))


def test_classifies_held_out_examples(spark, model):
    predictions = (
        scan_licences(documents(spark, HELD_OUT), model).orderBy("doc_id").collect()
    )
    assert dict(zip(HELD_OUT, (row.licence for row in predictions))) == HELD_OUT


def test_confirmation_requires_template_match(spark, model):
    docs = documents(
        spark,
        [
            "Intro.\nReleased under the MIT License.\nMIT license, the MIT one, licensed, released."
        ],
    )
    notices_df = find_notices(docs, model).select("paragraph", "family", "confirmed")
    assert_same_rows(notices_df.collect(), [(1, "MIT", True), (2, "MIT", False)])


def test_handles_edge_case_rows(spark, model):
    multi_licence_text = (
        f"{prose(1, 50_000)}.\nAll rights reserved.\nReleased under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, multi_licence_text),
        (None, multi_licence_text),
        *[(4, "All rights reserved.")] * 3,
        (5, "All rights reserved."),
    ]
    results_by_id = {
        row.doc_id: row
        for row in scan_licences(
            add_conflicting_columns(make_docs_with_ids(spark, rows)), model
        ).collect()
    }
    assert [results_by_id[doc_id][1:] for doc_id in (1, 2, None)] == [
        ("unknown", None, None, [])
    ] * 3
    assert (
        results_by_id[3].families == ["MIT", "Proprietary"]
        and results_by_id[4][1:] == results_by_id[5][1:]
    )
    assert scan_licences(documents(spark, []), model).collect() == []


def test_query_finds_all_notices_without_python_udfs(spark, sample_dir):
    licences_df = document_licences(spark, sample_dir)
    expected = [
        (
            row["doc_id"],
            ";".join(
                sorted(
                    family
                    for marker, family in PLANTED.items()
                    if marker in row["text"]
                )
            ),
        )
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(licences_df.select("doc_id", "families").collect(), expected)
    assert not any(
        operator in get_physical_plan(licences_df)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )


def test_line_wrapping_does_not_change_licence_family(spark, model):
    wrapped_cases = [
        (
            f"{notice[: separator.end()].rstrip()}{line_break}{notice[separator.end() :]}",
            [family],
        )
        for family, notices in NOTICES.items()
        for notice in notices
        for separator in re.finditer("[ -]", notice)
        for line_break in ("\n", "\r\n * ")
    ]
    predictions = (
        scan_licences(documents(spark, [text for text, _ in wrapped_cases]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        case for case, row in zip(wrapped_cases, predictions) if row.families != case[1]
    ] == []


def test_probabilities_match_reference_scorer(spark, model):
    texts = [*CALIBRATION_EXAMPLES, *HARD_NEGATIVES]
    expected = []
    assert not set(CALIBRATION_EXAMPLES) & {
        *HARD_NEGATIVES,
        *(text for notices in NOTICES.values() for text in notices),
    }
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        odds = np.exp(
            np.array(model.intercepts)
            + sum(np.array(model.weights[ngram]) for ngram in ngrams) / 1000
        )
        if odds.max() > 1:
            expected.append(
                (
                    doc_id,
                    model.families[odds.argmax()],
                    float(odds.max() / (1 + odds.sum())),
                )
            )
    notices_df = find_notices(documents(spark, texts), model, min_probability=0)
    assert_same_rows(
        notices_df.select("doc_id", "family", "probability").collect(), expected
    )
    assert len(expected) > 10

"""Tests for benchmark contamination detection, using synthetic questions."""

import random

import pytest

from pingloom.llm import decontamination
from pingloom.llm.decontamination import (
    canonicalise,
    drop_contaminated,
    find_contamination,
)
from pingloom.llm.queries import contaminated_documents
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    prose,
    make_docs_with_ids,
)
from tests.made_up import read_table_rows

QUESTION = (
    "{0} walks {2} {3} to the market and buys a basket of apples. Then {1} meets {4} there and carries the basket "
    "home. How far has {5} walked in all?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", "3", "miles", "Alice", "Bob")
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, "why is the sky blue today"),
    (3, "too short"),
    (4, None),
    (None, prose(9, 30)),
]


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def test_canonicalise_replaces_slots_with_typed_placeholders(spark):
    (row,) = canonicalise(
        documents(spark, ["How far? Mary Ann ran 1,200.5 km, or TWO%, in Zürich."])
    ).collect()
    assert (
        " ".join(row.template)
        == "how far <name> ran <number> <unit> or <number> <unit> in <name>"
    )


@pytest.mark.parametrize(
    "broadcast_windows", [0, decontamination.MAX_BROADCAST_WINDOWS]
)
def test_detects_copies_and_consistent_variants(
    spark, monkeypatch, no_broadcast, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    rows = [
        (1, f"{prose(1, 50_000)} {ORIGINAL}"),
        (2, QUESTION.format("Mary Ann", "Zoë", "twelve", "km", "Mary Ann", "Zoë")),
        (3, ORIGINAL.upper().replace(" ", "\n")),
        (4, ORIGINAL.replace("of apples", "full of green apples")),
        *[(5, "Why is the sky blue today?")] * 2,
        (6, QUESTION.format("Carol", "Dan", "3", "miles", "Erin", "Frank")),
        (7, QUESTION.format("Carol", "Carol", "3", "miles", "Carol", "Carol")),
        (8, "She went to the market and buys a basket of apples, which was too short."),
        *((9, None), (10, ""), (None, ORIGINAL), (11, prose(9, 30))),
    ]
    matches_df = find_contamination(
        add_conflicting_columns(make_docs_with_ids(spark, rows)),
        make_benchmark_df(spark, ITEMS),
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "reparameterised").collect(),
        [
            (1, 1, False),
            (2, 1, True),
            (3, 1, False),
            (4, 1, False),
            (5, 2, False),
            (8, 3, False),
        ],
    )


@pytest.mark.parametrize(
    "broadcast_windows", [0, decontamination.MAX_BROADCAST_WINDOWS]
)
def test_detects_number_heavy_questions_with_changed_values(
    spark, monkeypatch, no_broadcast, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    items = [
        "Tom drives 60 miles in 2 hours and 30 miles in 1 hour. What is his average speed?",
        "add 1 kg 200 g to 3 kg 400 g plus 5 kg 600 g less 7 kg 800 g exactly",
        "sort 1 2 3 4 5 6 7 8 9 10 11 12 13 14 and 15",
        "What is 12 + 15 + 18?",
    ]
    texts = [
        "Sam drives 80 miles in 3 hours and 45 miles in 1 hour. What is his average speed?",
        "Sam drives 80 miles in 3 hours and 45 miles in 1 hour.",
        f"{prose(1, 9)} add 2 lb 9 oz to 4 lb 7 oz plus 6 lb 5 oz less 8 lb 3 oz exactly",
        "sort 21 22 23 24 25 26 27 28 29 30 31 32 33 34 and 35",
        "What is 7 + 8 + 9?",
        "add 2 lb 9 oz to 4 km 7 m plus 6 feet 5 inches less 8 hours 3 minutes exactly",
        "Sam paid 80 dollars in 3 days and 45 dollars for 1 week.",
        "pages 1 2 3 4 5 6 7 8 20 30 40 50 60 70",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    expected = [
        (0, 0, 18, 1.0),
        (1, 0, 13, 13 / 18),
        (2, 1, 21, 1.0),
        (3, 2, 17, 1.0),
        (4, 3, 5, 1.0),
    ]
    assert_same_rows(matches_df.collect(), [(*row, 1.0, True) for row in expected])


def test_short_item_with_multiword_name_matches_verbatim(spark, either_join):
    items = [
        "Where was Barack Obama born?",
        "Mary Ann Evans met George Henry Lewes",
        "Who is Barack Obama?",
    ]
    texts = [
        f"{prose(1, 50_000)} {items[0]} {items[0]}",
        items[0].lower(),
        f"Young {items[1]} in town.",
        items[2],
        "Where was Marie Curie born?",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    expected = [(0, 0, 5), (1, 0, 5), (2, 1, 7), (3, 2, 4)]
    assert_same_rows(
        matches_df.collect(), [(*row, 1.0, 1.0, False) for row in expected]
    )


def test_numeric_sequence_matches_only_itself(spark):
    docs = documents(
        spark, [" ".join(map(str, range(start, start + 20))) for start in (0, 50)]
    )
    assert [
        row.doc_id
        for row in find_contamination(
            docs, make_benchmark_df(spark, [docs.first()])
        ).collect()
    ] == [0]


def test_long_items_and_numeric_tables_match_in_full(spark):
    def make_exercise(start):
        return " ".join(f"{prose(step, 5)} {start + step}" for step in range(5_000))

    def make_table(start):
        return " ".join(map(str, range(start, start + 30_000)))

    docs = documents(spark, [make_exercise(7), make_table(0), make_table(100_000)])
    matches_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, make_exercise(0)), (2, make_table(0))])
    )
    assert_same_rows(
        matches_df.collect(),
        [(0, 1, 30_000, 1.0, 1.0, True), (1, 2, 30_000, 1.0, 1.0, False)],
    )


def test_consistency_is_fraction_of_non_conflicting_slots(spark):
    # Two of the six slots conflict: "Bob" maps to both "Dan" and "Frank".
    docs = documents(
        spark, [QUESTION.format("Carol", "Dan", "3", "miles", "Carol", "Frank")]
    )
    (row,) = find_contamination(docs, make_benchmark_df(spark, ITEMS)).collect()
    assert (row.share, row.consistency) == (1.0, pytest.approx(4 / 6))


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = add_conflicting_columns(
        make_docs_with_ids(
            spark, [(1, ORIGINAL), (2, None), (None, "no id"), (3, "clean")]
        )
    )
    assert_same_rows(
        drop_contaminated(docs, make_benchmark_df(spark, ITEMS)).collect(),
        docs.collect()[1:],
    )
    assert find_contamination(docs, make_benchmark_df(spark, [])).collect() == []
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )


def test_query_finds_only_quoted_items_without_python_udfs(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    docs = read_table_rows(sample_dir, "documents")
    matches_df = contaminated_documents(spark, sample_dir)
    expected = [
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    ]
    assert_same_rows(matches_df.select("doc_id", "item_id").collect(), expected)
    assert (
        expected
        and "Python" not in get_physical_plan(matches_df)
        and "Arrow" not in get_physical_plan(matches_df)
    )


def test_handles_short_items_cjk_title_case_and_unusual_names(spark):
    question_template = (
        "{} buys {} apples and gives 5 of them to {}. How many apples are left?"
    )
    items = [
        "Who wrote Hamlet first?",
        "小明有三个苹果，他吃了一个，还剩几个？",
        prose(1, 20),
        question_template.format("McDonald", 12, "JJ"),
    ]
    texts = [
        "And who wrote Hamlet first?",
        f"请问{items[1]}答案是两个。",
        f"{prose(2, 7)} {items[2]}".title(),
        question_template.format("Anna", 9, "Bob"),
        question_template.format("O'Brien", 12, "Mary-Jane"),
        "Who wrote Macbeth first? 小明有一本书。",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "share", "reparameterised").collect(),
        [
            (0, 0, 1.0, False),
            (1, 1, 1.0, False),
            (2, 2, 1.0, False),
            (3, 3, 1.0, True),
            (4, 3, 1.0, True),
        ],
    )


def brute_force_match(doc, item):
    """Count matched tokens over all offsets, in original or lower case, whichever aligns more. Names must not be adjacent."""

    def to_template_token(word):
        return "<number>" if word.isdigit() else "<name>" if word.istitle() else word

    def score_alignment(doc_words, item_words):
        doc_template = list(map(to_template_token, doc_words))
        item_template = list(map(to_template_token, item_words))
        aligned = set()
        matched = set()
        for offset in range(-len(item_words), len(doc_words)):
            starts = range(max(-offset, 0), len(item_words) - 7)
            covered = {
                i + n
                for i in starts
                if item_template[i : i + 8] == doc_template[i + offset :][:8]
                for n in range(8)
            }
            slots = [
                (item_words[i], doc_words[i + offset])
                for i in covered
                if item_template[i] != item_words[i]
            ]
            n_conflicts = sum(
                any(
                    other_old == old
                    and other_new != new
                    or old.istitle()
                    and other_new == new
                    and other_old != old
                    for other_old, other_new in slots
                )
                for old, new in slots
            )
            aligned |= covered
            matched |= covered if 1 - n_conflicts / max(len(slots), 1) >= 0.6 else set()
        return len(aligned), len(matched)

    return max(
        score_alignment(doc.split(), item.split()),
        score_alignment(doc.lower().split(), item.lower().split()),
    )[1]


def test_random_variants_match_brute_force_reference(spark):
    rng = random.Random(4)
    names = ["Ann", "Bob", "Cyd", "Dee"]
    numbers = ["1", "2", "3", "4"]

    def make_variant(item):
        substitutions = dict(
            zip(
                names + numbers,
                rng.sample(names, 4) + rng.choices(["5", "6", "7"], k=4),
            )
        )
        words = [
            substitutions.get(word, word) if rng.random() < 0.8 else word
            for word in item.split()
        ]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randrange(len(words)), "inserted")
        return " ".join(words[rng.randint(0, 12) :])

    items = [
        " ".join(
            f"{prose(8 * n + i, 3)} {rng.choice(names + numbers)}" for i in range(8)
        )
        for n in range(5)
    ]
    texts = [
        f" {prose(100 + n, 3)} ".join(map(make_variant, rng.choices(items, k=2)))
        for n in range(60)
    ]
    pairs = [
        (doc_id, item_id, brute_force_match(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [pair for pair in pairs if pair[2] >= 13]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert 40 < len(expected) < 110
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "matched_tokens").collect(), expected
    )


def test_repetitive_tables_do_not_cause_join_explosion(spark):
    def make_table(label, n_rows, start=0):
        return "\n".join(
            f"{label} {start + row} {start + row + 7} {start + 13}"
            for row in range(n_rows)
        )

    benchmark_df = make_benchmark_df(
        spark, [(1, make_table("row", 200)), (2, make_table("line", 400))]
    )
    concatenated_tables = " and ".join(
        make_table("row", n_rows, start)
        for n_rows, start in [(9, 900), (200, 0), (9, 950)]
    )
    docs = make_docs_with_ids(
        spark,
        [
            (1, make_table("row", 200, 1_000)),
            (2, make_table("line", 400, 1_000)),
            (3, concatenated_tables),
        ],
    )
    pair_counts = dict(
        decontamination._find_matching_windows(docs, benchmark_df, 8)
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert pair_counts[2] < 2.1 * pair_counts[1]
    matches_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "item_id", "matched_tokens"
    )
    assert_same_rows(matches_df.collect(), [(1, 1, 800), (2, 2, 1_600), (3, 1, 800)])

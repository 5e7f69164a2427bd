"""Tests for the corpus pipeline stages, run in sequence on synthetic documents."""

import pytest

import corpus_pipeline
from pingloom.llm import byte_bpe
from pingloom.scratch import materialize
from tests.llm.corpus import add_conflicting_columns, prose

FOOTER, ITEM = prose(100, 8), prose(101, 30)
TEXTS = {
    1: f"{prose(1, 200)}\n{FOOTER}",
    2: f"{prose(1, 198)} changed",
    3: FOOTER,
    4: f"{prose(4, 50)} {ITEM}",
    5: f"{prose(5, 20_000)}\n{FOOTER}",
    6: "12 34",
    7: None,
    8: "",
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(texts):
        rows = [
            (doc_id, text, "xx" if doc_id % 2 else None, None, len(text or ""))
            for doc_id, text in texts.items()
        ]
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        add_conflicting_columns(
            spark.createDataFrame(rows + rows[:1], schema)
        ).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_transforms_documents_and_preserves_schema(spark, corpus_dir):
    data_dir, doc_ids_by_stage = corpus_dir(TEXTS), {}
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        doc_ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert doc_ids_by_stage == {
        "language_id": [1, 1, 2, 3, 4, 5],
        "line_dedup": [1, 1, 2, 3, 4, 5],
        "near_dedup": [1, 3, 4, 5],
        "decontamination": [1, 3, 5],
        "byte_bpe": [1, 3, 5],
    }
    decoded_df = (
        byte_bpe.decode(docs, byte_bpe.read_vocabulary(spark))
        .filter("lossless")
        .orderBy("doc_id")
    )
    assert [row.decoded.decode() for row in decoded_df.collect()] == [
        prose(1, 200),
        "",
        TEXTS[5],
    ]


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir({})).collect() == []


def test_language_filter_retains_unlabelled_corpus(spark, caplog):
    docs = spark.createDataFrame(
        [(*row, None) for row in TEXTS.items()],
        "doc_id bigint, text string, lang string",
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert (
        sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3, 4, 5]
        and "No text is labelled" in caplog.text
    )

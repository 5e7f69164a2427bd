"""Five-stage pipeline from raw documents to token ids. Each stage processes the full output of the previous one.

Every stage except the last preserves the input columns. See each stage's operator in ``pingloom.llm`` for
how it handles nulls, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from pingloom.llm import byte_bpe
from pingloom.llm.decontamination import drop_contaminated
from pingloom.llm.frames import checkpoint_to_storage
from pingloom.llm.language import (
    AUTHOR_LANGUAGE_THRESHOLD,
    fit_language_model,
    filter_by_language,
)
from pingloom.llm.line_dedup import drop_repeated_lines
from pingloom.llm.near_duplicates import drop_near_duplicates
from pingloom.llm.queries import read_corpus_table
from pingloom.scratch import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the labelled languages.

    If no document is labelled, warn and drop only those without letters.
    """
    return filter_by_language(
        docs, fit_language_model(docs, quotation_weight=AUTHOR_LANGUAGE_THRESHOLD)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines repeated across three documents, keeping them only in the last, and recompute ``n_chars``.

    Documents are retained even if all their lines are removed.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = drop_repeated_lines(docs.select("doc_id", "text", metadata))
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, even with different numbers, names or units."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count and whether the round trip is lossless."""
    encoded_df = byte_bpe.round_trip(
        docs.select("doc_id", "text"), byte_bpe.read_vocabulary(spark)
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = checkpoint_to_storage(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs

"""Queries that run each corpus operator over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from pingloom.llm import byte_bpe
from pingloom.llm.conversation_trie import build_trie, with_end_digests, with_turns
from pingloom.llm.decontamination import find_contamination
from pingloom.llm.language import (
    AUTHOR_LANGUAGE_THRESHOLD,
    fit_language_model,
    identify_languages,
)
from pingloom.llm.licences import fit_licence_model, scan_licences
from pingloom.llm.line_dedup import drop_repeated_lines
from pingloom.llm.main_text import extract_main_text
from pingloom.llm.manifest import build_manifest
from pingloom.llm.near_duplicates import near_duplicate_groups
from pingloom.llm.neighbours import build_index, nearest_neighbours
from pingloom.llm.shingles import SimilarityConfig
from pingloom.llm.substring_dedup import drop_repeated_passages
from pingloom.llm.toxicity import fit_toxicity, score_toxicity
from pingloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from pingloom.sources.tables import get_table_path

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing host-level boilerplate."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "repeated_blocks",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per document and item."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag the one to keep in each cluster."""
    components_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return components_df.withColumn("kept", col("doc_id") == col("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(
        docs_df.filter(~is_held_out), quotation_weight=AUTHOR_LANGUAGE_THRESHOLD
    )
    predictions_df = identify_languages(docs_df.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = byte_bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), byte_bpe.read_vocabulary(spark)
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def kept_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and a digest of the remaining text."""
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, along with all families whose notices it contains."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(docs_df, fit_licence_model(docs_df)).withColumn(
        "families", array_join("families", ";")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page's URL. URLs that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def kept_word_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-word passages seen in an earlier document; return removed word counts and remaining text digests."""
    deduped_df = drop_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the table's Merkle root."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its last turn, conversation count and savings from sharing it."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return with_turns(with_end_digests(build_trie(turns_df)), turns_df)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


QUERIES = (
    page_main_text,
    contaminated_documents,
    near_duplicate_components,
    document_languages,
    document_toxicity,
    embedding_neighbours,
    token_digests,
    kept_line_digests,
    document_licences,
    url_verdicts,
    kept_word_digests,
    document_manifest,
    conversation_prefixes,
)

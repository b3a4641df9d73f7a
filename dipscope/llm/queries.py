"""Queries that run each corpus operator on a full table in a data directory with fixed parameters."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.llm.byte_bpe import decode_documents, encode_documents
from dipscope.llm.chat_format import format_chats
from dipscope.llm.jaccard_join import jaccard_join
from dipscope.llm.language_id import fit_language_model, identify_languages
from dipscope.llm.line_dedup import dedup_lines
from dipscope.llm.packing import tokenize_and_split, pack_pieces
from dipscope.llm.quality_classifier import fit_quality_model, score_quality
from dipscope.llm.quality_rules import apply_quality_rules
from dipscope.llm.token_counts import count_tokens
from dipscope.llm.vocabulary import read_ranks, tokenizer_file
from dipscope.plans.inputs import read

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

GOOD_QUALITY_SCORE = 0.7


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines and report the removed line numbers."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of a quarter of the documents."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs_df, read(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs_df, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    docs_df = read(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate word count and quality flags."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id", *stat_cols, "base_failed", "kept", "n_removed_words", "depleted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    vocabulary = read_ranks(tokenizer_file(ENCODING_RANKS))
    encoded_df = encode_documents(read(spark, data_dir, "documents"), vocabulary)
    return decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.85 over four-word shingles.
    """
    docs_df = read(spark, data_dir, "documents")
    return jaccard_join(docs_df, shingle_words=4, threshold=0.85, count_links=True)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it for training."""
    return format_chats(read(spark, data_dir, "conversations"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs_df = read(spark, data_dir, "documents")
    model = fit_language_model(docs_df.where(~_is_held_out()))
    return identify_languages(docs_df, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def get_reference_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query. The SQL reads a ``documents`` view."""
    return (files("dipscope.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")

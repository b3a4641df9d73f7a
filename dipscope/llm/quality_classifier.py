"""A learned quality score: pooled random-indexing vectors through a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import make_text_udf
from dipscope.llm.documents import (
    WORD_PATTERN,
    deduplicate_documents,
    hash_sample,
    whole_text,
    with_struct_fields,
)
from dipscope.llm.network import Network, fit_network
from dipscope.llm.random_indexing import COLUMN_WEIGHTS, WordVectors, fit_word_vectors
from dipscope.scale.joins import join_one_to_one
from dipscope.scale.pinning import checkpoint


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size word vectors and classifier. ``network`` is None if no examples were labelled."""

    vectors: WordVectors
    network: Network | None

    def score(self, texts: pa.Array) -> pa.DoubleArray:
        features = self.vectors.pool(texts)
        scores = self.network.probabilities(features) if self.network else 0.5
        return pa.array(np.where(features.any(axis=1), scores, 0.0).round(9))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit word vectors on all documents and train the network on those labelled 0 or 1.

    The network uses at most ``max_examples`` documents, sampled by a hash of their id. Other label
    values, and labels for documents that are missing or contain no words, are ignored. If a
    document has several labels, the minimum is used. With no training examples, the model scores
    every text that contains a word as 0.5.
    """
    spark = docs_df.sparkSession
    vectors = fit_word_vectors(docs_df)
    valid_labels_df = (
        labels_df.where(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    matched_labels_df = checkpoint(
        valid_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    broadcast_vectors = spark.sparkContext.broadcast(vectors)
    pool_udf = make_text_udf(
        spark,
        lambda texts: pa.array([*broadcast_vectors.value.pool(texts)]),
        "array<float>",
    )
    texts_df = deduplicate_documents(docs_df.select("doc_id", "text")).where(
        F.col("text").rlike(WORD_PATTERN)
    )
    examples = (
        join_one_to_one(
            texts_df, hash_sample(matched_labels_df, max_examples), ["doc_id"]
        )
        .select("doc_id", "label", pool_udf(whole_text()).alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        return QualityModel(vectors, None)
    features = np.stack(examples["pooled"].to_numpy())
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), COLUMN_WEIGHTS)
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from each full text without a shuffle.

    Texts that are null or contain no words score 0. Every row is scored regardless of its
    ``doc_id``, and other columns pass through.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs_df.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return with_struct_fields(docs_df, F.struct(score_udf(whole_text()).alias("score")))

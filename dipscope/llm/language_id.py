"""Language identification with a string-kernel classifier trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.llm.batches import Ragged, make_text_udf
from dipscope.llm.documents import whole_text, with_struct_fields
from dipscope.llm.string_kernel import KernelRidge, Landmarks, spectra
from dipscope.scale.pinning import checkpoint
from dipscope.sources.literals import literal_frame

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their fitted regression, whose size is bounded by the landmark count."""

    languages: tuple[str, ...] = ()
    regression: KernelRidge | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top-scoring language and its score, breaking ties alphabetically."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.regression and len(rows_with_letters):
            outputs = self.regression.outputs(spectra(texts.take(rows_with_letters)))
            clipped = outputs.clip(min=0).astype(np.float64)
            labels[rows_with_letters] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[rows_with_letters] = (
                clipped.max(axis=1) / clipped.sum(axis=1).clip(min=1)
            ).round(4)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 8192,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Samples up to ``max_examples`` distinct texts by hash, split evenly across languages. The first
    ``landmarks`` of them form the basis of the kernel approximation. With no training examples,
    the model labels every text as undetermined.

    Raises:
        ValueError: if there are more languages than landmarks.
    """
    spark = labelled.sparkSession
    valid_docs = labelled.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    distinct_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(distinct_counts.limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(f"more languages than the {landmarks} landmarks")
    if not counts:
        return LanguageModel()

    examples = _sample_examples(valid_docs, counts, max(1, max_examples // len(counts)))

    def collect_features(df: DataFrame, feature_fn, return_type: str) -> pa.Table:
        values = make_text_udf(spark, feature_fn, return_type, _SLICE_BYTES)(
            whole_text()
        ).alias("values")
        table = df.select("lang", "rank", values).toArrow()
        return table.sort_by([("lang", "ascending"), ("rank", "ascending")])

    landmark_examples = examples.where(F.col("rank") <= landmarks // len(counts))
    landmark_spectra = collect_features(
        landmark_examples, lambda texts: spectra(texts).to_arrow(), "array<int>"
    )
    basis = Landmarks(Ragged.from_arrow(landmark_spectra["values"].combine_chunks()))
    broadcast_basis = spark.sparkContext.broadcast(basis)
    features = collect_features(
        examples,
        lambda texts: pa.array(list(broadcast_basis.value.kernel(spectra(texts)))),
        "array<float>",
    )

    languages, classes = np.unique(features["lang"].to_numpy(), return_inverse=True)
    kernel = np.stack(features["values"].to_numpy())
    targets = np.eye(len(languages))[classes]
    return LanguageModel(
        tuple(languages), KernelRidge.fit(basis, kernel, targets, ridge)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from each row's full text only, without a shuffle.

    The score is near 1 for a text in a single known language, and lower for mixed texts and those
    unlike any landmark. A null text, or one with no letters, gets ``und`` with score 0. Every row
    gets a result regardless of its ``doc_id``, and other columns pass through.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "lang_pred string, score double"
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        return_type,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, predict_udf(whole_text()))


def _sample_examples(
    docs: DataFrame, counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language and add their ``rank``.

    Only about twice that many pass the filter before the shuffle, regardless of a language's size.
    """
    fractions = [
        (lang, (2 * max_per_language + 32) / max(count, 1))
        for lang, count in counts.items()
    ]
    fractions = literal_frame(docs.sparkSession, fractions, "lang string, share double")
    hash_window = Window.partitionBy("lang").orderBy("draw")
    return checkpoint(
        docs.join(F.broadcast(fractions), "lang")
        .where(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))
        .dropDuplicates(["lang", "draw"])
        .select("lang", "text", F.row_number().over(hash_window).alias("rank"))
        .where(F.col("rank") <= max_per_language)
        .repartition("rank")
    )

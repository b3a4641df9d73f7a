"""Word vectors by random indexing (Kanerva et al., 2000), pooled into one vector per document.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours throughout the corpus, so words used in similar contexts get similar
vectors. Each word has two feature views, spelling and word shape, so that rare words also get a
useful representation. Both are hashed into a fixed-size embedding table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import Ragged, Terms, map_batches, mix64, slices
from dipscope.llm.documents import whole_text

DIMENSIONS = 32

_NON_ZEROS = 4
_SPELLING_ROWS = 1 << 15
_SHAPE_TESTS = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)
_TABLE_ROWS = _SPELLING_ROWS + (256 << len(_SHAPE_TESTS))

# Weights for the standardised columns of ``pool``, so each vector contributes as much as one scalar.
COLUMN_WEIGHTS = np.repeat([DIMENSIONS**-0.5, 1], [4 * DIMENSIONS, 6])


@dataclass(frozen=True)
class WordVectors:
    """An embedding table (about 4 MB). Each row sums its unit-length index and context vectors."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: four mean-pooled vectors followed by six scalars.

        Each view contributes a mean over all words and a mean over distinct words. The scalars are
        the norms of these vectors and each view's distinct-word ratio, which indicate repetition.
        """
        means, distinct_ratios = [], []
        for view in _get_feature_indices(texts):
            bags, counts = view.counted()
            weights = np.stack(
                [counts / view.sizes[bags.owners], 1 / bags.sizes[bags.owners]], 1
            )
            weights = Ragged(weights.astype(np.float32), bags.offsets)
            means.append(
                [
                    doc_weights.T @ self.table.take(rows, 0)
                    for rows, doc_weights in zip(bags, weights)
                ]
            )
            distinct_ratios.append(bags.sizes / view.sizes.clip(min=1))
        vectors = np.concatenate(means, axis=1)
        columns = [vectors.reshape(len(texts), -1), np.linalg.norm(vectors, axis=2)]
        return np.column_stack(columns + distinct_ratios).astype(np.float32)


def fit_word_vectors(docs_df: DataFrame) -> WordVectors:
    """Fit unsupervised word vectors by accumulating context vectors over the whole corpus.

    Each task computes partial sums in a local table, which Spark then aggregates by row. The sums
    are integers, so they do not depend on how the corpus is partitioned.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums, (positions, signs) = (
            np.zeros(_TABLE_ROWS * DIMENSIONS, np.int64),
            _index_entries(),
        )
        for batch in batches:
            for view in (
                view
                for rows in slices(batch[0])
                for view in _get_feature_indices(batch[0][rows])
            ):
                same_doc = np.diff(view.owners) == 0
                left = view.values[:-1][same_doc]
                right = view.values[1:][same_doc]
                for row_offset, neighbour in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for position, sign in zip(positions, signs):
                        np.add.at(
                            sums, row_offset + position[neighbour], sign[neighbour]
                        )
        sums = sums.reshape(_TABLE_ROWS, DIMENSIONS)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield [nonzero_rows, *sums[nonzero_rows].T]

    sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ["row", *sum_cols])
    partial_sums_df = map_batches(
        docs_df.select(whole_text().alias("text")), compute_partial_sums, schema
    )
    rows, *sums = (
        partial_sums_df.groupBy("row").agg(*map(F.sum, sum_cols)).toArrow().columns
    )

    context_vectors, index_vectors = stacked = np.zeros((2, _TABLE_ROWS, DIMENSIONS))
    context_vectors[rows.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    for position, sign in zip(*_index_entries()):
        index_vectors[np.arange(_TABLE_ROWS), position] = sign
    unit_vectors = stacked / np.linalg.norm(stacked, axis=2, keepdims=True).clip(min=1)
    return WordVectors(unit_vectors.sum(axis=0).astype(np.float32))


def _index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each index vector's non-zeros, one per dimension block."""
    hashes = (
        (mix64(np.arange(_NON_ZEROS * _TABLE_ROWS)) >> 32)
        .astype(np.int64)
        .reshape(_NON_ZEROS, -1)
    )
    block_size = DIMENSIONS // _NON_ZEROS
    return (hashes >> 1) % block_size + block_size * np.arange(_NON_ZEROS)[
        :, None
    ], 2 * (hashes & 1) - 1


def _get_feature_indices(texts: pa.Array) -> list[Ragged]:
    """Return each text's table indices by spelling and by shape (case and trailing non-letter)."""
    words = Terms.words(texts)
    word_bytes = Ragged.from_bytes(words.distinct)
    ends_in_letter = pc.utf8_is_alpha(pc.utf8_slice_codeunits(words.distinct, -1))
    shapes = np.where(
        ends_in_letter, 0, word_bytes.values[word_bytes.offsets[1:] - 1]
    ).astype(np.int64)
    for predicate in _SHAPE_TESTS:
        shapes = 2 * shapes + predicate(words.distinct).to_numpy(zero_copy_only=False)
    spellings = (words.hashes() % _SPELLING_ROWS).astype(np.int64)
    return [
        Ragged(rows[words.codes.values], words.codes.offsets)
        for rows in (spellings, _SPELLING_ROWS + shapes)
    ]

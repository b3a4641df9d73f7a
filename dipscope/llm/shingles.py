"""Word shingle sets and blocking keys. Any two similar sets are guaranteed several shared keys."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dipscope.llm.batches import Ragged, Terms, ranges, mix64

_MIN_PARTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the minimum Jaccard similarity for two texts to match."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def is_met(self, overlap, left_size, right_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts arrays or columns."""
        union = left_size + right_size - overlap
        return self.threshold.denominator * overlap >= self.threshold.numerator * union

    def may_be_met(self, max_overlap, min_left_size, min_right_size):
        """Return False only if no sets within these overlap and size bounds meet the threshold."""
        return (
            self.is_met(max_overlap, min_left_size, min_right_size)
            & self.is_met(max_overlap, min_left_size, max_overlap)
            & self.is_met(max_overlap, max_overlap, min_right_size)
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit shingle hashes of each text, after ASCII lowercasing.

        A text shorter than the shingle size yields one shingle; a text with no words yields none.
        """
        terms = Terms.words(pc.ascii_lower(texts))
        lengths = terms.codes.sizes
        padding = self.words - 1
        starts = terms.codes.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(terms.codes.values) + padding * len(texts), np.uint64)
        padded[ranges(starts, lengths).values] = terms.hashes()[terms.codes.values]

        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.words):
            window_hashes = mix64(window_hashes + padded[offset:][: len(window_hashes)])
        indices = ranges(starts, np.maximum(lengths - padding, lengths > 0))
        return Ragged(window_hashes[indices.values], indices.offsets).sorted_sets()

    def part_keys(self, sets: Ragged) -> Iterator[tuple[np.ndarray, int, Ragged]]:
        """Yield the row indices, ``slack`` and blocking keys for each partition count in use.

        The hash range is split into equal partitions, and a key hashes a set's content in one.
        Similar sets differ in few shingles, and so in few partitions (Arasu et al., 2006). Each set
        emits keys for ``slack + 1`` more partitions than it can differ in, largest first, so
        similar sets share more than ``slack`` keys. A set is also split using the partition count
        of every smaller set that it could match.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = sets.sizes
        max_diffs = sizes * (denominator - numerator) // numerator
        smallest_match_diffs = (
            -(-sizes * numerator // denominator)
            * (denominator - numerator)
            // numerator
        )

        num_parts, prev_capacity = _MIN_PARTS, 0
        while prev_capacity <= max_diffs.max():
            capacity = num_parts * 3 // 4
            slack = num_parts // 8
            is_eligible = (max_diffs >= prev_capacity) & (
                smallest_match_diffs < capacity
            )
            rows = np.flatnonzero(is_eligible & (sizes > 0))
            key_counts = np.minimum(max_diffs[rows] + 1, capacity) + slack
            keys = _sort_keys_by_part_size(sets.take(rows), num_parts)
            prefix = ranges(num_parts * np.arange(len(rows)), key_counts)
            yield rows, slack, Ragged(
                keys.ravel()[prefix.values].view(np.int64), prefix.offsets
            )
            num_parts, prev_capacity = 2 * num_parts, capacity


def _sort_keys_by_part_size(sets: Ragged, num_parts: int) -> np.ndarray:
    """Return one row of keys per set, in an order determined only by each partition's content."""
    part_ids = (sets.values >> 65 - num_parts.bit_length()).astype(np.int64)
    counts = np.bincount(
        sets.owners * num_parts + part_ids, minlength=len(sets) * num_parts
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(sets.values))
    sums = np.diff(prefix_sums[np.cumsum(counts)], prepend=np.uint64(0)).reshape(
        -1, num_parts
    )
    size_rank = (15 - np.minimum(counts, 15)).astype(np.uint64).reshape(-1, num_parts)
    content_hash = mix64(sums + mix64(num_parts + np.arange(num_parts)))
    return np.sort(size_rank << 60 | content_hash >> 4, axis=1)

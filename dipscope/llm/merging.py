"""Vectorised byte-pair encoding (BPE) merges over batches of pre-tokens."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from dipscope.llm.batches import Ragged, ranges

# Matrix-based merging is quadratic in pre-token length, so longer pre-tokens use a heap.
_MATRIX_BYTES = 96

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    """BPE merge rules for adjacent tokens. The lowest rank is applied first, leftmost on ties."""

    def __init__(
        self,
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int, int]],
    ) -> None:
        """Build the lookup tables for bytes and merges.

        ``byte_ids`` and ``last_byte_ids`` give each byte's token id inside and at the end of a
        pre-token. Each merge is (left id, right id, rank, merged id).
        """
        left, right, ranks, merged = np.array(merges, np.int32).reshape(-1, 4).T
        self._byte_ids = np.array(byte_ids, np.int32)
        self._last_byte_ids = np.array(last_byte_ids, np.int32)
        self._pairs = pd.Index(_pair_keys(left, right))
        self._ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged

    def merge(self, pre_tokens: pa.BinaryArray) -> Ragged:
        """Apply the merges and return the token ids of each non-empty pre-token."""
        symbols = self._symbols(pre_tokens)
        ids = symbols.values
        starts = symbols.offsets[:-1]
        lengths = symbols.sizes
        counts = lengths.copy()
        for i in np.flatnonzero(lengths > _MATRIX_BYTES):
            row = ids[starts[i] :][: lengths[i]]
            merged = self._merge_long(row.tolist())
            row[: len(merged)], counts[i] = merged, len(merged)

        # Pre-tokens of equal length form a matrix. Each iteration applies one merge per row, and
        # the shortened rows are stacked with the pre-tokens that started at that length.
        max_width = min(lengths.max(initial=1), _MATRIX_BYTES)
        initial_ranks = np.append(
            self._rank(ids[:-1], ids[1:]), np.int32(_NO_MERGE_RANK)
        )
        active = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            indices = starts[new_rows, None] + np.arange(width)
            active = np.concatenate([active, new_rows])
            matrix = np.concatenate([matrix, ids[indices]])
            ranks = np.concatenate([ranks, initial_ranks[indices]])
            ranks[:, -1] = _NO_MERGE_RANK
            best_positions = ranks.argmin(axis=1)
            done = (
                ranks[np.arange(len(best_positions)), best_positions] == _NO_MERGE_RANK
            )
            ids[starts[active[done], None] + np.arange(width)] = matrix[done]
            counts[active[done]] = width
            pending = np.flatnonzero(~done)
            active = active[pending]
            matrix, ranks = self._merge_at(
                matrix.take(pending, 0), ranks.take(pending, 0), best_positions[pending]
            )

        output_indices = ranges(starts, counts)
        return Ragged(ids[output_indices.values], output_indices.offsets)

    def _symbols(self, pre_tokens: pa.BinaryArray) -> Ragged:
        raw = Ragged.from_bytes(pre_tokens)
        ids = self._byte_ids[raw.values]
        last_indices = raw.offsets[1:] - 1
        ids[last_indices] = self._last_byte_ids[raw.values[last_indices]]
        return Ragged(ids, raw.offsets)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(_pair_keys(left, right))]

    def _merge_at(
        self, matrix: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row. The last ``ranks`` column has no pair, so it is undefined."""
        rows = np.arange(len(positions))
        width = matrix.shape[1] - 1
        merged = self._merged[ranks[rows, positions]]
        prefix_mask = np.arange(width) < positions[:, None]
        matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
        ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
        matrix[rows, positions] = merged
        ranks[rows, positions - 1] = self._rank(matrix[rows, positions - 1], merged)
        ranks[rows, positions] = self._rank(
            merged, matrix[rows, np.minimum(positions + 1, width - 1)]
        )
        return matrix, ranks

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        rank_by_pair, heap = self._rank_by_pair, []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == len(ids):
                return None
            return rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [id_ for id_ in ids if id_ is not None]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right

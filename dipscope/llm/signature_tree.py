"""Lower levels of a signature tree, covering one tile of sets held in task memory.

Each node stores the OR of its sets' bitmaps and the range of their sizes. Every shingle shared by
two or more of the compared sets gets its own bit, so the bits common to two nodes give an upper
bound on the overlap of any pair below them. For two leaves, they give the exact overlap.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dipscope.llm.batches import Ragged
from dipscope.llm.shingles import SimilarityConfig

_FAN_OUT = 4

# Maximum number of bitmap words compared in one step.
_STEP_WORDS = 1 << 18


class Level(NamedTuple):
    """The nodes of one tree level. The children of node ``i`` start at index ``i * _FAN_OUT``."""

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.least), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return Level(
            *[
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            ]
        )


def find_linked_pairs(
    sets: Ragged, similarity: SimilarityConfig, split: int = 0
) -> np.ndarray:
    """Return linked pairs as a 2 x N index array. If ``split`` > 0, return only pairs across it."""
    leaves = Level(_shared_bitmaps(sets), sets.sizes, sets.sizes)
    # Similar sets tend to share a minimum hash, so sorting by it makes them sibling nodes.
    order = np.lexsort((sets.sizes, sets.values[sets.offsets[:-1]]))
    sides = (
        (order, order) if not split else (order[order < split], order[order >= split])
    )
    left, right = ([Level(*[values[side] for values in leaves])] for side in sides)
    while len(left[-1].least) > 1 or len(right[-1].least) > 1:
        left.append(left[-1].parents())
        right.append(right[-1].parents())
    matches = [
        np.stack([sides[0][left_idx], sides[1][right_idx]])
        for left_idx, right_idx in _traverse(
            left, right, similarity, one_tree=not split
        )
    ]
    return np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (edge_roots := roots[edges]).size and (edge_roots[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _traverse(
    left: list[Level], right: list[Level], similarity: SimilarityConfig, one_tree: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both trees together, pruning node pairs whose maximum overlap is too small."""
    batch_size = max(1, _STEP_WORDS // left[0].bitmaps.shape[1])
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(left) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        level, pairs = stack.pop()
        a, b = left[level], right[level]
        is_valid = (pairs[0] < len(a.least)) & (pairs[1] < len(b.least))
        if one_tree:
            is_valid &= pairs[0] <= pairs[1] if level else pairs[0] < pairs[1]
        left_idx, right_idx = pairs = pairs[:, is_valid]

        shared_bits = np.bitwise_count(a.bitmaps[left_idx] & b.bitmaps[right_idx]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            shared_bits, np.minimum(a.most[left_idx], b.most[right_idx])
        )
        pairs = pairs[
            :, similarity.may_be_met(max_overlap, a.least[left_idx], b.least[right_idx])
        ]
        if level:
            child_pairs = (pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
            starts = range(0, child_pairs.shape[1], batch_size)
            stack += [
                (level - 1, child_pairs[:, start : start + batch_size])
                for start in starts
            ]
        else:
            yield pairs


def _shared_bitmaps(sets: Ragged) -> np.ndarray:
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bits = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = sets.owners[is_shared[shingle_ids]] * bitmaps.shape[1] + bits // 64
    np.add.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps

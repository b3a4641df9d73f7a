"""Kernel ridge regression with a blended-spectrum presence kernel and Nyström landmarks.

A text's spectrum is the set of its character n-grams of every length up to ``MAX_ORDER``. The
kernel of two texts is their shared n-gram count divided by the geometric mean of their set sizes.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from dipscope.llm.batches import Ragged, sizes_to_offsets

MAX_ORDER = 4
SLOT_BITS = 20

# Maximum number of cells in one presence matrix.
_MATRIX_CELLS = 1 << 21

# Knuth's multiplier for hashing 32-bit numbers.
_MULTIPLIER = np.uint32(2654435761)


def spectra(texts: pa.Array) -> Ragged:
    """Hash each full text's n-grams to sorted slots. Case is ignored; non-letters become spaces."""
    padded = [f" {text}{' ' * (MAX_ORDER - 1)}" for text in texts.to_pylist()]
    code_points = _build_case_fold_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    offsets = sizes_to_offsets([len(text) for text in padded])

    slots = np.zeros((len(code_points), MAX_ORDER), np.int32)
    hashes = np.zeros(len(code_points) - MAX_ORDER + 1, np.uint32)
    for order in range(MAX_ORDER):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[order:][: len(hashes)]
        ) * _MULTIPLIER
        slots[: len(hashes), order] = hashes >> 32 - SLOT_BITS
    # Overwrite n-grams that start in the trailing padding, as they can extend into the next text.
    slots[offsets[1:, None] - np.arange(1, MAX_ORDER)] = slots[offsets[:-1], None, :1]
    return Ragged(slots.ravel(), offsets * MAX_ORDER).sorted_sets()


@dataclass(frozen=True)
class Landmarks:
    """The reference spectra that all texts are compared against."""

    spectra: Ragged

    def presence(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield batches of landmark n-gram presence rows, scaled so dot products give the kernel."""
        num_cols = int(self._columns.max()) + 1
        batch_size = max(1, _MATRIX_CELLS // num_cols)
        for start in range(0, len(texts), batch_size):
            batch = texts.take(np.arange(start, min(start + batch_size, len(texts))))
            matrix = np.zeros((len(batch), num_cols), np.float32)
            rows = batch.owners
            matrix.ravel()[rows * num_cols + self._columns[batch.values]] = (
                batch.sizes**-0.5
            )[rows]
            matrix[:, 0] = 0
            yield matrix

    def kernel(self, texts: Ragged) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.block(
            [
                [
                    rows @ landmark_rows.T
                    for landmark_rows in self.presence(self.spectra)
                ]
                for rows in self.presence(texts)
            ]
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        """Column index of each hash slot. N-grams absent from all landmarks map to column 0."""
        used = np.zeros(1 << SLOT_BITS, bool)
        used[self.spectra.values] = True
        return np.cumsum(used, dtype=np.int32) * used


@dataclass(frozen=True)
class KernelRidge:
    """One-vs-rest kernel ridge regression, with target 1 for a class's texts and 0 otherwise."""

    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, landmarks: Landmarks, kernel: np.ndarray, targets: np.ndarray, ridge: float
    ) -> "KernelRidge":
        """Fit in the Nyström feature space, dropping linearly dependent landmark directions."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmarks.kernel(landmarks.spectra).astype(np.float64)
        )
        above_cutoff = eigenvalues > 1e-5
        whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        features = kernel @ whitening
        gram = features.T @ features + ridge * np.eye(above_cutoff.sum())
        return cls(landmarks, whitening @ np.linalg.solve(gram, features.T @ targets))

    def outputs(self, texts: Ragged) -> np.ndarray:
        """Compute class scores (kernel times coefficients) using precomputed n-gram weights."""
        return np.concatenate(
            [rows @ self._weights for rows in self.landmarks.presence(texts)]
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        weights, start = 0, 0
        for rows in self.landmarks.presence(self.landmarks.spectra):
            weights += rows.T @ self.coefficients[start : start + len(rows)]
            start += len(rows)
        return weights.astype(np.float32)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to lowercase if it is a letter or mark, and to a space otherwise."""
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in chars
    )
    return np.fromiter(map(ord, folded), np.uint32, sys.maxunicode + 1)

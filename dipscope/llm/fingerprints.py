"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of lower-cased words, each weighted 1 + ln(count). The probability
that two fingerprints match at a given sample equals the generalised Jaccard similarity of their
bags: the sum of per-word minimum weights divided by the sum of per-word maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import Ragged, Terms, mix64, make_text_udf
from dipscope.llm.documents import whole_text, with_struct_fields

SAMPLE_BYTES = 4

# Maximum draws held in memory, and draws computed per block (sized to fit the CPU cache).
_TABLE_DRAWS = 1 << 23
_BLOCK_DRAWS = 1 << 15


def add_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None, samples: int = 128
) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from the full ``text``, without a shuffle.

    Pass ``columns`` to map several output column names to their source text columns instead. A
    fingerprint depends only on the text, so duplicate rows get the same one and ids are ignored.
    Null, empty and blank texts get an all-zero fingerprint. Other columns pass through.
    """
    columns = dict(columns or {"fingerprint": "text"})

    def compute_fingerprints(*texts: pa.Array) -> pa.StructArray:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        num_rows = len(texts[0])
        signatures = compute_signatures(encoded.dictionary, samples)
        packed = Ragged(
            signatures.ravel(), samples * np.arange(len(signatures) + 1)
        ).to_bytes()
        fields = [
            packed.take(encoded.indices[i * num_rows :][:num_rows])
            for i in range(len(texts))
        ]
        return pa.StructArray.from_arrays(fields, list(columns))

    return_type = ", ".join(f"{name} binary" for name in columns)
    fingerprint_udf = make_text_udf(
        docs.sparkSession, compute_fingerprints, return_type
    )
    return with_struct_fields(docs, fingerprint_udf(*map(whole_text, columns.values())))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""

    def is_equal(start: Column) -> Column:
        return F.substring(left, start, SAMPLE_BYTES) == F.substring(
            right, start, SAMPLE_BYTES
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    return F.size(F.filter(starts, is_equal)) / F.size(starts)


def compute_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Return a 32-bit hash of the selected word and its quantised weight, per text and sample."""
    words = Terms.words(pc.utf8_lower(texts))
    bags, counts = words.codes.counted()
    word_count_pairs, pair_indices = np.unique(
        bags.values << 32 | counts, return_inverse=True
    )
    hashes = words.hashes()[word_count_pairs >> 32]
    log_weights = np.log1p(np.log(word_count_pairs & 0xFFFFFFFF)).astype(np.float32)

    seeds = mix64(np.arange(samples))
    non_empty_rows = np.flatnonzero(bags.sizes)
    non_empty_bags = list(Ragged(pair_indices, bags.offsets).take(non_empty_rows))
    selected = np.empty((len(non_empty_rows), samples), np.int64)
    chunk_size = max(1, _TABLE_DRAWS // max(1, len(word_count_pairs)))
    for start in range(0, samples, chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = _score_table(hashes, log_weights, seeds[chunk])
        for selected_row, bag in zip(selected, non_empty_bags):
            selected_row[chunk] = bag[scores.take(bag, axis=0).argmin(axis=0)]

    _, quantised_weights = _draw_weighted_sample(
        hashes[selected] ^ seeds, log_weights[selected]
    )
    signatures = np.zeros((len(texts), samples), "<u4")
    signatures[non_empty_rows] = (
        mix64(hashes[selected] + quantised_weights.astype(np.uint64)) >> 32
    )
    return signatures


def _score_table(
    hashes: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    scores = np.empty((len(hashes), len(seeds)), np.float32)
    block_size = max(1, _BLOCK_DRAWS // len(seeds))
    for start in range(0, len(hashes), block_size):
        block = slice(start, start + block_size)
        scores[block], _ = _draw_weighted_sample(
            hashes[block, None] ^ seeds, log_weights[block, None]
        )
    return scores


def _draw_weighted_sample(
    keys: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampling scores (the lowest is selected) and the quantised log weights.

    Both depend only on the key and the weight.
    """
    first_hash = mix64(keys)
    second_hash = mix64(first_hash)

    def to_uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
        bit_field = (bits >> 21 * field_index).astype(np.int32) & (1 << 21) - 1
        return (bit_field.astype(np.float32) + 0.5) * np.float32(2.0**-21)

    # The negative log of the product of two uniform variates follows a Gamma(2, 1) distribution.
    step_size = -np.log(to_uniform(first_hash, 0) * to_uniform(first_hash, 1))
    scale = -np.log(to_uniform(second_hash, 0) * to_uniform(second_hash, 1))
    offset = to_uniform(first_hash, 2)
    quantised_weights = np.floor(log_weights / step_size + offset)
    return (
        np.log(scale) - step_size * (quantised_weights - offset + 1),
        quantised_weights,
    )

"""Test bin packing against brute force, and packed sequences against the reference tokenizer."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from dipscope.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_instance
from dipscope.llm.packing import assemble_sequences, pack_documents, pack_pieces
from dipscope.llm.vocabulary import tokenizer_file
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def expand_bin_patterns(patterns):
    return [
        [size for size, count in pattern for _ in range(count)]
        for pattern, num_bins in patterns
        for _ in range(num_bins)
    ]


def brute_force_min_bins(items, capacity):
    @cache
    def search(remaining, free_space):
        if not remaining:
            return len(free_space)
        states = [(*free_space, capacity - remaining[0])]
        states += [
            (*free_space[:i], space - remaining[0], *free_space[i + 1 :])
            for i, space in enumerate(free_space)
            if space >= remaining[0]
        ]
        return min(search(remaining[1:], tuple(sorted(state))) for state in states)

    return search(tuple(sorted(Counter(items).elements(), reverse=True)), ())


def test_reduction_preserves_optimal_bin_count():
    rng = random.Random(0)
    for _ in range(1500):
        capacity = rng.randint(6, 40)
        sizes = range(
            rng.randint(1, capacity // 3), rng.randint(capacity // 2, capacity) + 1
        )
        items = Counter(rng.choices(sizes, k=rng.randint(1, 9)))
        fixed, remaining = reduce_instance(items, capacity)
        assert (
            Counter(sum(expand_bin_patterns(fixed), [])) + Counter(remaining) == items
        )
        assert all(
            sum(bin_items) <= capacity for bin_items in expand_bin_patterns(fixed)
        )
        assert len(expand_bin_patterns(fixed)) + brute_force_min_bins(
            remaining, capacity
        ) == brute_force_min_bins(items, capacity)


def test_reduction_fixes_singletons_exact_pairs_and_dominant_triples():
    fixed, remaining = reduce_instance(Counter([99, 70, 30, 50, 28, 21]), 100)
    assert (expand_bin_patterns(fixed), remaining) == (
        [[99], [70, 30], [50, 28, 21]],
        {},
    )
    irreducible = Counter([50, 40, 25, 24, 9, 8, 7])
    assert reduce_instance(irreducible, 100) == ([], irreducible)


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        items, loads = Counter(rng.choices(range(1, rng.randint(2, 31)), k=80)), []
        for size in sorted(items.elements(), reverse=True):
            best_load = max((load for load in loads if load + size <= 30), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, expand_bin_patterns(best_fit_decreasing(items, 30)))
        ) == sorted(loads)


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    items = {size: 10**10 // size for size in range(1, 1025)}
    plan = plan_bins(items, 1024)
    lower_bound = sum(size * count for size, count in items.items()) / 1024
    assert (
        len(plan) < 4 * 1024
        and lower_bound <= sum(num_bins for _, num_bins in plan) < 1.0001 * lower_bound
    )


def test_packed_sequences_preserve_all_token_ids(either_session):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS + [" a" * size for size in (62, 63, 64, 127, 128)]
    texts += [generate_text(seed, seed) for seed in range(60)]
    packed_df = pack_documents(
        create_documents_df(either_session, texts), path, 64, end_id=2
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    unpacked_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked_ids[piece.doc_id]) and (
            piece.length == 64 or not piece.piece
        )
        unpacked_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    reference_tokenizer = Tokenizer.from_file(str(path))
    assert unpacked_ids == [
        reference_tokenizer.encode(text or "").ids + [2] for text in texts
    ]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, unpacked_ids)) / 64 + 3


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_pieces_rejects_invalid_length(spark, length):
    pieces_df = literal_frame(
        spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(pieces_df, 10)

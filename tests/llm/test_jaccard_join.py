"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dipscope.llm import signature_forest
from dipscope.llm.batches import Ragged, sizes_to_offsets
from dipscope.llm.jaccard_join import jaccard_join
from dipscope.llm.shingles import SimilarityConfig
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

COLUMNS = ["n_shingles", "component_id", "n_links"]


def brute_force_jaccard_join(texts, width, threshold_pct):
    def extract_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - width + 1))
        return {tuple(words[start : start + width]) for start in starts if words}

    shingle_sets = [extract_shingles(text) for text in texts]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(map(len, shingle_sets), component_ids, link_counts))


def make_near_duplicates(seed, n_words, n_variants):
    """Generate near-duplicates by editing recent versions, so that similarity links form chains."""
    rng = random.Random(seed)
    versions = [generate_text(seed, n_words).split()]
    for _ in range(n_variants):
        version = list(rng.choice(versions[-4:]))
        pos = rng.choice([0, len(version), rng.randrange(len(version) + 1)])
        version[pos : pos + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(4)
        ).split()
        versions.append(version)
    return [" ".join(version) for version in versions]


@pytest.mark.parametrize(
    ("session", "width", "percent", "tile"),
    [("spark", 4, 85, 1 << 17), ("scaled_out", 5, 80, 600), ("spark", 1, 40, 2000)],
)
def test_jaccard_join_matches_brute_force(request, session, width, percent, tile):
    texts = EDGE_CASE_TEXTS * 2 + ["Two Words", "two\twords ", "ÉCOLE", "école"]
    for seed, (n_words, n_variants) in enumerate(
        [(3, 20), (9, 30), (30, 60), (70, 90), (400, 25)]
    ):
        texts += make_near_duplicates(seed, n_words, n_variants)
    random.Random(0).shuffle(texts)
    docs = create_documents_df(request.getfixturevalue(session), texts)
    expected = brute_force_jaccard_join(texts, width, percent)
    link_counts_df = jaccard_join(
        docs, width, percent / 100, count_links=True, tile_shingles=tile
    )
    assert collect_sorted_by_id(link_counts_df, *COLUMNS) == expected
    components_df = jaccard_join(docs, width, percent / 100, tile_shingles=tile)
    assert collect_sorted_by_id(components_df, *COLUMNS[:2]) == [
        row[:2] for row in expected
    ]


def test_similarity_threshold_is_exact(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    result = jaccard_join(create_documents_df(spark, texts), 4, 0.85, count_links=True)
    assert collect_sorted_by_id(result, *COLUMNS) == [
        (100, 0, 1),
        (85, 0, 1),
        (100, 2, 0),
        (84, 3, 0),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(1, 2)]
)
def test_shared_keys_exceed_skippable_keys_at_threshold(threshold):
    rng = np.random.default_rng(0)
    for size in range(1, 400):
        superset = rng.integers(2**64, size=int(size / threshold), dtype=np.uint64)
        shingle_sets = Ragged(
            np.append(superset[:size], superset),
            sizes_to_offsets([size, len(superset)]),
        )
        assert any(
            len(rows) == 2 and len(np.intersect1d(*keys)) > n_skippable
            for rows, n_skippable, keys in SimilarityConfig(1, threshold).part_keys(
                shingle_sets.sorted_sets()
            )
        )


@pytest.fixture
def tile_pairs(monkeypatch):
    """Capture the tile pairs that are sent to a task for comparison."""
    captured_pairs = []
    original_links_across = signature_forest._links_across

    def links_across_spy(pairs_df, *args):
        captured_pairs.extend(map(tuple, pairs_df.select("ours", "theirs").collect()))
        return original_links_across(pairs_df, *args)

    monkeypatch.setattr(signature_forest, "_links_across", links_across_spy)
    return captured_pairs


def test_upper_levels_prune_by_bitmap_and_size(spark, tile_pairs):
    def make_tile(node, shingles):
        return (
            0,
            node,
            False,
            [(node, 1, np.array(shingles, np.uint64).tobytes(), node)],
        )

    tiles = literal_frame(
        spark,
        [
            make_tile(0, range(100)),
            make_tile(1, range(500, 600)),
            make_tile(2, range(200)),
            make_tile(70, range(99)),
        ],
        "hood bigint, node bigint, alone boolean, "
        "sets array<struct<doc_id: bigint, copies: bigint, shingles: binary, label: bigint>>",
    )
    links = signature_forest.find_all_links(tiles, SimilarityConfig(1, Fraction(4, 5)))
    assert tile_pairs == [(0, 70)] and collect_sorted_by_id(
        links, "doc_id", "root"
    ) == [(0, 0), (70, 0)]


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, tile_pairs):
    texts = [f"{generate_text(0, 60)} number{i}" for i in range(2000)]
    result = jaccard_join(create_documents_df(spark, texts), tile_shingles=4000)
    assert collect_sorted_by_id(result, "component_id") == [0] * 2000
    assert 50 < len(tile_pairs) < 100

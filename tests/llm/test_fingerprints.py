"""Test that fingerprint collision rates match the weighted Jaccard similarity of bags of words."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from dipscope.llm.fingerprints import (
    add_fingerprints,
    estimate_similarity,
    compute_signatures,
)
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)


def generalised_jaccard(*texts):
    a, b = (
        Counter(
            {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
        )
        for text in texts
    )
    return (a & b).total() / (a | b).total()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "a a a"),
        ("a " * 50 + "b", "a " + "b " * 50),
        ("a b c", "d e f"),
        ("a b c", "c  b\na"),
        (generate_text(0, 400), generate_text(0, 200) + " " + generate_text(1, 200)),
        (generate_text(2, 3000), generate_text(2, 2900)),
    ]
    fingerprints_df = add_fingerprints(
        literal_frame(spark, pairs, "a string, b string"),
        {"of_a": "a", "of_b": "b"},
        samples=8192,
    )
    for a, b, estimate in fingerprints_df.select(
        "a", "b", estimate_similarity("of_a", "of_b")
    ).collect():
        exact = generalised_jaccard(a, b)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / 8192)
        )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, 50) for seed in range(20)] * 2
    expected = [
        compute_signatures(pa.array([text or ""]), 128).tobytes() for text in texts
    ]
    assert (
        collect_sorted_by_id(
            add_fingerprints(create_documents_df(spark, texts)), "fingerprint"
        )
        == expected
    )
    assert (
        expected[:3] == [bytes(512)] * 3 and len(set(expected)) == len(set(texts)) - 2
    )

"""Test text statistics and per-host boilerplate removal."""

import random
import re
from collections import Counter

from dipscope.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    table,
)

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["a " * 8, "a " * 9]
    texts += ["".join(rng.choices(["a ", "b#\n", "\n"], k=size)) for size in range(150)]
    result = apply_quality_rules(create_documents_df(spark, texts))
    assert collect_sorted_by_id(result, *STATISTICS) == [
        brute_force_statistics(text or "") for text in texts
    ]


def test_default_threshold_boundaries(spark):
    def make_repetitive_text(num_phrase_words, num_unique_words):
        phrase = [f"p{i}" for i in range(num_phrase_words)]
        return " ".join([*phrase, *(f"w{i}" for i in range(num_unique_words)), *phrase])

    texts = [
        make_repetitive_text(0, 19),
        make_repetitive_text(0, 20),
        make_repetitive_text(15, 70),
        make_repetitive_text(15, 69),
        None,
    ]
    result = apply_quality_rules(create_documents_df(spark, texts))
    assert collect_sorted_by_id(result, "kept") == [False, True, True, False, False]


def test_boilerplate_is_detected_per_host(either_session):
    def make_pages(first_id, count, host):
        return [
            (
                page,
                f"{generate_text(page, 30)}\n---\nPage {page} of OUR site{'!' * page}",
                "aa",
                host,
            )
            for page in range(first_id, first_id + count)
        ]

    rows = (
        make_pages(0, 6, "busy") + make_pages(10, 5, "quiet") + make_pages(20, 6, None)
    )
    result = apply_quality_rules(table(either_session, rows))
    assert collect_sorted_by_id(result, "text", "removed_lines", "kept") == [
        (text, [], True) if host == "quiet" else (text.rpartition("\n")[0], [2], True)
        for _, text, _, host in rows
    ]


def test_rejects_mostly_boilerplate_documents_and_counts_duplicates_once(spark):
    boilerplate = generate_text(99, 90)
    texts = [
        f"{boilerplate}\n{generate_text(size, size)}"
        for size in (19, 29, 30, 31, 32, 33)
    ]
    result = apply_quality_rules(
        create_documents_df(spark, texts + [generate_text(7, 40)] * 10)
    )
    assert (
        collect_sorted_by_id(result, "depleted", "kept")
        == [(True, False)] * 2 + [(False, True)] * 14
    )


def test_large_host_keeps_repeated_line_up_to_share_threshold(spark):
    texts = [
        generate_text(seed, 25) + "\nsee also" * (seed < 10) for seed in range(100)
    ]
    for share, expected_removed in ((0.1, 0), (0.09, 20)):
        result = apply_quality_rules(
            create_documents_df(spark, texts),
            limits=QualityThresholds(line_share=share),
        )
        assert sum(collect_sorted_by_id(result, "n_removed_words")) == expected_removed

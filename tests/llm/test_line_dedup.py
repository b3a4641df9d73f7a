"""Test line deduplication and banded edit distance against brute-force implementations."""

import random
from collections import Counter
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from dipscope.llm import edit_distance, line_dedup
from dipscope.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
)
from dipscope.llm.letter_counts import count_letters, count_unmatched_letters
from dipscope.llm.line_dedup import dedup_lines
from dipscope.llm.segment_keys import EditTolerance
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    levenshtein,
    add_typos,
    generate_text,
)


def brute_force_dedup_lines(texts, max_edits, min_chars):
    seen, cleaned = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            is_near_duplicate = len(line) >= min_chars and any(
                len(other) >= min_chars
                and abs(len(other) - len(line)) <= max_edits
                and levenshtein(line, other) <= max_edits
                for other in seen
            )
            if not is_near_duplicate and line not in seen:
                retained_lines.append(line)
            if line.strip(" \t\x0b\x0c\r"):
                seen.add(line)
        cleaned.append(None if text is None else "\n".join(retained_lines))
    return cleaned


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_is_exact_up_to_limit(spark, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(50))) for _ in range(600)]
    pairs = [
        (text, add_typos(text, rng.randrange(2 * limit + 4), rng)) for text in texts
    ]
    left, right = F.col("a"), F.col("b")
    df = literal_frame(
        spark, [*pairs, ("", ""), ("", "a")], "a string, b string"
    ).select(
        "*",
        banded_edit_distance(left, right, limit),
        passes_parity_filter(bigram_parity(left), bigram_parity(right), limit),
    )
    for a, b, distance, passes_filter in df.collect():
        assert distance == min(levenshtein(a, b), limit + 1), (a, b)
        assert passes_filter or distance > limit


def test_expression_size_is_independent_of_band_width(spark):
    narrow, wide = (
        str(banded_edit_distance(F.col("a"), F.col("b"), limit)) for limit in (2, 30)
    )
    assert wide.count("(") == narrow.count("(")


def test_distance_is_exact_across_blocks_with_special_characters(spark):
    # Synthetic data: random texts of regex metacharacters, paired with copies containing typos.
    rng = random.Random(0)
    alphabet = ".$|()[]{}^?*+\\QE \n\r\x00é😀"
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in [1, 31, 32, 33, 61, 62, 63, 94, 124, 200]
    ]
    pairs = [
        (text, add_typos(text, edits, rng, alphabet))
        for text in texts
        for edits in range(0, 60, 3)
    ]
    distance = banded_edit_distance(F.col("a"), F.col("b"), 30)
    df = literal_frame(spark, pairs, "a string, b string").select("*", distance)
    for a, b, actual in df.collect():
        assert actual == min(levenshtein(a, b), 31), (a, b)


def test_distance_skips_matching_substrings(spark, monkeypatch):
    # Synthetic data: a long line and a copy with edits at both ends.
    line = f"{generate_text(1, 20)} @ {generate_text(2, 20)}"
    df = literal_frame(spark, [(line, f"##{line}#")], "a string, b string")
    original_split = F.split

    def split_or_raise(text, pattern):
        return F.when(text.contains("@"), F.raise_error("walked")).otherwise(
            original_split(text, pattern)
        )

    monkeypatch.setattr(F, "split", split_or_raise)
    assert df.select(banded_edit_distance(F.col("a"), F.col("b"), 30)).first()[0] == 3


@pytest.mark.parametrize("limit", [3, 8, 30])
def test_distance_is_exact_with_skips_and_at_band_edges(spark, limit):
    # Synthetic data: random and periodic texts, either with typos or shifted by an amount
    # at or just beyond the edit limit.
    rng, pairs = random.Random(limit), []
    for alphabet in ["ab ", "abcdefgh\ufeff\ufffe\x00é😀"]:
        for period in [1, 2, 7, 140]:
            text = "".join(rng.choices(alphabet, k=period)) * (140 // period)
            pairs += [
                (text, add_typos(text, n, rng, alphabet))
                for n in (1, 2, limit, 2 * limit)
            ]
            for n_inserted in (0, 1, limit // 2, limit - 1, limit):
                for n_deleted in (limit - n_inserted, limit - n_inserted + 1):
                    pairs.append(
                        (text, "#" * n_inserted + text[: len(text) - n_deleted])
                    )
    distances = {pair: levenshtein(*pair) for pair in pairs}
    distances |= {(b, a): distance for (a, b), distance in distances.items()}
    left, right = F.col("a"), F.col("b")
    df = literal_frame(spark, list(distances), "a string, b string").select(
        "*",
        banded_edit_distance(left, right, limit),
        edit_distance.count_missing_segments(left, right, limit, 4),
    )
    for a, b, actual, lower_bound in df.collect():
        assert actual == min(distances[a, b], limit + 1), (a, b)
        assert lower_bound <= actual or actual > limit, (a, b)


def test_segments_outside_search_window_count_as_missing(spark):
    # Synthetic data: two random halves concatenated in both orders.
    rng = random.Random(0)
    first, second = (
        "".join(rng.choices("abcdefghijklmnopé😀", k=100)) for _ in range(2)
    )
    lower_bound = edit_distance.count_missing_segments(
        F.col("text"), F.lit(second + first), 30, 4
    )
    assert collect_sorted_by_id(
        create_documents_df(spark, [first + second]), lower_bound
    ) == [50]


def test_near_duplicate_check_short_circuits_on_best_candidate(spark, monkeypatch):
    line = generate_text(1, 80)
    best_candidate = f"{line} more"
    weaker_candidate = f"{line[:-40]}{' '.join(map(str, range(18)))}"

    def compute_distance_or_raise(left, right, *args):
        distance = banded_edit_distance(left, right, *args)
        return F.when(
            right == weaker_candidate, F.raise_error("compared in vain")
        ).otherwise(distance)

    monkeypatch.setattr(line_dedup, "banded_edit_distance", compute_distance_or_raise)
    has_near_duplicate = line_dedup._has_near_duplicate(
        F.col("text"), F.lit([weaker_candidate, best_candidate]), EditTolerance(2, 30)
    )
    assert collect_sorted_by_id(
        create_documents_df(spark, [line]), has_near_duplicate
    ) == [True]


def test_removes_later_duplicates_and_keeps_blank_lines(spark):
    line = "the quick brown fox jumps over it"
    texts = [
        f"{line}\n\nYes.\n{line}",
        "the quack brown fox jumps over i\n\nYep.\nYes.",
        "thy quick brawn fox jumps aver it",
        line,
    ]
    assert collect_sorted_by_id(
        dedup_lines(create_documents_df(spark, texts)),
        "text",
        "copied_lines",
        "edited_lines",
    ) == [
        (f"{line}\n\nYes.", [3], []),
        ("\nYep.", [3], [0]),
        (texts[2], [], []),
        ("", [0], []),
    ]


@pytest.mark.parametrize(("max_edits", "min_chars"), [(2, 20), (3, 7)])
def test_dedup_lines_matches_brute_force(either_session, max_edits, min_chars):
    rng = random.Random(max_edits)
    originals = [generate_text(seed, 1 + seed % 7) for seed in range(30)] + ["ab" * 12]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(
            add_typos(rng.choice(originals), rng.randrange(5), rng) for _ in range(5)
        )
        for _ in range(60)
    ]
    result = dedup_lines(
        create_documents_df(either_session, texts), max_edits, min_chars
    )
    assert collect_sorted_by_id(result, "text") == brute_force_dedup_lines(
        texts, max_edits, min_chars
    )


def test_finds_all_duplicates_in_skewed_bucket(spark):
    rng = random.Random(0)
    prefix = "all of these lines begin in the same way: "
    originals = [
        prefix + "".join(rng.choices("ghijklmnopqrstuv", k=18)) for _ in range(1500)
    ]
    variants = [line[:-9] + "a" + line[-8:] for line in originals]
    result = dedup_lines(create_documents_df(spark, originals + variants))
    assert collect_sorted_by_id(result, "text") == originals + [""] * 1500


def test_removes_paragraphs_with_one_or_two_replaced_words(spark):
    def replace_words(line, *positions):
        return " ".join(
            "replaced" if i in positions else word
            for i, word in enumerate(line.split())
        )

    originals = [generate_text(1, 20), generate_text(2, 40), generate_text(3, 400)]
    variants = [
        replace_words(originals[0], 7),
        *[replace_words(line, 0, 31) for line in originals[1:]],
    ]
    result = dedup_lines(
        create_documents_df(spark, ["\n".join(originals), "\n".join(variants)])
    )
    assert collect_sorted_by_id(result, "text", "edited_lines") == [
        ("\n".join(originals), []),
        ("", [0, 1, 2]),
    ]


def test_edit_limit_depends_on_shorter_line_length(either_session):
    def get_edit_limit(*lines):
        return min(max(min(map(len, lines)) // 10 - 1, 2), 30)

    # Synthetic data: random lines edited up to and just past their limit. The edits are spread
    # across segments so that as few segments as possible remain intact.
    rng, pairs = random.Random(0), []
    for length in [
        20,
        22,
        28,
        29,
        30,
        31,
        39,
        40,
        41,
        99,
        100,
        198,
        255,
        309,
        310,
        512,
    ]:
        for replacement, n_deleted in [("#", 0), ("#", 1), ("", 1)] * 2:
            for excess in (-1, 0, 1):
                line = variant = "".join(rng.choices("abcdefghijklmnopé😀", k=length))
                positions = [
                    pos
                    for n in range(4, length // 2 + 5, 10)
                    for pos in (n, length - 1 - n)
                ]
                positions = rng.sample(
                    positions[: get_edit_limit(line) + 1], get_edit_limit(line) + excess
                )
                for pos in sorted(positions, reverse=True):
                    variant = variant[:pos] + replacement + variant[pos + n_deleted :]
                pairs.append(rng.sample([line, variant], 2))

    expected_matches = [
        min(map(len, pair)) >= 20 and levenshtein(*pair) <= get_edit_limit(*pair)
        for pair in pairs
    ]
    result = dedup_lines(
        create_documents_df(either_session, ["\n".join(pair) for pair in pairs])
    )
    assert collect_sorted_by_id(result, "edited_lines") == [
        [1] if is_match else [] for is_match in expected_matches
    ]


def test_trims_jvm_memory_before_each_lookup_and_pass(spark, monkeypatch):
    trim_calls = []
    monkeypatch.setattr("dipscope.scale.memory._trim_jvm", trim_calls.append)
    line = generate_text(1, 20)
    assert collect_sorted_by_id(
        dedup_lines(create_documents_df(spark, [line, f"{line}!"])), "text"
    ) == [line, ""]
    assert trim_calls == [spark] * 3


@pytest.fixture
def candidate_rows(monkeypatch):
    """Capture the number of candidate rows that each pass sends for verification."""
    original_verified = line_dedup._verified
    counts = []

    def verified_spy(candidates, *args):
        counts.append(candidates.count())
        return original_verified(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    return counts


def test_lines_sharing_only_a_suffix_are_not_compared(spark, candidate_rows):
    # Synthetic data: random lines with a common suffix, plus a near-duplicate of the last line.
    rng = random.Random(0)
    suffix = " and so they lived happily ever after"
    lines = ["".join(rng.choices(ascii_letters, k=160)) + suffix for _ in range(100)]
    assert collect_sorted_by_id(
        dedup_lines(create_documents_df(spark, [*lines, f"#{lines[-1]}"])), "text"
    ) == [*lines, ""]
    assert sum(candidate_rows) == 1


def test_similar_non_duplicate_lines_are_not_expanded_into_pairs(spark, candidate_rows):
    # Synthetic data: a common prefix followed by permutations of the same letters, plus copies
    # edited in every later segment, so that only the prefix matches them to their originals.
    rng = random.Random(0)
    prefix = "Once upon a time, a "
    suffixes = ["".join(rng.sample(ascii_letters[:50] * 2, 100)) for _ in range(200)]
    variants = [
        "".join("#" if i % 10 == 4 else suffix[i] for i in range(100))
        for suffix in suffixes
    ]
    lines = [prefix + suffix for suffix in suffixes + variants]
    assert (
        collect_sorted_by_id(dedup_lines(create_documents_df(spark, lines)), "text")
        == lines[:200] + [""] * 200
    )
    assert sum(candidate_rows) < 5 * len(lines)


def test_counts_unmatched_letters_from_packed_histograms(spark):
    rng = random.Random(0)
    texts = [bytes(rng.choices(range(256), k=rng.randint(1, 511))) for _ in range(20)]
    texts += [b"\x00", b"/" * 511, b"a" * 511, b"\n\r "]
    df = literal_frame(spark, list(enumerate(texts)), "id int, text binary")
    counts = count_letters(df, ["id"], F.col("text")).select(F.struct("*"))
    lower_bound = count_unmatched_letters(F.col("a").getField, F.col("b").getField)
    pairs = (
        counts.toDF("a")
        .crossJoin(counts.toDF("b"))
        .select("a.id", "b.id", lower_bound)
        .collect()
    )
    histograms = [Counter(byte % 48 for byte in text) for text in texts]
    assert len(pairs) == len(texts) ** 2
    for a, b, actual in pairs:
        assert actual == max(
            (histograms[a] - histograms[b]).total(),
            (histograms[b] - histograms[a]).total(),
        )


def test_candidates_in_same_block_are_verified_in_one_batch(spark):
    docs = create_documents_df(spark, [f"line {i}" for i in range(200)])
    position = F.struct("doc_id", F.lit(0).alias("line_no"))
    is_probe = F.col("text") == "line 199"
    sketch_cols = dict.fromkeys(
        ["key", "block", *line_dedup._SKETCH_COLUMNS], F.ascii("text")
    )
    df = docs.withColumns(sketch_cols | {"place": position, "visits": is_probe}).drop(
        "doc_id", "text"
    )
    join_sides = df.where("visits"), df.where("not visits")
    assert (
        line_dedup._verified(*join_sides, docs, F.size("partners") == 199).count() == 1
    )

"""Test that segment keys prune unrelated pairs and find near-duplicates at any edit position."""

import random

import pytest
from pyspark.sql import functions as F

from dipscope.llm import line_dedup, segment_keys
from tests.llm.corpus import collect_sorted_by_id, create_documents_df

LETTERS = "abcdefghijklmnopé😀"


def test_lines_that_only_share_a_segment_are_not_compared(spark, monkeypatch):
    original_verified = line_dedup._verified
    pair_counts = []

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    # Synthetic data: random lines with a common prefix, and a near-duplicate of the last line.
    rng = random.Random(0)
    lines = ["It is the " + "".join(rng.choices(LETTERS, k=190)) for _ in range(40)]
    result = line_dedup.dedup_lines(
        create_documents_df(spark, [*lines, lines[-1] + "#"])
    )
    assert collect_sorted_by_id(result, "text") == [*lines, ""]
    assert sum(pair_counts) == 1


@pytest.mark.parametrize(
    ("limit", "value"), [("_TILE_SEGMENTS", 3000), ("_CROWD_LINES", 0)]
)
def test_detects_near_duplicates_regardless_of_edit_positions(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(f"dipscope.llm.segment_keys.{limit}", value)
    # Synthetic data: random lines, edited in all segments but one. Up to two edits are then
    # moved to other segments to vary the neighbours of the unedited segments.
    rng, pairs = random.Random(0), []
    for num_segments in [4, 5, 6, 7, 12] * 150 + [31] * 30:
        line = edited = "".join(rng.choices(LETTERS, k=10 * num_segments))
        edited_segments = rng.sample(range(num_segments), num_segments - 1)
        for _ in range(rng.randrange(3)):
            edited_segments[rng.randrange(num_segments - 1)] = rng.randrange(
                num_segments
            )
        delete_lengths = rng.choice([[0], [1], [0, 1]])
        for pos in sorted(
            (10 * segment + rng.randrange(10) for segment in edited_segments),
            reverse=True,
        ):
            edited = edited[:pos] + "#" + edited[pos + rng.choice(delete_lengths) :]
        pairs.append("\n".join(rng.sample([line, edited], 2)))
    result = line_dedup.dedup_lines(create_documents_df(spark, pairs))
    assert collect_sorted_by_id(result, "edited_lines") == [[1]] * len(pairs)


def test_near_duplicate_cluster_has_bounded_bucket_key_count(spark, monkeypatch):
    original_meetings = line_dedup._meetings
    key_counts = []

    def spy_meetings(keys_df, *args):
        key_counts.append(keys_df.count())
        return original_meetings(keys_df, *args)

    monkeypatch.setattr(line_dedup, "_meetings", spy_meetings)
    # Synthetic data: a random line, and variants with a variable-length number inserted.
    rng = random.Random(0)
    line = "".join(rng.choices(LETTERS, k=320))
    insertions = enumerate(rng.choices(range(320), k=200))
    variants = [
        f"{line[:pos]}{number}{'#' * (number % 9)}{line[pos:]}"
        for number, pos in insertions
    ]
    result = line_dedup.dedup_lines(create_documents_df(spark, [line, *variants]))
    assert collect_sorted_by_id(result, "text") == [line] + [""] * len(variants)
    assert sum(key_counts) < 25 * len(variants)


def test_detects_near_duplicates_when_cell_exceeds_tile_size(spark, monkeypatch):
    monkeypatch.setattr("dipscope.llm.segment_keys._TILE_SEGMENTS", 150)
    # Synthetic data: random lines of equal length, each with a near-duplicate.
    rng = random.Random(0)
    lines = ["".join(rng.choices(LETTERS, k=35)) for _ in range(100)]
    texts = [f"{line}\n#{line[1:-1]}#" for line in lines]
    assert (
        collect_sorted_by_id(
            line_dedup.dedup_lines(create_documents_df(spark, texts)), "text"
        )
        == lines
    )


def test_adjacent_segments_are_shuffled_together(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    shuffle_row_counts = []

    def spy_repartition(df, *args):
        if "cell" in df.columns:
            shuffle_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    # Synthetic data: a random line of 31 segments, and a near-duplicate.
    line = "".join(random.Random(0).choices(LETTERS, k=400))
    result = line_dedup.dedup_lines(create_documents_df(spark, [line, f"#{line}"]))
    assert collect_sorted_by_id(result, "text") == [line, ""]
    assert sum(shuffle_row_counts) == 2 * 8


def test_most_probes_of_unrelated_lines_are_filtered_before_join(spark, monkeypatch):
    original_matches = segment_keys._matches
    counts = []

    def spy_matches(probes_df, indexed_df, *args):
        counts.append((probes_df.where("shift != 0").count(), indexed_df.count()))
        return original_matches(probes_df, indexed_df, *args)

    monkeypatch.setattr(segment_keys, "_matches", spy_matches)
    # Synthetic data: random lines, each with 450 shifted probes.
    rng = random.Random(0)
    lines = ["".join(rng.choices(LETTERS, k=400)) for _ in range(50)]
    assert (
        collect_sorted_by_id(
            line_dedup.dedup_lines(create_documents_df(spark, lines)), "text"
        )
        == lines
    )
    [(num_shifted, num_indexed)] = counts
    assert num_indexed == 31 * len(lines) and num_shifted < 45 * len(lines)


def test_distinguishes_multibyte_characters_with_same_last_byte(spark):
    # Synthetic data: one random line in scripts with two, three and four bytes per character,
    # and a shorter near-duplicate of each.
    offsets = random.Random(0).choices(range(32), k=120)
    lines = [
        "".join(chr(base + offset) for offset in offsets)
        for base in (0x440, 0x4E00, 0x1F600)
    ]
    near_duplicates = [f"#{line[4:60]}é{line[64:-2]}" for line in lines]
    result = line_dedup.dedup_lines(create_documents_df(spark, lines + near_duplicates))
    assert collect_sorted_by_id(result, "text") == lines + [""] * 3


def test_bucket_names_are_not_broadcast(spark, monkeypatch):
    original_broadcast = F.broadcast
    broadcast_columns = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.extend(df.columns) or original_broadcast(df),
    )
    # Synthetic data: a random line and a near-duplicate.
    line = "".join(random.Random(0).choices(LETTERS, k=60))
    assert collect_sorted_by_id(
        line_dedup.dedup_lines(create_documents_df(spark, [line, f"#{line}"])), "text"
    ) == [line, ""]
    assert broadcast_columns and "name" not in broadcast_columns


def test_oversized_cell_does_not_increase_shuffled_rows_per_line(spark, monkeypatch):
    original_found = segment_keys._found
    shuffle_row_counts = []

    def spy_found(excerpts_df, *args):
        shuffle_row_counts.append(excerpts_df.count())
        return original_found(excerpts_df, *args)

    monkeypatch.setattr(segment_keys, "_found", spy_found)
    monkeypatch.setattr(segment_keys, "_TILE_SEGMENTS", 124)
    # Synthetic data: random lines whose near-duplicates each keep a different one of 31 segments.
    rng, pairs = random.Random(0), []
    positions = [pos for n in range(4, 160, 10) for pos in (n, 399 - n)][:31]
    for unedited_pos in positions:
        line, edit_positions = "".join(rng.choices(LETTERS, k=400)), set(positions) - {
            unedited_pos
        }
        edited = "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(line)
        )
        pairs.append(f"{line}\n{edited}")
    assert (
        collect_sorted_by_id(
            line_dedup.dedup_lines(create_documents_df(spark, pairs)), "edited_lines"
        )
        == [[1]] * 31
    )
    assert sum(shuffle_row_counts) == 62 * 8

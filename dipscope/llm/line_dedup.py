"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011). With k edits
allowed, k + 1 segments are taken from a line, so a near duplicate contains at least one unchanged.
Segments are taken alternately from both ends, which leaves only a few positions to check regardless
of the duplicate's length. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.llm.documents import (
    bind,
    deduplicate_documents,
    split_lines,
    empty_line_numbers,
    left_join_on_doc_id,
    remove_lines,
)
from dipscope.llm.edit_distance import (
    MAX_LIMIT,
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
    count_missing_segments,
)
from dipscope.llm.letter_counts import (
    COUNT_COLUMNS,
    ColumnGetter,
    count_letters,
    count_unmatched_letters,
)
from dipscope.llm.segment_keys import (
    EditTolerance,
    concat_head_and_tail,
    generate_blocking_keys,
    with_head_and_tail,
)
from dipscope.scale.joins import join_one_to_one, lookup_join
from dipscope.scale.memory import release_freed_memory
from dipscope.scale.pinning import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from dipscope.session import shuffle_partitions

# Even the shortest lines may differ by this many edits.
_MIN_EDITS = 2

# Above this many edits, unrelated lines also pass the parity filter.
_PARITY_EDITS = 8

# A long line has dozens of segments, so a large corpus shuffles them in this many sequential parts.
_INDEX_PARTS = 4

# Each pass extends the search range within an index bucket by this factor.
_SEARCH_GROWTH_FACTOR = 32

# A bucket is distributed across tasks in blocks of about this many lines.
_BLOCK_LINES = 1024

# Approximate size in bytes and maximum line count of a batch of probe lines.
_BATCH_BYTES = 1 << 16
_BATCH_LINES = 64

# A probe short-circuits on its first match in a candidate batch, so these hold about a whole block.
_CANDIDATE_BATCH_BYTES = 1 << 20

# Columns used to filter candidate pairs within a bucket without reading the line text.
_SKETCH_COLUMNS = (
    "place",
    "chars",
    "parity",
    "holds",
    "prior_keys",
    "prior_held",
    *COUNT_COLUMNS,
)


def dedup_lines(
    docs: DataFrame, max_edits: int | None = None, min_chars: int = 20
) -> DataFrame:
    """Remove from ``text`` every exact or near duplicate of an earlier line in the corpus.

    By default, two lines may differ by one edit per ten characters of the shorter line beyond its
    first ten, clamped to between 2 and 30, so a paragraph with a few replaced words counts as a
    near duplicate. ``max_edits`` sets a fixed limit for all lengths instead.

    Lines are ordered by ``doc_id`` and then by position, and the earlier line counts even if it
    is itself removed. Lines shorter than ``min_chars`` must match exactly, as two edits turn any
    short word into another; blank lines are always kept. Adds ``copied_lines`` and
    ``edited_lines``: the zero-based numbers of the lines removed as exact and near duplicates.

    A document that loses every line is kept with an empty text, and a null text stays null. Null
    and duplicate ids are handled by ``deduplicate_documents``; other columns pass through.
    """
    bounds = (_MIN_EDITS, MAX_LIMIT) if max_edits is None else (max_edits, max_edits)
    tolerance = EditTolerance(*bounds)
    if min_chars <= 2 * tolerance.least:
        raise ValueError(
            f"min_chars must be more than twice the {tolerance.least} edits allowed"
        )
    docs = deduplicate_documents(docs)
    texts = docs.select("doc_id", "text")
    lines = texts.select(
        "doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    )
    lines = lines.where(_not_blank())

    exact_duplicates = checkpoint(_find_exact_duplicates(lines))
    near_duplicates = _find_near_duplicates(
        texts,
        _sketch_distinct_lines(texts, exact_duplicates, min_chars, tolerance),
        tolerance,
    )
    removed = exact_duplicates.select("place.*", F.lit(True).alias("exact"))
    removed = removed.union(near_duplicates.select("place.*", F.lit(False)))

    output_conditions = {
        "copied_lines": F.col("exact"),
        "edited_lines": ~F.col("exact"),
    }
    removed_by_doc = removed.groupBy("doc_id").agg(
        *[
            F.sort_array(F.collect_list(F.when(condition, F.col("line_no")))).alias(
                name
            )
            for name, condition in output_conditions.items()
        ]
    )
    return (
        left_join_on_doc_id(docs, removed_by_doc)
        .withColumns(
            {name: F.coalesce(name, empty_line_numbers()) for name in output_conditions}
        )
        .withColumn("text", remove_lines(F.col("text"), F.concat(*output_conditions)))
    )


def _line_location() -> Column:
    return F.struct("doc_id", "line_no").alias("place")


def _not_blank() -> Column:
    return F.ltrim("line", F.lit(" \t\x0b\x0c\r")) != ""


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the location (``place``) of every line that is identical to an earlier one."""
    digests = checkpoint(
        lines.select(_line_location(), F.unhex(F.md5("line")).alias("digest"))
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(digests, duplicate_groups, ["digest"])
        .where("place > first")
        .select("place")
    )


def _collect_line_numbers(locations: DataFrame) -> DataFrame:
    return locations.groupBy("place.doc_id").agg(
        F.collect_set("place.line_no").alias("numbers")
    )


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return F.transform(
        line_numbers,
        lambda line_no: F.struct(
            line_no.alias("line_no"), lines[line_no].alias("line")
        ),
    )


def _sketch_distinct_lines(
    texts: DataFrame,
    exact_duplicates: DataFrame,
    min_chars: int,
    tolerance: EditTolerance,
) -> CheckpointedFrame:
    """Build a sketch of each distinct line with at least ``min_chars`` characters.

    A sketch holds the line's first ``place``, ``head``, ``tail``, ``chars`` and ``parity``.
    """

    def drop_exact_duplicates(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        return _select_lines(
            lines,
            F.array_except(line_numbers, F.coalesce("numbers", empty_line_numbers())),
        )

    line, num_chars = F.col("line"), F.col("chars")
    parity = F.when(tolerance.edits(num_chars) <= _PARITY_EDITS, bigram_parity(line))
    lines = (
        left_join_on_doc_id(texts, _collect_line_numbers(exact_duplicates))
        .select(
            "doc_id", F.inline(bind(split_lines(F.col("text")), drop_exact_duplicates))
        )
        .withColumn("chars", F.length(line))
        .where(_not_blank() & (num_chars >= min_chars))
    )
    output_columns = _line_location(), "head", "tail", num_chars, parity.alias("parity")
    return checkpoint_with_metrics(
        with_head_and_tail(lines, tolerance).select(*output_columns)
    )


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the ``line`` text at each ``place``."""
    selected_lines = bind(
        split_lines(F.col("text")), lambda lines: _select_lines(lines, F.col("numbers"))
    )
    return (
        join_one_to_one(texts, _collect_line_numbers(locations), ["doc_id"])
        .select("doc_id", F.inline(selected_lines))
        .select(_line_location(), "line")
    )


def _find_near_duplicates(
    texts: DataFrame, lines: CheckpointedFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the ``place`` of each distinct line within the edit tolerance of an earlier one.

    One match is enough to mark a duplicate. Each bucket is therefore searched in passes of growing
    range that probe only the unmatched lines, so a large cluster is never expanded into all pairs.
    The last pass reaches the end of the largest bucket.
    """
    num_parts = 1 if lines.fits_one_task else _INDEX_PARTS
    index = _meetings(
        generate_blocking_keys(lines.frame, num_parts, tolerance), lines.frame
    )
    max_position = index.agg(F.max("turn")).first()[0] or 0

    is_candidate = _is_candidate_pair(
        _column_getter("ours"), _column_getter("theirs"), tolerance
    )
    candidates = F.filter(
        "partners",
        lambda candidate: _is_candidate_pair(F.col, candidate.getField, tolerance),
    )
    has_match = _has_near_duplicate(F.col("line"), candidates["line"], tolerance)

    matched = index.select("place").limit(0)
    start, stop = 0, 1
    while start <= max_position:
        release_freed_memory(texts.sparkSession)
        unmatched = index.where("turn > 0").join(matched, "place", "left_anti")
        probe_rows, candidate_rows = _find_candidates(
            unmatched, index, start, stop, is_candidate
        )
        new_matches = _verified(probe_rows, candidate_rows, texts, has_match)
        matched = checkpoint(matched.union(new_matches).distinct())
        start, stop = stop, stop * _SEARCH_GROWTH_FACTOR
    return matched


def _meetings(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the index of multi-line buckets from the output of ``generate_blocking_keys``.

    Each row has a line's sketch and its search position in the bucket (``turn``). Each key joins to
    one summary row per bucket, so no pairs are generated here. Buckets are checkpointed first, as
    AQE only splits skewed keys in joins between plain shuffles. ``prior_keys`` lists the same
    line's smaller buckets, and ``prior_held`` the subset where ``holds`` is true.
    """
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    members = checkpoint(keys.join(checkpoint(buckets.where("size > 1")), "key"))
    members = members.select("*", "place.*")
    line_key = ["doc_id", "line_no"]
    line_ends = lines.select("place.*", concat_head_and_tail().alias("ends")).join(
        members, line_key, "left_semi"
    )

    # A bucket's first line is the most likely original; the others are searched in hash order.
    hashed_position = 1 + F.pmod(F.xxhash64("key", "place"), F.col("size") - 1)
    size_window = Window.partitionBy(line_key).orderBy("size", "key")
    prior_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    new_columns = {
        "turn": F.when(F.col("place") > F.col("first"), hashed_position).otherwise(0),
        "prior_keys": F.collect_list("key").over(prior_window),
        "prior_held": F.collect_list(F.when(F.col("holds"), F.col("key"))).over(
            prior_window
        ),
    }
    with_counts = members.join(
        count_letters(line_ends, line_key, F.col("ends")), line_key
    )
    return checkpoint(
        with_counts.withColumns(new_columns).select(
            "key", "size", "turn", *_SKETCH_COLUMNS
        )
    )


def _column_getter(alias: str) -> ColumnGetter:
    return lambda name: F.col(f"{alias}.{name}")


def _is_candidate_pair(
    probe: ColumnGetter, candidate: ColumnGetter, tolerance: EditTolerance
) -> Column:
    """Check that a line may match an earlier one in its bucket and no smaller bucket pairs them."""
    max_edits = tolerance.edits(F.least(probe("chars"), candidate("chars")))
    return (
        (probe("holds") | candidate("holds"))
        & (candidate("place") < probe("place"))
        & (F.abs(probe("chars") - candidate("chars")) <= max_edits)
        & F.coalesce(
            passes_parity_filter(probe("parity"), candidate("parity"), max_edits),
            F.lit(True),
        )
        & (count_unmatched_letters(probe, candidate) <= max_edits)
        & ~F.arrays_overlap(probe("prior_keys"), candidate("prior_held"))
        & ~F.arrays_overlap(probe("prior_held"), candidate("prior_keys"))
    )


def _find_candidates(
    probes: DataFrame, index: DataFrame, start: int, stop: int, is_candidate: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the probes with a candidate in positions ``[start, stop)``, and those candidates.

    Each line has one row per ``block`` of its bucket, however many comparisons it needs there.
    """
    last_block = F.floor((F.least("size", F.lit(stop)) - 1) / _BLOCK_LINES)
    blocks = F.explode(F.sequence(F.lit(start // _BLOCK_LINES), last_block))
    replicated_probes = probes.where(F.col("size") > start).select(
        "key", blocks.alias("block"), *_SKETCH_COLUMNS
    )
    index_slice = index.where(F.col("turn").between(start, stop - 1)).select(
        "key", F.floor(F.col("turn") / _BLOCK_LINES).alias("block"), *_SKETCH_COLUMNS
    )
    left = replicated_probes.alias("ours").hint("merge")
    right = index_slice.alias("theirs")
    join_condition = (
        F.expr("ours.key = theirs.key and ours.block = theirs.block") & is_candidate
    )
    probe_rows = left.join(right, join_condition, "left_semi").withColumn(
        "visits", F.lit(True)
    )
    candidate_rows = right.join(left, join_condition, "left_semi").withColumn(
        "visits", F.lit(False)
    )
    combined = checkpoint(probe_rows.union(candidate_rows))
    return combined.where("visits"), combined.where("not visits")


def _verified(
    visitors: DataFrame, partners: DataFrame, texts: DataFrame, has_match: Column
) -> DataFrame:
    """Verify probes (``visitors``) against the candidates (``partners``) in their block.

    Returns the ``place`` of each matching probe, possibly more than once. Within a block, every
    probe batch is joined to every candidate batch, so text is never shuffled per pair. These tiles
    are small but CPU-intensive, so their partitions are not coalesced by size.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    block_key = ["key", "block"]
    combined = visitors.union(partners)
    is_probe = F.col("visits")
    row = F.struct("line", *_SKETCH_COLUMNS)
    block_window = Window.partitionBy(block_key).orderBy("visits", "place")
    row_bytes = F.greatest(F.octet_length("line"), F.lit(_BATCH_BYTES // _BATCH_LINES))
    cumulative_bytes = F.sum(row_bytes).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_bytes = F.when(is_probe, _BATCH_BYTES).otherwise(_CANDIDATE_BATCH_BYTES)
    # Both sides of the tile join reuse the same shuffle by block, so the texts are scanned once.
    batches = (
        combined.join(_lookup_lines(texts, combined).hint("merge"), "place")
        .withColumn("batch", F.floor(cumulative_bytes / batch_bytes))
        .groupBy(*block_key, "batch")
    )

    def aggregate_batches(name: str, condition: Column) -> DataFrame:
        aggregated = batches.agg(F.collect_list(F.when(condition, row)).alias(name))
        return aggregated.where(F.size(name) > 0).withColumnRenamed(
            "batch", f"{name}_batch"
        )

    return (
        aggregate_batches("visitors", is_probe)
        .join(aggregate_batches("partners", ~is_probe).hint("merge"), block_key)
        .where(F.array_min("partners.place") < F.array_max("visitors.place"))
        .repartition(num_partitions, *block_key, "visitors_batch", "partners_batch")
        .select("partners", F.inline("visitors"))
        .where(has_match)
        .select("place")
    )


def _has_near_duplicate(
    line: Column, candidates: Column, tolerance: EditTolerance
) -> Column:
    """Check whether a line is a near duplicate of any candidate.

    A cheap lower bound prunes unrelated lines before the exact distance is computed. The rest are
    checked until one matches, starting with those that have the fewest words not in ``line``.
    """

    def get_max_edits(candidate: Column) -> Column:
        return tolerance.edits(F.least(F.length(line), F.length(candidate)))

    def passes_segment_filter(candidate: Column) -> Column:
        return count_missing_segments(
            line, candidate, tolerance.most, piece_chars=4
        ) <= get_max_edits(candidate)

    def with_sort_key(candidate: Column) -> Column:
        new_words = F.array_except(F.split(candidate, " "), F.split(line, " "))
        return F.struct(F.size(new_words).alias("new_words"), candidate.alias("text"))

    def has_match(remaining: Column) -> Column:
        sorted_candidates = F.when(
            F.size(remaining) > 1,
            F.sort_array(F.transform(remaining, with_sort_key))["text"],
        )
        return F.exists(
            sorted_candidates.otherwise(remaining),
            lambda candidate: banded_edit_distance(line, candidate, tolerance.most)
            <= get_max_edits(candidate),
        )

    return bind(F.filter(candidates, passes_segment_filter), has_match)

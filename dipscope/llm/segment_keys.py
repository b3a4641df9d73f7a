"""Blocking keys for matching near-duplicate lines, generated without shuffling every probe.

A line that allows k edits is split into k + 1 segments, taken alternately from its head and tail.
By the pigeonhole principle, one end has fewer edits than segments. Scanning inwards from that end,
take the first segment at which the segment count exceeds the edit count. It is unchanged, it has
shifted by at most its depth, and the preceding segment has at most one edit, so one half of that
segment is also unchanged. If it is the outermost segment, then either one of the next three halves
is unchanged, or a deeper segment also qualifies. A key combines a segment with such a half, so
unrelated lines rarely share a key.

Each probe joins to a single summary row, regardless of how many lines contain its segment. A Bloom
filter in that row rejects most keys that none of those lines contain. Lines that match on a key are
bucketed by their minimum line hash, so the hundreds of keys shared by a cluster of near-duplicates
collapse into a few buckets. Merging buckets may add candidates, but never drops any.
"""

from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.llm.documents import last_bytes
from dipscope.llm.sieves import build_bloom_filters, might_contain, bloom_filter_size
from dipscope.scale.memory import release_freed_memory
from dipscope.scale.pinning import checkpoint
from dipscope.session import default_settings, shuffle_partitions

# Segment length, which is also the number of characters required per additional allowed edit.
_SEGMENT_CHARS = 10

# Number of adjacent half-segments used for an outermost segment. Other segments use one fewer.
_HALVES = 3

# Maximum lines a segment summary can identify. Above this, the lines emit their own keys.
_CROWD_LINES = 1

# Number of bits each key sets in the 64-bit Bloom filter of its segment summary.
_BLOOM_BITS = 5

# Approximate limit on the number of segment summaries a task holds in memory.
_TILE_SEGMENTS = 1_000_000

# Maximum adjacent segments shuffled as one excerpt. They are grouped because their margins overlap.
_RUN_SEGMENTS = 4

# Each tile rescans all excerpts, so first try raising the default task count by up to this factor.
_TASK_FACTOR = 8

# Avoid reshuffling on all join keys when the rows are already partitioned by one of them.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Nearly every segment is its own group, so a small first-level hash map only adds a lookup.
_SINGLE_LEVEL_AGG_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}

_LINE_COLUMNS = ("doc_id", "line_no", "chars", "parity")


class EditTolerance(NamedTuple):
    """Lower and upper bounds on the allowed edit distance, which scales with line length."""

    least: int
    most: int

    def edits(self, length: Column) -> Column:
        scaled_edits = F.floor(length / _SEGMENT_CHARS).cast("int") - 1
        return F.least(F.greatest(scaled_edits, F.lit(self.least)), F.lit(self.most))

    def segment_chars(self, length: Column) -> Column:
        """Return the segment width, reduced for lines too short to fit enough full segments."""
        return F.least(
            F.floor(length / (self.least + 1)).cast("int"), F.lit(_SEGMENT_CHARS)
        )


class _TileLayout(NamedTuple):
    """How a run's segments are tiled: into ``layers`` by depth and ``slices`` by content hash.

    Layers partition the probes, whereas every slice regenerates all of them. The fields are
    ordered from most to least expensive, so layouts compare by cost.
    """

    slices: int
    layers: int
    tasks: int


def with_head_and_tail(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Add ``head`` and reversed ``tail`` as ``last_bytes``, truncated to the length keys need."""
    depth = F.greatest(F.shiftright(tolerance.edits(F.col("chars")), 1), F.lit(2))
    max_chars = (depth + 1) * _SEGMENT_CHARS + F.greatest(
        depth, F.lit(_SEGMENT_CHARS // 2)
    )
    ends = {
        "head": F.left("line", max_chars),
        "tail": F.reverse(F.right("line", max_chars)),
    }
    return lines.withColumns(ends).withColumns(
        {name: last_bytes(F.col(name)) for name in ends}
    )


def concat_head_and_tail() -> Column:
    """Concatenate the bytes kept by ``with_head_and_tail``, without repeating any overlap.

    The result covers the whole line until the edit tolerance reaches its cap, and has a fixed
    length beyond that. Any single edit therefore adds at most one byte and removes at most one.
    """
    return F.concat("head", F.substring("tail", 1, F.col("chars") - F.length("head")))


def length_bitmask(shortest: Column, longest: Column) -> Column:
    """Encode a range of lengths as a circular 64-bit mask, with four lengths per bit."""
    first_bit = F.shiftright(shortest, 2)
    last_bit = F.shiftright(longest, 2)
    mask = (
        F.call_function("shiftleft", F.lit(2).cast("bigint"), last_bit - first_bit) - 1
    )
    wrapped = F.call_function("shiftrightunsigned", mask, -first_bit)
    return F.call_function("shiftleft", mask, first_bit).bitwiseOR(wrapped)


def generate_blocking_keys(
    lines: DataFrame, num_batches: int, tolerance: EditTolerance
) -> DataFrame:
    """Return one row per line and ``key`` of a bucket that it may share with another line.

    ``lines`` must come from ``with_head_and_tail``; ``place``, ``chars`` and ``parity`` pass
    through. For each near-duplicate pair, the longer line probes a key that the other contains
    (flagged by ``holds``), and both get a row in the same bucket. Segments are shuffled in up to
    ``num_batches`` sequential batches.
    """
    length_counts = checkpoint(lines.groupBy("chars").count())
    runs = [
        start for start in range(tolerance.most + 1) if start // 2 % _RUN_SEGMENTS == 0
    ]

    def match_batch(batch: list[int]) -> DataFrame:
        loads = checkpoint(_estimate_cell_loads(length_counts, batch, tolerance))
        return _found(
            _extract_excerpts(_cells(lines, batch, tolerance)), loads, tolerance
        )

    batches = [runs[i::num_batches] for i in range(min(num_batches, len(runs)))]
    matches = reduce(DataFrame.union, map(match_batch, batches))
    bucket_ids = matches.groupBy("key").agg(
        F.least("key", F.min(_line_hash())).alias("name")
    )
    # A segment's sole source line gets no match row, but the lines that match it carry its hash.
    self_keys = lines.select("place.*", "chars", "parity").select(
        _line_hash().alias("key"), *_LINE_COLUMNS, F.lit(True).alias("holds")
    )
    # Checkpoint the bucket IDs first, since AQE only splits skewed keys between plain shuffles.
    bucketed = matches.union(self_keys).join(checkpoint(bucket_ids), "key")
    keys = _merged(bucketed.withColumn("key", F.col("name")))
    location = F.struct("doc_id", "line_no").alias("place")
    return checkpoint(keys.select("key", location, "chars", "parity", "holds"))


def _found(
    excerpts: DataFrame, loads: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Match lines against the excerpts. Each ``key`` is the minimum hash of its source lines."""
    release_freed_memory(excerpts.sparkSession)
    layout = _choose_layout(loads)
    # The generator blocks filter pushdown and column pruning, so all readers reuse one shuffle.
    fields = F.struct(*excerpts.drop("cell").columns)
    cells = excerpts.repartition(layout.tasks, "cell").select(
        "cell", F.inline(F.array(fields))
    )
    tiles = product(range(layout.layers), range(layout.slices))
    matches = [
        _probe_segment_keys(cells, loads, tile, layout, tolerance) for tile in tiles
    ]
    with default_settings(
        excerpts.sparkSession, _COPARTITIONED_JOIN_CONF | _SINGLE_LEVEL_AGG_CONF
    ):
        return checkpoint(_merged(reduce(DataFrame.union, matches)))


def _estimate_cell_loads(
    length_counts: DataFrame, runs: list[int], tolerance: EditTolerance
) -> DataFrame:
    """Estimate the segment count (``load``) of each cell's largest layer, per value of ``layers``.

    ``length_counts`` has the ``count`` of lines of each length.
    """
    segments_per_layer = F.ceil((F.col("inner") - F.col("outer") + 1) / F.col("layers"))
    return (
        _cells(length_counts, runs, tolerance)
        .withColumn("layers", F.explode(F.sequence(F.lit(1), F.lit(_RUN_SEGMENTS))))
        .groupBy("layers", "cell")
        .agg(F.sum(F.col("count") * segments_per_layer).alias("load"))
    )


def _choose_layout(loads: DataFrame) -> _TileLayout:
    """Choose the cheapest tiling and task count for which every task's cells fit in memory."""
    base_tasks = shuffle_partitions(loads.sparkSession)
    task_counts = range(
        base_tasks, base_tasks * _TASK_FACTOR + 1, max(base_tasks // _TASK_FACTOR, 1)
    )
    layouts = (
        loads.withColumn("tasks", F.explode(F.lit(list(task_counts))))
        .groupBy("layers", "tasks", F.pmod(F.hash("cell"), "tasks"))
        .agg(F.sum("load").alias("load"))
        .groupBy("layers", "tasks")
        .agg(F.ceil(F.max("load") / _TILE_SEGMENTS).alias("slices"))
        .select(*_TileLayout._fields)
    )
    return min(
        map(_TileLayout._make, layouts.collect()), default=_TileLayout(1, 1, base_tasks)
    )


def _merged(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key", *_LINE_COLUMNS).agg(F.bool_or("holds").alias("holds"))


def _line_hash() -> Column:
    return F.xxhash64("doc_id", "line_no")


def _cells(lines: DataFrame, runs: list[int], tolerance: EditTolerance) -> DataFrame:
    """Explode each line into one row per ``cell``, a combination of length band and segment run.

    A run is identified by its first segment and spans depths ``outer`` to ``inner``. A line is also
    replicated to the bands of its longer candidates as a ``guest``, only to act as a match target.
    """
    length = F.col("chars")
    run = F.col("run")
    outer = F.shiftright("run", 1)
    edits = tolerance.edits(length)
    min_edits = tolerance.least
    widths = F.sequence(
        *[tolerance.segment_chars(length + delta) for delta in (-min_edits, min_edits)]
    )
    inner = outer + F.least(F.shiftright(edits - run, 1), F.lit(_RUN_SEGMENTS - 1))
    return (
        lines.withColumns(
            {
                "first_band": _length_band(length),
                "last_band": _length_band(length + edits),
            }
        )
        .withColumn("width", F.explode(widths))
        .withColumn("run", F.explode(F.lit(runs)))
        .where(run <= edits)
        .withColumns({"outer": outer, "inner": inner})
        .withColumn("band", F.explode(F.sequence("first_band", "last_band")))
        .withColumns(
            {"cell": F.hash("band", "run"), "guest": F.expr("band > first_band")}
        )
    )


def _extract_excerpts(cells: DataFrame) -> DataFrame:
    """Extract the ``excerpt`` around each run, with its character offset in ``skipped``."""
    outer = F.col("outer")
    inner = F.col("inner")
    width = F.col("width")
    offset = F.greatest((outer - 1) * width - outer - 1, F.lit(0))
    min_stop = width + _HALVES * F.shiftright(width, 1) + _HALVES - 1
    stop = F.greatest((inner + 1) * width + inner, min_stop)
    head_or_tail = F.when(F.col("run") % 2 == 0, F.col("head")).otherwise(F.col("tail"))
    return cells.select(
        *("cell", "outer", "inner", "width", "guest", "place.*", "chars", "parity"),
        offset.alias("skipped"),
        F.substring(head_or_tail, offset + 1, stop - offset).alias("excerpt"),
    )


def _length_band(length: Column) -> Column:
    """Bin lengths into bands about twice the edit tolerance wide: 20% of the length, up to 60."""
    return F.floor(
        5 * F.ln(F.least(length, F.lit(300))) + F.greatest(length, F.lit(300)) / 60
    )


def _probe_segment_keys(
    cells: DataFrame,
    loads: DataFrame,
    tile: tuple[int, int],
    layout: _TileLayout,
    tolerance: EditTolerance,
) -> DataFrame:
    """Find each line's matching keys within one tile of segments, without a shuffle.

    Most probes match no segment. The cell's Bloom filter drops them inside the codegen loop that
    produces them, so they never reach the join.
    """
    depth = F.col("depth")
    pos = F.col("at")
    base_pos = F.col("home")
    (layer_id, slice_id), (num_slices, num_layers, _) = tile, layout
    in_tile = (
        F.pmod("content", F.lit(num_slices)) == slice_id
        if num_slices > 1
        else F.lit(True)
    )

    def explode_segments(df: DataFrame) -> DataFrame:
        start = F.col("outer") + layer_id
        depths = F.when(
            start <= F.col("inner"), F.sequence(start, "inner", F.lit(num_layers))
        )
        df = df.withColumn("depth", F.explode(depths))
        return df.withColumn("at", depth * F.col("width") - F.col("skipped") + 1)

    def hash_segments(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "hash",
            _evaluate_once(F.xxhash64(depth, _excerpt_substring(pos, F.col("width")))),
        )
        return df.withColumn("content", F.shiftright("hash", 32).cast("int")).where(
            in_tile
        )

    indexed_segments = hash_segments(explode_segments(cells))
    num_words = bloom_filter_size(F.col("load") / num_slices).alias("words")
    sizes = loads.where(F.col("layers") == num_layers).select("cell", num_words)
    bloom_filters = build_bloom_filters(
        hash_segments(explode_segments(cells.join(F.broadcast(sizes), "cell"))), "cell"
    )
    max_shift = F.when(F.col("guest"), 0).otherwise(depth)
    probes = hash_segments(
        explode_segments(cells.join(bloom_filters.hint("shuffle_hash"), "cell"))
        .withColumnRenamed("at", "home")
        .withColumn(
            "at", F.explode(F.sequence(base_pos - max_shift, base_pos + max_shift))
        )
    )
    candidates = probes.where(might_contain(F.col("sieve"), F.col("hash")))
    return _matches(
        candidates.withColumn("shift", pos - base_pos), indexed_segments, tolerance
    )


def _matches(probes: DataFrame, held: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the probe keys that occur in a line of equal or slightly shorter length.

    Only keys that pass the summary's Bloom filter (``marks``) are sorted for matching against the
    keys of the segment's source lines.
    """
    depth = F.col("depth")
    half = F.col("half")
    half_shift = F.col("slip")
    shift = F.col("shift")
    line_hash = _line_hash()
    pos = F.col("at")
    length = F.col("chars")
    is_shared = F.col("crowded")
    *base_keys, extra_key = [
        _extended_segment_key(F.lit(n), pos) for n in range(_HALVES)
    ]
    key_cols = {
        f"whole{n}": key
        for n, key in enumerate([*base_keys, F.when(depth == 0, extra_key)])
    }
    bloom_bits = reduce(
        Column.bitwiseOR,
        [F.coalesce(_bloom_mask(F.col(key)), F.lit(0)) for key in key_cols],
    )
    summaries = (
        held.withColumns(key_cols)
        .groupBy("cell", "content")
        .agg(
            (F.count("*") > _CROWD_LINES).alias("crowded"),
            F.min(line_hash).alias("holder"),
            F.bit_or(bloom_bits).alias("marks"),
            F.bit_or(length_bitmask(length, length)).alias("lengths"),
        )
    )
    length_mask = length_bitmask(length - tolerance.edits(length), length)
    alignments = F.when(depth == 0, _half_alignments(_HALVES)).otherwise(
        _half_alignments(_HALVES - 1)
    )
    key_window = Window.partitionBy("whole", "cell")
    source_hash = F.when(~is_shared, F.col("holder")).when(F.col("holds"), line_hash)
    return (
        probes.join(summaries.hint("shuffle_hash"), ["cell", "content"])
        .where(is_shared | (F.col("holder") != line_hash))
        .where(length_mask.bitwiseAND(F.col("lengths")) != 0)
        .select("*", F.inline(alignments))
        .withColumn(
            "whole", _evaluate_once(_extended_segment_key(half, pos + half_shift))
        )
        .withColumn("holds", (shift == 0) & (half_shift == 0))
        .where(_bloom_mask(F.col("whole")).bitwiseOR(F.col("marks")) == F.col("marks"))
        .withColumns(
            {
                "key": F.min(source_hash).over(key_window),
                "met": F.count("*").over(key_window),
            }
        )
        .where(F.isnotnull("key") & (~is_shared | (F.col("met") > 1)))
        .select("key", *_LINE_COLUMNS, "holds")
    )


def _half_alignments(num_halves: int) -> Column:
    """List each adjacent ``half`` with every shift (``slip``) that intervening edits allow."""
    alignments = [
        (half, shift) for half in range(num_halves) for shift in range(-half, half + 1)
    ]
    return F.array(
        *[
            F.struct(F.lit(n).alias("half"), F.lit(offset).alias("slip"))
            for n, offset in alignments
        ]
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression so later filters reuse its result instead of recomputing it per use."""
    return F.when(F.spark_partition_id() >= 0, value).otherwise(0)


def _extended_segment_key(number: Column, pos: Column) -> Column:
    """Hash a segment with half-segment ``number``, counted outwards (inwards at depth 0)."""
    width = F.col("width")
    half_width = F.shiftright(width, 1)
    inward_pos = pos + width + number * half_width
    outward_pos = pos - (number + 1) * half_width
    half = _excerpt_substring(
        F.when(F.col("depth") == 0, inward_pos).otherwise(outward_pos), half_width
    )
    return F.xxhash64("content", number, half)


def _bloom_mask(key: Column) -> Column:
    bits = [
        F.shiftright(key, 6 * n).bitwiseAND(63).cast("int") for n in range(_BLOOM_BITS)
    ]
    one = F.lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR, [F.call_function("shiftleft", one, bit) for bit in bits]
    )


def _excerpt_substring(start: Column, length: Column) -> Column:
    return F.substring("excerpt", start, length)

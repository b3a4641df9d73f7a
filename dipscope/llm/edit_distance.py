"""Bounded edit distance, and cheap lower bounds on it, as built-in Spark expressions."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipscope.llm.documents import bind, last_bytes

# The band of limit + 1 diagonals, and the rows that enter it in one step, must fit a signed long.
MAX_LIMIT = 30

# A prefix of this many characters per edit is enough to tell unrelated texts apart.
_PREFIX_CHARS = 8

# Matrix columns computed between two skips: roughly the number affected by one replaced word.
_STEP_CHARS = 10

# Chunk lengths that are combined to skip a run of matching characters.
_SKIP_CHARS = [256, 128, 64, 32, 16, 8, 4, 2, 1]

# UTF-32 is fixed-width, so a substring can be located without scanning from the start.
_CHAR_BYTES = 4

_REGEX_METACHARACTERS = ".$|()[{^?*+\\"


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``limit + 1``.

    Uses the bit-vector recurrence of Myers (1999) on a diagonal band (Hyyrö, 2003): one long
    holds the deltas between adjacent cells in a column of the distance matrix, and moves down one
    row per column. Runs of matching characters are skipped, so the cost scales with the number of
    differences rather than the text length.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}")

    def compute_distance(texts: Column) -> Column:
        diagonal = texts["diagonal"]
        first_bit = _diagonals_above(diagonal, limit)
        pair = F.struct(
            F.encode(_pad_text(texts["left"], first_bit), "UTF-32").alias("rows"),
            F.encode(texts["right"], "UTF-32").alias("columns"),
            first_bit.alias("first_bit"),
            (first_bit + diagonal).alias("last_bit"),
        )
        return F.when(
            F.abs(diagonal) <= limit,
            bind(pair, lambda x: _banded_edit_distance(x, limit)),
        )

    left = F.make_valid_utf8(left)
    right = F.make_valid_utf8(right)
    diagonal = F.length(left) - F.length(right)
    texts = F.struct(
        left.alias("left"), right.alias("right"), diagonal.alias("diagonal")
    )
    return F.least(bind(texts, compute_distance), F.lit(limit + 1)).cast("int")


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit mask where a bit is set if an odd number of character bigrams hash to it."""

    def compute_parity(encoded: Column) -> Column:
        def flip_bit(bits: Column, pos: Column) -> Column:
            bigram_hash = F.hash(F.substring(encoded, pos, 8))
            return bits.bitwiseXOR(_shift_left(_long_literal(1), bigram_hash))

        return F.aggregate(
            F.sequence(F.lit(1), F.length(encoded) + 1, F.lit(4)),
            _long_literal(0),
            flip_bit,
        )

    return bind(F.encode(F.make_valid_utf8(text), "UTF-32"), compute_parity)


def passes_parity_filter(
    left_parity: Column, right_parity: Column, limit: Column | int
) -> Column:
    """Check whether the bigram parities allow an edit distance within ``limit``.

    There are no false negatives: an edit removes at most two bigrams and adds at most two.
    """
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * limit


def count_missing_segments(
    left: Column, right: Column, limit: int, piece_chars: int
) -> Column:
    """Return a prefix-based lower bound on the edit distance, valid for distances up to ``limit``.

    Counts the disjoint segments of ``left`` that are missing from ``right`` within the band around
    their position. This is a lower bound because an edit changes at most one segment.
    """

    def count_missing(prefixes: Column) -> Column:
        left_prefix = prefixes[0]
        right_prefix = prefixes[1]

        def is_missing(pos: Column) -> Column:
            search_window = F.substring(right_prefix, pos, limit + piece_chars)
            return ~F.contains(
                search_window, F.substring(left_prefix, pos, piece_chars)
            )

        starts = F.sequence(F.lit(1), F.length(left_prefix) + 1, F.lit(piece_chars))
        return F.size(F.filter(starts, is_missing))

    prefix_chars = (limit + 1) * _PREFIX_CHARS
    padded = _pad_text(right, _diagonals_above(F.length(right) - F.length(left), limit))
    prefixes = F.substring(left, 1, prefix_chars), F.substring(
        padded, 1, prefix_chars + limit
    )
    return bind(F.array(*map(last_bytes, prefixes)), count_missing)


def _diagonals_above(last_diagonal: Column, limit: int) -> Column:
    """Return the number of band diagonals above the main diagonal.

    Leaving a diagonal and returning to it both cost edits, so ``limit + 1`` diagonals are enough.
    """
    return F.shiftright(limit - last_diagonal, 1)


def _pad_text(text: Column, num_chars: Column) -> Column:
    """Left-pad the text to fill the first band. Like a common prefix, padding adds no distance."""
    return F.concat(F.repeat(F.lit(" "), num_chars), text)


def _banded_edit_distance(pair: Column, limit: int) -> Column:
    """Compute the distance, stopping early with a value above ``limit`` once a step exceeds it."""
    rows, columns = pair["rows"], pair["columns"]
    band_mask = (1 << limit + 1) - 1

    def make_state(*fields: Column) -> Column:
        return F.struct(*map(Column.alias, fields, ("rises", "falls", "distance")))

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def mask_from_bit(first_bit: Column) -> Column:
        return _shift_left(_long_literal(band_mask), first_bit).bitwiseAND(band_mask)

    def advance_column(state: Column, match_mask: Column) -> Column:
        rises, falls = state["rises"], state["falls"]

        def update_state(diagonal_zero: Column) -> Column:
            """Build the next state. ``diagonal_zero`` marks cells equal to their upper-left one."""
            horizontal_rises = falls.bitwiseOR(bitwise_nor(diagonal_zero, rises))
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                diagonal_zero.bitwiseAND(rises).bitwiseOR(
                    bitwise_nor(shifted, horizontal_rises)
                ),
                shifted.bitwiseAND(horizontal_rises),
                state["distance"]
                + F.getbit(F.bitwise_not(diagonal_zero), pair["last_bit"]),
            )

        carry_bits = (match_mask.bitwiseAND(rises) + rises).bitwiseXOR(rises)
        diagonal_zero = (
            carry_bits.bitwiseOR(match_mask).bitwiseOR(falls).bitwiseAND(band_mask)
        )
        # Aggregating an empty array binds the value like ``bind``, without two arrays per column.
        return F.aggregate(
            F.array().cast("array<int>"),
            diagonal_zero,
            lambda acc, _: acc,
            update_state,
        )

    def make_accumulator(cells: Column, offset: Column) -> Column:
        return F.struct(cells.alias("cells"), offset.alias("offset"))

    def skip_matches(cells: Column, offset: Column) -> Column:
        """Return the offset after skipping matching characters that cannot change the state.

        Cells that decrease to one diagonal and increase after it are stable while it matches.
        """
        min_diagonal = F.bit_count(cells["falls"])
        is_stable = cells["rises"] == mask_from_bit(min_diagonal)
        next_offset = _skip_matching_chars(
            rows, columns, offset, min_diagonal * _CHAR_BYTES
        )
        return F.when(is_stable, next_offset).otherwise(offset)

    def advance_step(acc: Column, _: Column) -> Column:
        cells = acc["cells"]

        def process_columns(offset: Column) -> Column:
            def build_match_masks(reversed_text: Column) -> Column:
                return F.transform(
                    F.regexp_extract_all(
                        _decode_utf32_slice(columns, offset, _STEP_CHARS),
                        F.lit("(?s)."),
                        0,
                    ),
                    lambda char, pos: F.call_function(
                        "shiftright", _char_position_mask(reversed_text, char), pos
                    ),
                )

            masks = bind(
                F.reverse(_decode_utf32_slice(rows, offset, limit + _STEP_CHARS)),
                build_match_masks,
            )
            next_cells = F.aggregate(masks, cells, advance_column)
            return make_accumulator(next_cells, offset + _STEP_CHARS * _CHAR_BYTES)

        done = (acc["offset"] >= F.length(columns)) | (cells["distance"] > limit)
        return F.when(done, acc).otherwise(
            bind(skip_matches(cells, acc["offset"]), process_columns)
        )

    rises = mask_from_bit(pair["first_bit"])
    initial_state = make_state(
        rises, rises.bitwiseXOR(band_mask), F.abs(pair["last_bit"] - pair["first_bit"])
    )
    steps = F.sequence(F.lit(0), F.length(columns), F.lit(_STEP_CHARS * _CHAR_BYTES))
    return F.aggregate(steps, make_accumulator(initial_state, F.lit(0)), advance_step)[
        "cells"
    ]["distance"]


def _char_position_mask(reversed_text: Column, char: Column) -> Column:
    """Return a bitmask of the positions of ``char`` in a short text, which is passed reversed."""
    pattern = F.when(
        char.isin(*_REGEX_METACHARACTERS), F.concat(F.lit("\\"), char)
    ).otherwise(char)
    return F.aggregate(
        F.split(reversed_text, pattern),
        _long_literal(0),
        lambda bits, gap: F.shiftleft(_shift_left(bits, F.length(gap)), 1).bitwiseOR(1),
        lambda bits: F.shiftright(bits, 1),
    )


def _skip_matching_chars(
    rows: Column, columns: Column, offset: Column, row_shift: Column
) -> Column:
    """Advance ``offset`` by one skip while ``columns`` match ``rows`` ``row_shift`` bytes ahead."""

    def extend_match(current_offset: Column, size: Column) -> Column:
        start = current_offset + 1
        is_match = F.substring(rows, start + row_shift, size) == F.substring(
            columns, start, size
        )
        return F.when(is_match, current_offset + size).otherwise(current_offset)

    return F.aggregate(
        F.lit([num_chars * _CHAR_BYTES for num_chars in _SKIP_CHARS]),
        offset,
        extend_match,
    )


def _decode_utf32_slice(encoded: Column, offset: Column, num_chars: int) -> Column:
    """Decode a slice of UTF-32 text. A BOM is prepended so a leading U+FEFF is not read as one."""
    chunk = F.substring(encoded, offset + 1, num_chars * _CHAR_BYTES)
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits, num_bits)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")

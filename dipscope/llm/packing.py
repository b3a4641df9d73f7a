"""Pack tokenised documents into training sequences, splitting only those longer than a sequence."""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import Ragged, map_batches, sizes_to_offsets, ranges, slices
from dipscope.llm.bin_plans import plan_bins
from dipscope.llm.documents import deduplicate_documents, whole_text
from dipscope.llm.vocabulary import read_tokenizer
from dipscope.scale.ordering import with_row_number
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.sources.literals import literal_frame

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = """length bigint,
    slot struct<first: bigint, stop: bigint, times: bigint, sequence: bigint, offset: bigint>"""


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Return the output of ``tokenize_and_split`` with ``sequence_id`` and ``offset`` added.

    Texts are tokenised twice, once for the packing plan and once for the output, so that the token
    ids are shuffled only once and never checkpointed.
    """
    pieces_df = tokenize_and_split(docs_df, tokenizer_path, capacity, end_id)
    assignments_df = pack_pieces(
        pieces_df.select("doc_id", "piece", "length"), capacity
    ).drop("length")
    return pieces_df.join(assignments_df, ["doc_id", "piece"])


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length`` and ``ids`` encoded as little-endian uint32. A null or empty
    text yields only ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_documents``, and other columns are ignored.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        encoded = broadcast_tokenizer.value.encode(texts)
        token_ids = np.insert(encoded.values.astype("<u4"), encoded.offsets[1:], end_id)
        n_full_pieces = encoded.sizes // capacity
        first_length = encoded.sizes % capacity + 1
        piece_indices = ranges(np.zeros_like(n_full_pieces), n_full_pieces + 1)
        ends = first_length[piece_indices.owners] + piece_indices.values * capacity
        lengths = np.minimum(ends, capacity)
        id_bytes = Ragged(token_ids, sizes_to_offsets(lengths)).to_bytes()
        return [
            doc_ids.take(piece_indices.owners),
            piece_indices.values,
            ends - lengths,
            lengths,
            id_bytes,
        ]

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            split_batch(*batch[rows].columns)
            for batch in batches
            for rows in slices(batch["text"])
        )

    texts_df = deduplicate_documents(docs_df).select(
        "doc_id", whole_text().alias("text")
    )
    return map_batches(texts_df, split_partition, _PIECE_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    The whole corpus is treated as one bin-packing problem. ``plan_bins`` receives only a histogram
    of piece lengths, and each piece is assigned a slot by its length rank, with ties broken by
    ``doc_id`` and ``piece``. The histogram and plan sizes are bounded by ``capacity``. Other
    columns pass through.

    Raises:
        ValueError: if a length is null, below 1 or above ``capacity``.
    """
    unassigned_df = pieces_df.drop("sequence_id", "offset")
    checkpointed = checkpoint_with_metrics(
        unassigned_df.select("length", F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed.frame.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots_df = literal_frame(
        pieces_df.sparkSession, _plan_slots(histogram, capacity), _SLOT_SCHEMA
    )
    ranked_df = with_row_number(
        checkpointed, ["length", "row.doc_id", "row.piece"], "rank"
    )
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .where("rank >= slot.first and rank < slot.stop")
        .selectExpr(
            "row.*",
            "slot.sequence + (rank - slot.first) div slot.times as sequence_id",
            "slot.offset + (rank - slot.first) % slot.times * length as offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield a slot for each piece length in each packing pattern.

    A slot holds the rank range, pieces per sequence, first sequence id and starting offset.
    """
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, 1 + sizes_to_offsets([histogram[length] for length in lengths]))
    )
    sequence_id = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, pieces_per_bin in pattern:
            first_rank = next_rank[length]
            next_rank[length] += n_bins * pieces_per_bin
            yield length, (
                first_rank,
                next_rank[length],
                pieces_per_bin,
                sequence_id,
                offset,
            )
            offset += length * pieces_per_bin
        sequence_id += n_bins

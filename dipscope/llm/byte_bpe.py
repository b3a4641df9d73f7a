"""Byte-level BPE encoding and decoding, with long texts encoded across multiple tasks.

A long text is split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start
inside a pre-token, but the split pattern has no lookbehind, so from the first boundary shared with
the previous chunk, its splits match those of the full text. The text is realigned on these shared
boundaries, and the pieces between them are then encoded in parallel.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.llm.batches import map_batches, prepare_workers, slices
from dipscope.llm.documents import deduplicate_documents, whole_text
from dipscope.llm.vocabulary import BYTE_LEVEL_PATTERN, Vocabulary, split

# A pre-token boundary can depend on this many following characters, e.g. "'" versus "'ll".
_LOOKAHEAD = 2

# A chunk that starts inside a pre-token may match a spurious contraction. Past the length of the
# longest contraction its boundaries are correct, even if it shares none with the previous chunk.
_STABLE_MARGIN = 4


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, identical to unchunked encoding.

    ``vocabulary`` comes from ``read_ranks``. Single-chunk texts are never shuffled. If a pre-token
    spans an entire overlap, the two chunks share no boundary and are merged into one piece. Null or
    empty text yields no tokens. Null and duplicate document ids are handled by
    ``deduplicate_documents``, and other columns are ignored.
    """
    if not _LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be above {_LOOKAHEAD} and at most chunk_chars")
    if vocabulary.pattern != BYTE_LEVEL_PATTERN or vocabulary.specials:
        raise ValueError(
            "seams are only sound for the byte-level pattern without special strings"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in slices(batch["text"]):
                doc_ids, piece_indices, texts = batch[rows].columns
                yield [
                    doc_ids,
                    piece_indices,
                    broadcast_vocab.value.encode(texts).to_arrow(),
                ]

    def encode_pieces(pieces: DataFrame) -> DataFrame:
        return map_batches(
            pieces, encode_batches, "doc_id bigint, piece bigint, ids array<int>"
        )

    texts = deduplicate_documents(docs).select("doc_id", whole_text().alias("text"))
    is_long = F.length("text") > chunk_chars
    chunks = _split_into_chunks(texts.where(is_long), chunk_chars, overlap)
    pieces = _align_chunk_boundaries(
        _add_pre_token_boundaries(chunks, chunk_chars, overlap), chunk_chars
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("piece", "ids")))["ids"]
    long_df = encode_pieces(pieces).groupBy("doc_id").agg(F.flatten(ordered_ids))
    short_df = encode_pieces(
        texts.where(~is_long).select("doc_id", F.lit(0).alias("piece"), "text")
    )
    return short_df.drop("piece").union(long_df)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``ids``.

    The result is binary because a token may contain a partial character. It is null if the list is
    null or contains a null or out-of-vocabulary id. Other columns pass through.
    """
    spark = encoded.sparkSession
    vocab_size = max(vocabulary.tokens) + 1
    prepare_workers(spark)
    tokens = spark.sparkContext.broadcast(
        pa.array(map(vocabulary.tokens.get, range(vocab_size)))
    )

    def decode_slice(lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocab_size))
        decoded = tokens.value.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(lists.offsets, lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, decoded, mask=lists.is_null()), b""
        )

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([decode_slice(ids[rows]) for rows in slices(ids)])

    return encoded.withColumn("decoded", decode("ids"))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into chunks that overlap the next one, and repartition them across the cluster."""
    base_chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def add_overlap(chunk: Column, index: Column) -> Column:
        return F.concat_ws("", chunk, F.left(F.get("cores", index + 1), F.lit(overlap)))

    return (
        texts.select("doc_id", base_chunks.alias("cores"))
        .select(
            "doc_id",
            F.posexplode(F.transform("cores", add_overlap)).alias("chunk", "text"),
        )
        .repartition("doc_id", "chunk")
    )


def _add_pre_token_boundaries(
    chunks: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Add the pre-token boundaries in a chunk's two overlaps, relative to each overlap's start."""

    def find_boundaries(text: str) -> tuple[list[int], list[int]]:
        ends = list(accumulate(map(len, split(BYTE_LEVEL_PATTERN, text)), initial=0))
        stable_range = range(
            max(chunk_chars, _STABLE_MARGIN), len(text) - _LOOKAHEAD + 1
        )
        # A piece must not end in whitespace, because its tokenisation depends on what follows.
        tail = [
            end - chunk_chars
            for end in ends[-overlap - 1 :]
            if end in stable_range and not text[end - 1].isspace()
        ]
        return [end for end in ends[:overlap] if end < overlap], tail

    def add_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            heads, tails = zip(
                *(find_boundaries(text.as_py()) for text in batch["text"])
            )
            yield [*batch.columns, heads, tails]

    schema = "doc_id bigint, chunk int, text string, head array<int>, tail array<int>"
    return map_batches(chunks, add_boundaries, schema)


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Reassemble chunks into one ``piece`` per span between shared pre-token boundaries."""
    doc_window = Window.partitionBy("doc_id").orderBy("chunk")
    shared_boundary = F.array_min(
        F.array_intersect("head", F.lag("tail").over(doc_window))
    )
    start = F.coalesce("seam", F.lit(0))
    stop = chunk_chars + F.coalesce(F.lead("seam").over(doc_window), F.lit(0))
    ordered_texts = F.sort_array(F.collect_list(F.struct("chunk", "text")))["text"]
    return (
        chunks.withColumn("seam", shared_boundary)
        .select(
            "doc_id",
            "chunk",
            F.count("seam").over(doc_window).alias("piece"),
            F.substring("text", start + 1, stop - start).alias("text"),
        )
        .groupBy("doc_id", "piece")
        .agg(F.array_join(ordered_texts, "").alias("text"))
        .repartition("doc_id", "piece")
    )

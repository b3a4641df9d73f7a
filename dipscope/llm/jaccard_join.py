"""Exact Jaccard self-join on word shingles, using dual traversal of signature trees.

OR-combined bitmaps of unrelated texts saturate quickly, so a single tree over the whole corpus
would prune almost nothing. The join builds a forest instead:

1. Identical shingle sets are deduplicated to one representative.
2. Representatives that share a rare part key form a neighbourhood. Links never cross
   neighbourhoods, and most documents belong to none.
3. Each neighbourhood gets a tree. Its sets are split into tiles of bounded size. Levels above the
   tiles are tables, traversed by joins; levels inside a tile are traversed within one task.
4. Each task emits a spanning forest of its links rather than every pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.llm.batches import map_batches, slices
from dipscope.llm.documents import deduplicate_documents, whole_text
from dipscope.llm.shingles import SimilarityConfig
from dipscope.llm.signature_forest import (
    find_all_links,
    find_spanning_links,
    build_tiles,
)
from dipscope.scale.components import connected_components
from dipscope.scale.joins import join_one_to_one, lookup_join
from dipscope.scale.pinning import checkpoint

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, spare int, keys array<bigint>"
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if the Jaccard index of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Shingles are compared by
    64-bit hashes. ``tile_shingles`` controls the work per task and does not affect the result.

    ``count_links`` adds ``n_links``, the number of direct matches, including exact duplicates. This
    also compares documents that are already connected, so its cost is quadratic in cluster size.

    A null text or one with no words has no shingles and no links. Null and duplicate ids are
    handled by ``deduplicate_documents``; other columns are ignored.
    """
    config = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = deduplicate_documents(docs).select("doc_id", whole_text().alias("text"))
    sketches = checkpoint(_build_sketches(texts, config))
    set_summaries = checkpoint(_with_representatives(sketches.where("spare is null")))

    duplicate_ids = set_summaries.where("doc_id > representative").select("doc_id")
    part_keys = join_one_to_one(
        sketches.where("spare is not null"), duplicate_ids, ["doc_id"], "left_anti"
    )
    members = join_one_to_one(
        set_summaries.select("doc_id", "copies"),
        _assign_neighbourhoods(part_keys),
        ["doc_id"],
    )
    shingled = _with_shingles(join_one_to_one(texts, members, ["doc_id"]), config)
    tiles = build_tiles(
        checkpoint(shingled).withColumn("label", F.col("doc_id")), tile_shingles
    )
    if count_links:
        links = find_all_links(tiles, config)
    else:
        links = find_spanning_links(tiles, config, tile_shingles)

    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    link_counts = links.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
    link_counts = link_counts.join(roots, "doc_id", "left").withColumnRenamed(
        "doc_id", "representative"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    return lookup_join(set_summaries, link_counts, ["representative"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative").alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``jaccard_join`` component."""
    docs = deduplicate_documents(docs)
    duplicates = jaccard_join(docs, shingle_words, threshold).where(
        "doc_id > component_id"
    )
    return join_one_to_one(docs, duplicates.select("doc_id"), ["doc_id"], "left_anti")


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Emit one row per document with its set size and digest, plus one or two with part keys."""

    def sketch_slice(doc_ids: pa.Array, text: pa.Array) -> Iterator[list]:
        shingle_sets = config.shingle_sets(text)
        nulls = pa.nulls(len(text))
        digests = [
            xxhash.xxh3_128_digest(row) if len(row) else None for row in shingle_sets
        ]
        yield [doc_ids, shingle_sets.sizes, digests, nulls, nulls]
        for rows, spare, keys in config.part_keys(shingle_sets):
            nulls = pa.nulls(len(rows))
            yield [
                doc_ids.take(rows),
                nulls,
                nulls,
                np.full(len(rows), spare),
                keys.to_arrow(),
            ]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in slices(batch["text"]):
                yield from sketch_slice(*batch[rows].columns)

    return map_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _with_representatives(set_summaries: DataFrame) -> DataFrame:
    """Add the smallest id (``representative``) and count (``copies``) among identical sets."""
    duplicate_groups = (
        set_summaries.groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(set_summaries, duplicate_groups, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("representative", "doc_id").alias("representative"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _assign_neighbourhoods(part_keys: DataFrame) -> DataFrame:
    """Assign a neighbourhood id (``hood``) to each document that may have a link.

    Linked sets share more than ``spare`` keys, so each can ignore its ``spare`` most frequent keys.
    This stops boilerplate from connecting unrelated documents. Each key joins to a single row and
    is regrouped afterwards, so adaptive query execution (AQE) can split a skewed key.
    """
    keys = part_keys.select(F.explode("keys").alias("key"), "doc_id", "spare")
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "spare").orderBy(
        F.desc("holders"), "key"
    )
    edges = (
        keys.join(checkpoint(shared_keys), "key")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank > spare")
    )
    components = connected_components(edges.select("doc_id", "anchor"))
    return components.union(components.select("parent", "parent").distinct()).toDF(
        "doc_id", "hood"
    )


def _with_shingles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in slices(batch["text"]):
                shingles = config.shingle_sets(batch["text"][rows]).to_bytes()
                yield [*batch[rows].drop_columns("text").columns, shingles]

    schema = "doc_id bigint, copies bigint, hood bigint, shingles binary"
    return map_batches(members, shingle_batches, schema)

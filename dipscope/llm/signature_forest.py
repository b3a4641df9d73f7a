"""Upper levels of the per-neighbourhood signature trees, stored as tables and traversed by joins.

Each neighbourhood's sets are split into tiles of bounded size, indexed by ``node`` from 0. A parent
covers a few consecutive nodes and stores the OR of their bitmaps and the range of their set sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import Ragged, map_batches
from dipscope.llm.shingles import SimilarityConfig
from dipscope.llm.signature_tree import find_component_roots, find_linked_pairs
from dipscope.scale.components import connected_components
from dipscope.scale.joins import join_one_to_one
from dipscope.scale.ordering import with_running_total
from dipscope.scale.pinning import checkpoint

_HASH_BYTES = 8

# Fixed overhead, in shingles, added to each set's weight. This also caps the sets per tile.
_SET_WEIGHT = 128

_FAN_OUT = 8
_NODE_BITS = 1 << 17

_NODE_SCHEMA = """hood bigint, node bigint, least bigint, most bigint, hidden bigint,
    bitmap array<bigint>, first_label bigint, last_label bigint"""


def build_tiles(sets: DataFrame, size: int) -> DataFrame:
    """Group rows of ``hood``, ``doc_id``, ``copies``, ``shingles`` and ``label`` into tiles.

    Sets with the same label are known to be connected. They are kept together, sorted by size.
    """
    weight = (F.length("shingles") / _HASH_BYTES).cast("bigint") + _SET_WEIGHT
    weighted = sets.select("doc_id", "hood", "label", weight.alias("weight"))
    assignments = with_running_total(
        weighted, "weight", ["label", "weight", "doc_id"], ["hood"]
    ).select(
        "doc_id",
        F.floor((F.col("running_total") - F.col("weight")) / size).alias("node"),
        (F.col("group_total") <= size).alias("alone"),
    )
    return checkpoint(
        join_one_to_one(sets, assignments, ["doc_id"])
        .groupBy("hood", "node", "alone")
        .agg(
            F.collect_list(F.struct("doc_id", "copies", "shingles", "label")).alias(
                "sets"
            )
        )
    )


def find_all_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Self-join each tree, finding every link between sets with different labels.

    Returns one row per linked ``doc_id`` and tile or tile pair in which it has links, with its
    local component ``root`` and its match count in ``partners``.
    """
    intra_tile_links = _find_tile_links(
        tiles.selectExpr("sets", "0 as split"), similarity
    )
    max_node = _max_node_id(tiles)
    if not max_node:
        return intra_tile_links

    tiles = tiles.where("not alone").drop("alone")
    levels = [checkpoint(_tile_nodes(tiles))]
    while max_node := max_node // _FAN_OUT:
        levels.append(checkpoint(_build_parent_nodes(levels[-1])))
    pairs = (
        levels[-1]
        .select("hood", F.lit(0).alias("ours"), F.lit(0).alias("theirs"))
        .distinct()
    )
    for nodes in reversed(levels):
        pairs = checkpoint(_expand_node_pairs(pairs, nodes, similarity))
    return intra_tile_links.union(
        _links_across(pairs.where("ours < theirs"), tiles, similarity)
    )


def find_spanning_links(
    tiles: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Find links that give the same components as ``find_all_links``, with fewer comparisons.

    Each tile is first compared with itself and the next tile. The trees are then rebuilt with the
    resulting components as labels, so a large cluster fills entire subtrees and its internal pairs
    are pruned early instead of being compared.
    """
    local_links = _find_tile_links(tiles.selectExpr("sets", "0 as split"), similarity)
    if not _max_node_id(tiles):
        return local_links

    tiles = tiles.where("not alone")
    adjacent_pairs = tiles.selectExpr("hood", "node as ours", "node + 1 as theirs")
    local_links = local_links.union(_links_across(adjacent_pairs, tiles, similarity))
    roots = connected_components(local_links.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    sets = join_one_to_one(
        tiles.select("hood", F.inline("sets")), roots, ["doc_id"], "left"
    )
    rebuilt_tiles = build_tiles(
        sets.withColumn("label", F.coalesce("root", "label")), size
    )
    return local_links.union(find_all_links(rebuilt_tiles, similarity))


def _max_node_id(tiles: DataFrame) -> int:
    return tiles.agg(F.max("node")).first()[0] or 0


def _tile_nodes(tiles: DataFrame) -> DataFrame:
    """Build one node per tile. ``hidden`` is the most shingles any set loses to bit collisions."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for neighbourhood, node, tile in zip(*batch.columns):
                sets = _unpack_shingles(tile.values)
                bits = Ragged(sets.values % _NODE_BITS, sets.offsets).sorted_sets()
                bitmap = np.zeros(_NODE_BITS, bool)
                bitmap[bits.values] = True
                sizes = sets.sizes
                collisions = sets.sizes - bits.sizes
                words = np.packbits(bitmap).view(np.int64)
                label_range = np.sort(tile.values.field("label"))[[0, -1]]
                yield zip(
                    [
                        neighbourhood,
                        node,
                        sizes.min(),
                        sizes.max(),
                        collisions.max(),
                        words,
                        *label_range,
                    ]
                )

    return map_batches(tiles, summarise, _NODE_SCHEMA)


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    def merge_bitmaps(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: a.bitwiseOR(b))

    empty_bitmap = F.array_repeat(F.lit(0).cast("bigint"), _NODE_BITS // 64)
    return nodes.groupBy("hood", F.floor(F.col("node") / _FAN_OUT).alias("node")).agg(
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.max("hidden").alias("hidden"),
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, merge_bitmaps).alias(
            "bitmap"
        ),
        F.min("first_label").alias("first_label"),
        F.max("last_label").alias("last_label"),
    )


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Expand node pairs into child pairs, keeping those whose overlap bound allows a new link."""
    for side in ("ours", "theirs"):
        first_child = F.col(side).cast("bigint") * _FAN_OUT
        pairs = pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
        )
    shared_bits = F.zip_with(
        "a.bitmap", "b.bitmap", lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    bitmap_bound = F.aggregate(
        shared_bits, F.least("a.hidden", "b.hidden"), lambda acc, x: acc + x
    )
    max_overlap = F.least(bitmap_bound, "a.most", "b.most")
    return (
        _join_pair_nodes(pairs.where("ours <= theirs"), nodes)
        .where("a.first_label < b.last_label")
        .where(similarity.may_be_met(max_overlap, F.col("a.least"), F.col("b.least")))
        .select("hood", "ours", "theirs")
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair to its two node rows, added as the structs ``a`` and ``b``."""
    node_structs = nodes.select("hood", "node", F.struct("*"))
    with_left = pairs.join(node_structs.toDF("hood", "ours", "a"), ["hood", "ours"])
    return with_left.join(node_structs.toDF("hood", "theirs", "b"), ["hood", "theirs"])


def _links_across(
    pairs: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    columns = ["concat(a.sets, b.sets) as sets", "size(a.sets) as split"]
    return _find_tile_links(
        _join_pair_nodes(pairs, tiles).selectExpr(*columns), similarity
    )


def _find_tile_links(tile_pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find links in each row's ``sets``: one tile, or two with the second starting at ``split``."""

    def find_links(sets: pa.StructArray, split: int) -> np.ndarray:
        doc_ids, copies = (sets.field(name).to_numpy() for name in ("doc_id", "copies"))
        pairs = find_linked_pairs(_unpack_shingles(sets), similarity, split)
        match_counts = np.zeros(len(sets), np.int64)
        np.add.at(match_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
        roots = doc_ids[find_component_roots(len(sets), pairs)]
        return np.stack([doc_ids, roots, match_counts])[:, match_counts > 0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            links = [
                find_links(sets.values, split.as_py())
                for sets, split in zip(*batch.columns)
            ]
            yield np.concatenate(links, axis=1)

    schema = "doc_id bigint, root bigint, partners bigint"
    return checkpoint(map_batches(tile_pairs, process_batches, schema))


def _unpack_shingles(sets: pa.StructArray) -> Ragged:
    raw = Ragged.from_bytes(sets.field("shingles"))
    return Ragged(raw.values.view(np.uint64), raw.offsets // _HASH_BYTES)

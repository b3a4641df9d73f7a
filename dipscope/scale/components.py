"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve
with every iteration, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import CheckpointedFrame, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, as ``parent``.

    ``edges`` must have two columns of the same orderable type. Minimum nodes get no output row.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    stars = checkpoint_with_metrics(
        directed_edges.where(F.col("node") != F.col("parent")).distinct()
    )
    while True:
        small_stars = _small_star(stars.gathered)
        stars = _large_star(small_stars.gathered)
        if not small_stars.metrics["moved"] and not stars.metrics["moved"]:
            return stars.frame.drop("moved")


def _small_star(edges: DataFrame) -> CheckpointedFrame:
    """Keep each node's minimum parent, and reparent its other parents to that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    is_reparented = F.col("parent") != F.col("least")
    return _deduplicate_and_checkpoint(
        lookup_join(edges, min_parents, ["node"]).select(
            F.when(is_reparented, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("parent"),
            is_reparented.alias("moved"),
        )
    )


def _large_star(edges: DataFrame) -> CheckpointedFrame:
    """Reparent each node to its parent's minimum parent, if there is one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return _deduplicate_and_checkpoint(
        lookup_join(edges, min_parents, ["parent"], "left").select(
            "node",
            F.coalesce("least", "parent").alias("parent"),
            F.isnotnull("least").alias("moved"),
        )
    )


def _deduplicate_and_checkpoint(edges: DataFrame) -> CheckpointedFrame:
    distinct_edges = edges.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )
    return checkpoint_with_metrics(distinct_edges, moved=F.count_if("moved"))

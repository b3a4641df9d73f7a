"""Clean the sales table: deduplicate rows and conform store and product keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.names import normalize_name
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import GRAIN, SALES_COLUMNS


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``id``, keeping the lowest and counting ``copies``."""
    unique, candidates = _split_duplicate_candidates(
        sales.select("id", *SALES_COLUMNS), SALES_COLUMNS
    )
    deduped = candidates.groupBy(*SALES_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return unique.withColumn("copies", F.lit(1).cast("bigint")).unionByName(deduped)


def count_versions(sales: DataFrame) -> DataFrame:
    """Add ``versions``: the number of rows with the same date, store, product and shift.

    Only counts for conflicting keys are joined back, and only to the duplicate candidates.
    """
    unique, candidates = _split_duplicate_candidates(sales, GRAIN)
    version_counts = candidates.groupBy(*GRAIN).agg(F.count("*").alias("versions"))
    conflicts = version_counts.where(F.col("versions") > 1)
    with_versions = lookup_join(candidates, conflicts, GRAIN, "left").fillna(
        {"versions": 1}
    )
    return unique.withColumn("versions", F.lit(1).cast("bigint")).unionByName(
        with_versions
    )


def conform_keys(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Conform store and product keys, and their region and category, to the dimension tables.

    ``store_match`` and ``product_match`` record the match type: ``exact``, ``folded`` (one match
    after normalizing case, whitespace and Unicode form), ``ambiguous`` (several such matches) or
    ``none``. Unresolved names are left unchanged, and no rows are dropped or duplicated.
    ``sales`` is scanned twice: once to count the raw names, and once to apply the mapping.
    """
    name_counts = checkpoint(
        sales.groupingSets(
            [["store_id"], ["product_name"]], "store_id", "product_name"
        ).count()
    )
    for dimension, key, parent_col, match_col in (
        (stores, "store_id", "region", "store_match"),
        (products, "product_name", "category", "product_match"),
    ):
        counts = name_counts.where(F.isnotnull(key)).select(key, "count")
        conformed = {
            column: F.coalesce(f"target.{column}", column)
            for column in (key, parent_col)
        }
        sales = (
            lookup_join(
                sales,
                _resolve_names(counts, dimension, key, parent_col),
                [key],
                "left",
                counts,
            )
            .withColumns({**conformed, match_col: F.coalesce("match", F.lit("none"))})
            .drop("match", "target")
        )
    return sales


def _split_duplicate_candidates(
    sales: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``sales`` into rows known to be unique on ``columns`` and duplicate candidates.

    Only row hashes are shuffled. If the duplicate hashes are too many to broadcast, the split
    would itself shuffle the full rows, so all rows are returned as candidates.
    """
    hashed = sales.withColumn("_digest", F.xxhash64(*columns))
    duplicate_hashes = checkpoint_with_metrics(
        hashed.groupBy("_digest").count().where("count > 1").select("_digest")
    )
    if not duplicate_hashes.fits_broadcast:
        return sales.limit(0), sales
    unique, candidates = (
        lookup_join(hashed, duplicate_hashes, ["_digest"], how).drop("_digest")
        for how in ("left_anti", "left_semi")
    )
    return unique, checkpoint(candidates)


def _resolve_names(
    raw_names: DataFrame, dimension: DataFrame, key: str, parent_col: str
) -> DataFrame:
    """Return one row per raw name with its ``match`` type and dimension ``target``, if any."""
    entries = dimension.select(key, F.struct(key, parent_col).alias("exact"))
    normalized_lookup = (
        entries.withColumn("fold", normalize_name(key))
        .groupBy("fold")
        .agg(F.count("*").alias("candidates"), F.min("exact").alias("similar"))
    )
    is_exact = F.isnotnull("exact")
    is_unique = F.col("candidates") == 1
    match_type = (
        F.when(is_exact, "exact")
        .when(is_unique, "folded")
        .when(F.col("candidates") > 1, "ambiguous")
    )
    target = F.when(is_exact, F.col("exact")).when(is_unique, F.col("similar"))
    return (
        raw_names.join(entries, key, "left")
        .withColumn("fold", normalize_name(key))
        .join(normalized_lookup, "fold", "left")
        .select(key, match_type.alias("match"), target.alias("target"))
    )

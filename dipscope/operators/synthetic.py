"""Generate reproducible sales tables of any size on the executors, with an injected drop."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.draws import standard_normal, uniform
from dipscope.functions.periods import date_literal
from dipscope.operators.preparation import Shock, derive_measures, label_periods
from dipscope.scale.pinning import CheckpointedFrame, ensure_checkpointed
from dipscope.schema import CALENDAR_START, GRAIN, SALES_COLUMNS, SALES_SCHEMA, SHIFTS

_GRID_ROWS_PER_TASK = 2_000_000
_NUMBER_BYTES = 16


@dataclass(frozen=True)
class Scenario:
    """Configuration for a generated table. A scenario produces the same rows on any cluster."""

    shock: Shock | None = None
    stores_per_region: int = 12
    start: date = CALENDAR_START
    days: int = 14
    shifts: Sequence[str] = SHIFTS
    mean_units: float = 50
    units_deviation: float = 12
    seed: int = 42


def calendar_dimension(
    spark: SparkSession,
    start_date: date,
    days: int,
    calendar_start: date = CALENDAR_START,
) -> DataFrame:
    """Generate ``days`` dates from ``start_date``, with weeks numbered from ``calendar_start``."""
    return label_periods(
        spark.range(days).select(_date(start_date, F.col("id"))), calendar_start
    )


def store_dimension(regions: DataFrame, stores_per_region: int) -> DataFrame:
    """Generate sequential store IDs from ``<region>_S01`` for each distinct ``region``."""
    store_grid = dimension_grid(
        regions.select("region").distinct(), repeats=stores_per_region
    )
    return store_grid.select("region", _store_id(F.col("repeat")))


def product_dimension(
    products: DataFrame, price_ranges: DataFrame, seed: int = 42
) -> DataFrame:
    """Assign each product a price sampled uniformly from its category's range.

    ``products`` must be deduplicated. Products whose category has no price range are dropped.
    """
    min_price = F.col("min_price")
    max_price = F.col("max_price")
    price = min_price + (max_price - min_price) * uniform(
        ["product_name"], seed, "price"
    )
    return products.join(price_ranges, "category").select(
        "product_name", "category", price.cast("decimal(10,2)").alias("unit_price")
    )


def sold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct sold products with their category from ``products``, or else the mode."""
    category_mode = F.min_by("category", F.struct(-F.col("count"), "category")).alias(
        "commonest"
    )
    product_categories = (
        sales.groupBy("product_name", "category")
        .count()
        .groupBy("product_name")
        .agg(category_mode)
    )
    return product_categories.join(products, "product_name", "left").select(
        "product_name", F.coalesce("category", "commonest").alias("category")
    )


def dimension_grid(
    *dimensions: DataFrame | CheckpointedFrame, repeats: int | None = None
) -> DataFrame:
    """Cross join the dimensions, plus a zero-based ``repeat`` index if ``repeats`` is given.

    The largest dimension is partitioned across tasks. The others are measured and, if small enough
    to broadcast, exploded onto its rows within each partition. The grid itself is never shuffled.
    """
    checkpointed = [ensure_checkpointed(dimension) for dimension in dimensions]
    spark = checkpointed[0].frame.sparkSession
    row_count = math.prod(dimension.rows for dimension in checkpointed) * (repeats or 1)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _GRID_ROWS_PER_TASK),
    )
    if repeats is not None:
        repeat_indices = spark.range(0, repeats, numPartitions=num_partitions).toDF(
            "repeat"
        )
        checkpointed.append(
            CheckpointedFrame(repeat_indices, repeats, _NUMBER_BYTES * repeats, {})
        )

    largest, *others = sorted(checkpointed, key=lambda dimension: -dimension.rows)
    grid = largest.frame
    if grid.rdd.getNumPartitions() < num_partitions:
        grid = grid.repartition(num_partitions)
    for dimension in others:
        if dimension.fits_broadcast:
            collected_rows = dimension.frame.coalesce(1).agg(
                F.sort_array(F.collect_list(F.struct("*")))
            )
            grid = grid.select("*", F.inline(collected_rows.scalar()))
        else:
            grid = grid.crossJoin(dimension.frame)
    return grid.select(
        [name for dimension in checkpointed for name in dimension.frame.columns]
    )


def sample_units(
    df: DataFrame,
    mean: float = Scenario.mean_units,
    stddev: float = Scenario.units_deviation,
    seed: int = 42,
    row_key: Sequence[str] = GRAIN,
) -> DataFrame:
    """Sample ``units_sold`` per row key from a normal distribution, floored and at least 1."""
    sample = standard_normal(row_key, seed, "units") * stddev + mean
    return df.withColumn("units_sold", F.greatest(F.floor(sample), F.lit(1)))


def generate_sales(
    regions: DataFrame | CheckpointedFrame,
    products: DataFrame,
    price_ranges: DataFrame,
    scenario: Scenario,
) -> DataFrame:
    """Generate one sales row per date, store, product and shift, injecting the scenario's drop.

    ``regions`` must be unique on ``region``. Store number, date and shift are decoded from a
    single mixed-radix index.
    """
    seed = scenario.seed
    num_shifts = len(scenario.shifts)
    cell_index = F.col("repeat")
    cells = dimension_grid(
        regions,
        product_dimension(products, price_ranges, seed),
        repeats=scenario.stores_per_region * scenario.days * num_shifts,
    )
    grid = cells.select(
        "*",
        _store_id(F.floor(cell_index / (scenario.days * num_shifts))),
        _date(scenario.start, F.floor(cell_index / num_shifts) % scenario.days),
        F.lit(list(scenario.shifts))[cell_index % num_shifts].alias("shift"),
    )
    grid = label_periods(grid, scenario.start)
    counts = sample_units(grid, scenario.mean_units, scenario.units_deviation, seed)
    if scenario.shock:
        counts = counts.withColumn(
            "units_sold", scenario.shock.units_after(GRAIN, seed)
        )
    return derive_measures(counts).select(*SALES_COLUMNS).to(SALES_SCHEMA)


def _date(start_date: date, day_offset: Column) -> Column:
    return F.date_add(date_literal(start_date), day_offset.cast("int")).alias("date")


def _store_id(index: Column) -> Column:
    prefix = F.when(index < 9, "_S0").otherwise("_S")
    return F.concat("region", prefix, (index + 1).cast("string")).alias("store_id")

"""Build the sales CSV export from point-of-sale counts or a synthetic scenario."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from dipscope.operators.drilldown import segment_totals
from dipscope.operators.preparation import price_lookup, price_till_counts
from dipscope.operators.quality import dataset_profile
from dipscope.operators.synthetic import Scenario, generate_sales
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import SALES_COLUMNS, STORE_DAY, TILL_COUNT_SCHEMA
from dipscope.session import run_concurrently
from dipscope.sources.csv_files import csv_sink
from dipscope.sources.table import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GenerationResult:
    """An export's ``dataset_profile``, weekly totals for the injected drop's segment, and size."""

    profile: Row
    planted_totals: list[Row]
    size_bytes: int


def generate_sales_csv(
    regions: DataFrame,
    products_df: DataFrame,
    price_ranges_df: DataFrame,
    scenario: Scenario,
    path: str,
) -> GenerationResult:
    """Generate a scenario's sales and write them as CSV, overwriting any existing export.

    Rows are counted during the write, so only the segment with the injected drop is recomputed.
    """
    regions = checkpoint_with_metrics(regions.select("region").distinct())
    sales_df = generate_sales(regions, products_df, price_ranges_df, scenario)
    observation = Observation()
    metrics = map(
        F.expr, ["count(*) as rows", "min(date) as first", "max(date) as last"]
    )
    write_csv = partial(csv_sink, sales_df.observe(observation, *metrics), path)

    def collect_injected_totals() -> list[Row]:
        if not scenario.shock:
            return []
        segment = {
            key: value for key, value in scenario.shock.where.items() if key != "week"
        }
        return segment_totals(sales_df, segment).take(scenario.days)

    size_bytes, injected_totals = run_concurrently(
        sales_df.sparkSession, [write_csv, collect_injected_totals]
    )
    row_count = observation.get["rows"]
    profile = Row(
        row_count=row_count,
        store_count=regions.rows * scenario.stores_per_region if row_count else 0,
        first_date=observation.get["first"],
        last_date=observation.get["last"],
        day_count=scenario.days if row_count else 0,
    )
    _log.info("generated %s; the planted segment's weeks: %s", profile, injected_totals)
    return GenerationResult(profile, injected_totals, size_bytes)


def build_sales_csv(
    counts_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    path: str,
    quarantine: Table,
) -> Row:
    """Price point-of-sale counts once, write them as CSV and return their ``dataset_profile``.

    Rows that are incomplete or reference an unknown store or product go to ``quarantine`` with
    the rejection reason, so the two outputs account for every input row.
    """
    priced_df = checkpoint(price_till_counts(counts_df, stores_df, products_df))
    is_valid = F.isnull("reason")
    sales_df = priced_df.where(is_valid).select(*SALES_COLUMNS)
    invalid_df = priced_df.where(~is_valid).select(*TILL_COUNT_SCHEMA.names, "reason")
    write_tasks = [
        partial(csv_sink, sales_df, path),
        partial(quarantine.replace, invalid_df),
    ]
    *_, profile = run_concurrently(
        counts_df.sparkSession, [*write_tasks, dataset_profile(sales_df).first]
    )
    _log.info("wrote %s: %s", path, profile.asDict())
    return profile


def price_valid_store_days(
    counts_df: DataFrame,
    products_df: DataFrame,
    accepted_table: Table,
    rejected_table: Table,
    *,
    strict: bool = False
) -> DataFrame:
    """Price the store-days whose products are all known and reject the others entirely.

    A partially priced day would look like a drop. Priced rows go to ``accepted_table``, and the
    unknown products of each rejected day to ``rejected_table``. Returns every store-day with its
    ``offered_rows``, ``unknown_rows``, ``first_unknown`` product name and ``accepted`` flag.

    Raises:
        UnknownProductError: if ``strict`` is set and a product is unknown, before any write.
    """
    priced_df = price_lookup(counts_df, products_df, strict=strict).withColumn(
        "day", F.struct(*STORE_DAY)
    )
    is_unknown = F.isnull("unit_price")
    store_days = checkpoint_with_metrics(
        priced_df.groupBy("day").agg(
            F.count("*").alias("count"),
            F.count_if(is_unknown).alias("unknown_rows"),
            F.min(F.when(is_unknown, F.col("product_name"))).alias("first_unknown"),
            (~F.bool_or(is_unknown)).alias("accepted"),
        )
    )
    accepted_days = replace(store_days, frame=store_days.frame.where("accepted"))
    accepted_df = lookup_join(
        priced_df, accepted_days, ["day"], "left_semi", key_counts=store_days.frame
    )
    revenue = (F.col("units_sold") * F.col("unit_price")).alias("revenue")
    rejected_table.replace(
        priced_df.where(is_unknown).groupBy(*STORE_DAY, "product_name").count()
    )
    accepted_table.replace(
        accepted_df.select(*counts_df.columns, "unit_price", revenue)
    )
    return (
        store_days.frame.withColumnRenamed("count", "offered_rows")
        .select("day.*", "*")
        .drop("day")
    )

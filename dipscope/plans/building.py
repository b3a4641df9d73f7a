"""Queries that build sales rows from shift counts, synthetic scenarios or what-if simulations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.jobs import end_to_end, exporting
from dipscope.operators import preparation, synthetic
from dipscope.operators.comparison import overall_kpi, period_totals
from dipscope.operators.preparation import Shock
from dipscope.plans.inputs import (
    WATCHED_SEGMENT,
    create_sales_table,
    create_output_table,
    cast_decimals_to_double,
    read,
    read_repartitioned,
    read_sales,
)
from dipscope.schema import CALENDAR_START, GRAIN, SEGMENT, SHIFTS, STORE_DAY
from dipscope.session import output_folder
from dipscope.sources.csv_files import csv_scan
from dipscope.sources.literals import literal_frame

_INJECTED_DROP = Shock({**WATCHED_SEGMENT, "week": "Week_2"})
_WHAT_IF_SHOCK = Shock(
    {"region": "Tessory, Upper", "category": "Pantry", "week": "Week_2"}
)


def build_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the shift counts, write them as the sales CSV, and return the written rows."""
    counts = read_repartitioned(spark, data_dir, "shift_counts")
    stores, products = (read(spark, data_dir, name) for name in ("stores", "products"))
    path = output_folder(spark, "sales_csv")
    exporting.build_sales_csv(
        counts, stores, products, path, create_output_table(spark, "set_aside")
    )
    return cast_decimals_to_double(csv_scan(spark, path))


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two synthetic weeks with an injected drop; return weekly region-product totals."""
    inputs = [
        read(spark, data_dir, name) for name in ("stores", "products", "price_ranges")
    ]
    path = output_folder(spark, "generated")
    exporting.generate_sales_csv(*inputs, synthetic.Scenario(_INJECTED_DROP), path)
    keys = ["region", "product_name", "week", "category"]
    totals = overall_kpi(csv_scan(spark, path), [*keys, "unit_price"])
    row_count = F.col("transaction_count").alias("row_count")
    return cast_decimals_to_double(
        totals.select(*keys, row_count, "unit_price", "total_units", "total_revenue")
    )


def generate_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end; return the ranking with row and declining-store counts."""
    inputs = tuple(
        read(spark, data_dir, name) for name in ("stores", "products", "price_ranges")
    )
    output_dir = output_folder(spark, "rehearsal")
    table = create_sales_table(spark)
    run = end_to_end.generate_to_report(
        inputs,
        synthetic.Scenario(_INJECTED_DROP),
        f"{output_dir}/csv",
        table,
        f"{output_dir}/report.md",
    )
    row_counts = run.analysis.totals.groupBy(*SEGMENT).agg(
        F.sum("transaction_count").alias("row_count")
    )
    stores_by_segment = period_totals(table.read(), [*SEGMENT, "store_id"]).groupBy(
        *SEGMENT
    )
    decline_counts = stores_by_segment.agg(
        F.count_if(F.col("w2_revenue") < F.col("w1_revenue")).alias("stores_down")
    )
    ranking = row_counts.join(run.analysis.results["wow_change"], list(SEGMENT))
    return cast_decimals_to_double(
        ranking.join(decline_counts, list(SEGMENT)).orderBy("drop_rank", *SEGMENT)
    )


def apply_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one segment selling about 40% fewer units in the second week."""
    shocked_sales = preparation.apply_shock(read_sales(spark, data_dir), _WHAT_IF_SHOCK)
    measure_columns = ["units_before", "unit_price", "units_sold", "revenue", "cost"]
    return cast_decimals_to_double(
        shocked_sales.select("id", "shocked", *measure_columns)
    )


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic IDs to the shift counts."""
    return preparation.assign_row_id(
        read(spark, data_dir, "shift_counts"), [*GRAIN, "units_sold"]
    )


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a week label to each shift count based on its date."""
    return preparation.label_periods(read(spark, data_dir, "shift_counts"))


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich shift counts with category and list price, or nulls for unknown products."""
    counts, products = (
        read(spark, data_dir, name) for name in ("shift_counts", "products")
    )
    return cast_decimals_to_double(preparation.price_lookup(counts, products))


def enforce_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price only store-days with no unknown products; return the outcome of each store-day."""
    counts, products = (
        read(spark, data_dir, name) for name in ("shift_counts", "products")
    )
    priced_table = create_output_table(spark, "priced_counts")
    rejected_table = create_output_table(spark, "refused_days")
    store_days = exporting.price_valid_store_days(
        counts, products, priced_table, rejected_table
    )
    join_key = F.struct(*STORE_DAY).alias("day")
    agg_exprs = [
        F.count("*").alias("priced_rows"),
        money_sum("revenue").alias("priced_revenue"),
    ]
    joined = store_days.select("*", join_key).join(
        priced_table.read().groupBy(join_key).agg(*agg_exprs), "day", "left"
    )
    return cast_decimals_to_double(joined.drop("day").fillna(0))


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each sale's revenue and cost from units and price."""
    return cast_decimals_to_double(
        preparation.derive_measures(read_sales(spark, data_dir))
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date from the first to the last sale, with its week in the chain calendar."""
    min_date, max_date = (
        read_sales(spark, data_dir).agg(F.min("date"), F.max("date")).first()
    )
    days = (max_date - min_date).days + 1 if min_date else 0
    return synthetic.calendar_dimension(spark, min_date or CALENDAR_START, days)


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate load-test stores, giving every region as many as the largest existing region."""
    stores = read(spark, data_dir, "stores")
    max_store_count = stores.groupBy("region").count().agg(F.max("count")).first()[0]
    return synthetic.store_dimension(stores, max_store_count or 0)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product a synthetic price from its category's range."""
    sold_products = synthetic.sold_products(
        read_sales(spark, data_dir), read(spark, data_dir, "products")
    )
    return cast_decimals_to_double(
        synthetic.product_dimension(
            sold_products, read(spark, data_dir, "price_ranges")
        )
    )


def dimension_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join stores, trading dates and shifts to list every expected shift report."""
    return synthetic.dimension_grid(
        read(spark, data_dir, "stores"),
        read_sales(spark, data_dir).select("date").distinct(),
        literal_frame(spark, zip(SHIFTS), "shift string"),
    )


def sample_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask units sold with seeded random values so the sales can be shared as test data."""
    masked_sales = synthetic.sample_units(read_sales(spark, data_dir), row_key=["id"])
    return cast_decimals_to_double(preparation.derive_measures(masked_sales))

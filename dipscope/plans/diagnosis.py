"""Queries that diagnose sales drops: drill-downs, attribution and significance tests."""

from pyspark.sql import DataFrame, SparkSession

from dipscope.operators import (
    attribution,
    drilldown,
    inference,
    previews,
    product_links,
    raking,
    search,
    verdicts,
)
from dipscope.operators.drilldown import member_changes
from dipscope.plans.inputs import (
    create_output_table,
    cast_decimals_to_double,
    read,
    read_sales,
)
from dipscope.schema import SEGMENT
from dipscope.session import default_settings, output_folder
from dipscope.sources.table import Table

_PANEL_SHARE = 0.1


def segment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each segment's drop as segment-wide or concentrated in some stores or products."""
    return verdicts.segment_verdicts(member_changes(read_sales(spark, data_dir)))


def worst_stores_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stores with the largest drops in each segment, including ties."""
    return cast_decimals_to_double(
        drilldown.worst_stores_per_segment(read_sales(spark, data_dir))
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the weekly comparison at every hierarchy level for later drill-downs."""
    table = Table(spark, output_folder(spark, "rollup"), sort_by=["level", *SEGMENT])
    table.replace(drilldown.hierarchy_rollup(read_sales(spark, data_dir)))
    return cast_decimals_to_double(table.read())


def weekday_shift_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each flagged segment's lost sales by weekday and shift."""
    return cast_decimals_to_double(
        drilldown.weekday_shift_drilldown(read_sales(spark, data_dir))
    )


def chain_wide_product_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose sales dropped, and flag those that dropped in most regions at once."""
    return cast_decimals_to_double(
        verdicts.chain_wide_product_drops(read_sales(spark, data_dir))
    )


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest stores or products that account for 80% of each segment's lost revenue."""
    return cast_decimals_to_double(
        attribution.loss_concentration(member_changes(read_sales(spark, data_dir)))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each segment's revenue change into volume, mix, price and assortment effects."""
    return cast_decimals_to_double(
        attribution.price_volume_bridge(read_sales(spark, data_dir))
    )


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's change, excluding stores that opened or closed."""
    return cast_decimals_to_double(
        attribution.like_for_like_change(read_sales(spark, data_dir))
    )


def peer_adjusted_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment with its category in other regions and with the rest of its region."""
    return cast_decimals_to_double(
        attribution.peer_adjusted_change(read_sales(spark, data_dir))
    )


def raked_expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store category's revenue with that expected from store and category trends."""
    return raking.raked_expected_revenue(read_sales(spark, data_dir))


def auto_drill_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from each region to the underperforming category, store, product or shift."""
    return cast_decimals_to_double(search.auto_drill_path(read_sales(spark, data_dir)))


def explain_away_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten disjoint slices with the largest losses, to separate simultaneous causes."""
    return cast_decimals_to_double(
        search.explain_away_losses(read_sales(spark, data_dir))
    )


def drop_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each segment's decline is statistically significant across its stores."""
    return inference.drop_significance(read_sales(spark, data_dir))


def member_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores and products whose change is an outlier within their segment."""
    return inference.member_outliers(member_changes(read_sales(spark, data_dir)))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the weekly change across each segment's store-product pairs."""
    return inference.approx_change_quantiles(read_sales(spark, data_dir))


def bootstrap_change_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each segment's revenue change."""
    return inference.bootstrap_change_interval(read_sales(spark, data_dir))


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate weekly active stores and store-product pairs."""
    sketches = create_output_table(spark, "sketches")
    with default_settings(spark, previews.SKETCH_DEFAULTS):
        sketches.replace(previews.assortment_sketches(read_sales(spark, data_dir)))
    return previews.active_assortment(sketches.read())


def sampled_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of store-product pairs and use it to estimate week-over-week change."""
    sales = read_sales(spark, data_dir)
    panel = create_output_table(spark, "panel")
    panel.replace(previews.sample_panel(sales, _PANEL_SHARE))
    return previews.panel_change(
        panel.read(), sales.select(*SEGMENT).distinct(), _PANEL_SHARE
    )


def substitution_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure within-category substitution for products that stopped selling in a store."""
    sales = read_sales(spark, data_dir)
    products = read(spark, data_dir, "products")
    return cast_decimals_to_double(product_links.substitution_offsets(sales, products))


def co_dropping_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that repeatedly drop in the same stores and weeks (e.g. a shared supplier)."""
    return product_links.co_dropping_products(read_sales(spark, data_dir))

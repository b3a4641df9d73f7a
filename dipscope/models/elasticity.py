"""Estimate price elasticity of demand, to check whether a price change explains a sales change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.scale.joins import lookup_join


def price_elasticity(
    sales: DataFrame, products: DataFrame, max_factor: int = 2
) -> DataFrame:
    """Regress log units on log price per catalogue category, with store-product fixed effects.

    The fixed effects control for store size and product popularity. Returns and prices that
    differ from the list price by more than a factor of ``max_factor`` are excluded. Each pair's
    covariance gives its sum of centred cross-products, so no separate centring pass is needed.
    """
    price = F.col("unit_price")
    list_price = F.col("list_price")
    catalogue = products.select("product_name", "category", price.alias("list_price"))
    is_valid_price = (
        (price > 0)
        & (price * max_factor >= list_price)
        & (price <= list_price * max_factor)
    )
    x = F.log(price)
    y = F.log("units_sold")
    row_count = F.count("*")
    pair_stats = (
        lookup_join(sales.drop("category"), catalogue, ["product_name"])
        .where((F.col("units_sold") > 0) & is_valid_price)
        .groupBy("category", "store_id", "product_name")
        .agg(
            row_count.alias("rows"),
            (F.min(price) < F.max(price)).alias("varies"),
            (F.covar_pop(x, y) * row_count).alias("xy"),
            (F.var_pop(x) * row_count).alias("xx"),
        )
    )
    xy, xx = (F.sum(F.when(F.col("varies"), F.col(name))) for name in ("xy", "xx"))
    return pair_stats.groupBy("category").agg(
        F.sum("rows").alias("row_count"),
        F.count_if("varies").alias("varying_pairs"),
        F.try_divide(xy, xx).alias("elasticity"),
    )

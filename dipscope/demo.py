"""A small fictional retail chain for demos and load tests without real data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from dipscope.operators.preparation import Shock
from dipscope.sources.literals import literal_frame

# Demo data: regions, products and price ranges per category, and the injected drop.
REGIONS = ("Berlin", "Munich", "Hamburg", "Frankfurt", "Cologne")
PRODUCTS = {
    "Vegetables": (
        "Tomato",
        "Cucumber",
        "Pepper",
        "Lettuce",
        "Carrot",
        "Onion",
        "Broccoli",
        "Spinach",
        "Zucchini",
        "Eggplant",
    ),
    "Dairy": (
        "Milk",
        "Cheese",
        "Yogurt",
        "Butter",
        "Cream",
        "Kefir",
        "Sour Cream",
        "Cottage Cheese",
    ),
    "Bakery": (
        "Bread",
        "Croissant",
        "Bagel",
        "Muffin",
        "Cake",
        "Pretzel",
        "Donut",
        "Baguette",
    ),
    "Beverages": (
        "Water",
        "Juice",
        "Soda",
        "Coffee",
        "Tea",
        "Lemonade",
        "Smoothie",
        "Iced Tea",
    ),
    "Snacks": (
        "Chips",
        "Chocolate",
        "Cookies",
        "Nuts",
        "Crackers",
        "Popcorn",
        "Granola Bar",
        "Trail Mix",
    ),
}
PRICE_RANGES = {
    "Vegetables": ("1.00", "4.00"),
    "Dairy": ("1.50", "5.00"),
    "Bakery": ("2.00", "6.00"),
    "Beverages": ("1.00", "3.50"),
    "Snacks": ("1.50", "4.50"),
}
INJECTED_DROP = Shock({"region": "Berlin", "category": "Vegetables", "week": "Week_2"})


def build_demo_dimensions(
    spark: SparkSession,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the demo region, product and price range DataFrames for ``generate_sales``."""
    products = [
        (name, category) for category, names in PRODUCTS.items() for name in names
    ]
    price_ranges = [
        (category, *map(Decimal, bounds)) for category, bounds in PRICE_RANGES.items()
    ]
    return (
        literal_frame(spark, zip(REGIONS), "region string"),
        literal_frame(spark, products, "product_name string, category string"),
        literal_frame(
            spark,
            price_ranges,
            "category string, min_price decimal(10,2), max_price decimal(10,2)",
        ),
    )

"""Sales table schemas, and the business constants that operators use as defaults."""

from datetime import date
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("week", StringType()),
        StructField("region", StringType()),
        StructField("store_id", StringType()),
        StructField("category", StringType()),
        StructField("product_name", StringType()),
        StructField("shift", StringType()),
        StructField("units_sold", LongType()),
        StructField("unit_price", DecimalType(10, 2)),
        StructField("revenue", DecimalType(18, 2)),
        StructField("cost", DecimalType(18, 2)),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)

STORED_SALES_SCHEMA = StructType([StructField("id", LongType()), *SALES_SCHEMA.fields])

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *SALES_SCHEMA.fields,
    ]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("id", LongType()),
        StructField("corrected_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *SALES_SCHEMA.fields,
    ]
)

# The grain of the sales table. This key is not guaranteed to be unique.
GRAIN = ("date", "store_id", "product_name", "shift")
TILL_COUNT_SCHEMA = StructType([SALES_SCHEMA[name] for name in (*GRAIN, "units_sold")])

# Drops are detected per segment, then attributed to the members of each drill-down level.
SEGMENT = ("region", "category")
DRILL_LEVELS = {"store": "store_id", "product": "product_name"}

STORE_DAY = ("store_id", "date")
STORE_CATEGORY = ("store_id", "category")
STORE_PRODUCT = ("store_id", "product_name")

SHIFTS = ("Morning", "Afternoon", "Evening")

# The Monday on which Week_1 begins.
CALENDAR_START = date(2026, 2, 23)

# Cost as a fraction of revenue.
COST_RATIO = Decimal("0.35")

# A percentage change strictly below this threshold raises an alert.
ALERT_THRESHOLD_PCT = -20.0

# A drop is broad when at least this fraction of the members breaches the alert threshold.
BROAD_SHARE = 0.75

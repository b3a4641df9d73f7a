"""Table readers, shared query parameters and output helpers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dipscope.operators.comparison import Periods
from dipscope.schema import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    SALES_SCHEMA,
    STORED_SALES_SCHEMA,
    TILL_COUNT_SCHEMA,
)
from dipscope.session import output_folder, run_folder
from dipscope.sources.delivery import validate_lines, restore_files
from dipscope.sources.files import Location
from dipscope.sources.sales_table import table_layout
from dipscope.sources.table import Table
from dipscope.streaming.job import parquet_stream

# The segment under investigation.
WATCHED_SEGMENT = {"region": "Valdmere", "category": "Orchard Fruit"}

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2026, 4, 13)

# The live feed's start date and the two weeks it covers.
FEED_START = date(2026, 4, 20)
FEED_WEEKS = Periods(baseline="Week_9", current="Week_10")

_SCHEMAS = {
    "sales_transactions": STORED_SALES_SCHEMA,
    "sales_prior_load": SALES_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_corrections": CORRECTION_SCHEMA,
    "shift_counts": TILL_COUNT_SCHEMA,
    "sales_csv_lines": "file_name string, line_no bigint, line string",
    "stores": "store_id string, region string",
    "products": "product_name string, category string, unit_price decimal(10,2)",
}


def read(
    spark: SparkSession, data_dir: str, name: str, *, as_found: bool = False
) -> DataFrame:
    """Read a table with its declared schema, inferring it if undeclared or ``as_found`` is set.

    Raises:
        FileNotFoundError: if the table does not exist in ``data_dir``.
    """
    reader = (
        spark.read
        if as_found or name not in _SCHEMAS
        else spark.read.schema(_SCHEMAS[name])
    )
    return reader.parquet(
        str(Location(spark, f"{data_dir}/{name}.parquet").require("table"))
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales transactions table, the input to most queries."""
    return read(spark, data_dir, "sales_transactions")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for parsing or formatting, repartitioning it if it would underuse the cores.

    Spark sizes tasks by compressed bytes, which underestimates the cost of text processing.
    """
    df = read(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return parquet_stream(spark, f"{data_dir}/{name}.parquet", _SCHEMAS[name])


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV delivery, validating each line and parsing it into typed columns."""
    return validate_lines(read_repartitioned(spark, data_dir, "sales_csv_lines"))


def restore_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV delivery to a new folder of files, and return its path."""
    delivery_dir = run_folder(spark, "delivery")
    restore_files(read(spark, data_dir, "sales_csv_lines"), delivery_dir)
    return delivery_dir


def create_output_table(spark: SparkSession, name: str) -> Table:
    """Create a table handle for a named query output."""
    return Table(spark, output_folder(spark, name))


def create_sales_table(spark: SparkSession) -> Table:
    """Create an output table handle with the sales table layout."""
    return table_layout(spark, output_folder(spark, "sales"))


def copy_sales_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy the sales to an output table that a query can safely modify."""
    table = create_sales_table(spark)
    table.replace(read_sales(spark, data_dir))
    return table


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. This loses precision, so apply it last in a query."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})

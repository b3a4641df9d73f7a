"""Read and write RFC 4180 CSV files with headers, with lossless round trips."""

import logging
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dipscope.functions.csv_fields import strict_cast
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_row_number
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.schema import SALES_SCHEMA
from dipscope.sources.files import Location, validate_export_folder
from dipscope.sources.text import number_in_file_order

_log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file must be small enough for one task to read.
_ROWS_PER_FILE = 1_000_000


def csv_sink(rows: DataFrame, path: str) -> int:
    """Write CSV with headers and ISO dates, overwriting any prior export; return bytes written."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        validate_export_folder(rows.sparkSession, path, ".csv"),
        mode="overwrite",
        lineSep="\n",
    )
    size_bytes = Location(rows.sparkSession, path).size_in_bytes()
    _log.info("wrote %d bytes of CSV to %s", size_bytes, path)
    return size_bytes


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType = SALES_SCHEMA,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files that share one header, matching columns by name to the declared schema.

    Only an unquoted empty field is null: ``""`` is an empty string, and ``NA`` is a literal value.
    A row with too few or too many fields, or a value that cannot be cast to its type, fails the
    job that reads it. For files from multiple senders, see ``dipscope.sources.delivery``.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
        ValueError: if the header does not contain exactly the declared columns.
    """
    source = Location(spark, path).require("CSV data")
    raw_df = _csv_reader(spark, line_sep).csv(str(source), enforceSchema=False)
    if sorted(raw_df.columns) != sorted(schema.names):
        raise ValueError(
            f"{path} has the columns {raw_df.columns} instead of {schema.names}"
        )
    return raw_df.select(*map(_strict_cast, schema))


def read_export(
    spark: SparkSession, path: str, schema: StructType = SALES_SCHEMA
) -> DataFrame:
    """Read like ``csv_scan``, but use each file's header and add a 1-based ``id`` in file order.

    All files must use the same line ending, either LF or CRLF.
    """
    source = str(Location(spark, path).require("CSV export"))
    columns = schema.names
    first_row = spark.read.text(source, lineSep="\n", recursiveFileLookup=True).first()
    reader = _csv_reader(
        spark, "\r\n" if first_row and first_row[0].endswith("\r") else "\n"
    )
    string_schema = ", ".join(f"{name} string" for name in columns)
    records_df = reader.csv(source, string_schema, header=False).select(
        F.array(*columns).alias("fields"), F.col("_metadata.file_path").alias("file")
    )
    single_split_df = records_df.withColumns({"path": F.col("file"), "split": F.lit(0)})
    numbered_df = number_in_file_order(single_split_df, ["path"], "record")

    agg_exprs = [
        "min(record) as first",
        "min_by(fields, record) as header",
        "count(*) as count",
    ]
    is_bad_header = F.sort_array("header") != F.lit(sorted(columns))
    file_stats = checkpoint_with_metrics(
        numbered_df.groupBy("file").agg(*map(F.expr, agg_exprs)),
        wrong=F.min(
            F.when(
                is_bad_header, F.expr("file || ' has the columns ' || string(header)")
            )
        ),
    )
    if header_error := file_stats.metrics["wrong"]:
        raise ValueError(f"{header_error} instead of {columns}")
    positions = F.array(
        *[F.array_position("header", name).cast("int") for name in columns]
    )
    numbered_files_df = with_row_number(file_stats, ["first"], "headers_so_far")
    headers = replace(
        file_stats, frame=numbered_files_df.withColumn("places", positions)
    )
    position_by_name = {
        name: F.col("places")[index] for index, name in enumerate(columns)
    }
    return (
        lookup_join(numbered_df, headers, ["file"], key_counts=file_stats.frame)
        .where("record > first")
        .withColumns(
            {name: F.element_at("fields", position_by_name[name]) for name in columns}
        )
        .select(F.expr("record - headers_so_far as id"), *map(_strict_cast, schema))
    )


def _csv_reader(spark: SparkSession, line_sep: str) -> DataFrameReader:
    # Spark reads nullValue as null even when quoted; a random sentinel keeps "" an empty string.
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def _strict_cast(field: StructField) -> Column:
    """Cast a column to its declared type, failing on invalid input regardless of ANSI mode."""
    raw_col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_col
    message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw_col
    )
    cast_error = F.when(raw_col.isNotNull(), F.raise_error(message))
    return F.coalesce(strict_cast(raw_col, field.dataType), cast_error).alias(
        field.name
    )

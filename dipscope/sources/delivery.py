"""Read and validate a delivery: sales CSV files from many senders, with varying headers and errors.

Empty lines are skipped. A file's first non-empty line is its header, which must contain exactly
the eleven sales columns in any order; every later line is a data line. Nothing is trimmed, and
``NA`` and ``NULL`` are literal strings.

A delivery is either a directory of files or an archive, which is a table of ``file_name``,
``line_no`` and ``line``. In a directory, a very large file may be sent in chunks, each with the
header, as ``piece=<file name>~<nine digits>`` followed by ``.txt`` or ``/<any name>``. A name that
is too long for this format is replaced by an ``alias``, which the Parquet table ``_names`` maps
back to its ``file_name``.

Every file is either read or rejected with a reason. Only ``_names``, ``_SUCCESS`` markers and
``.crc`` checksums are ignored.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dipscope.functions.csv_fields import split_fields, strict_cast
from dipscope.functions.predicates import all_not_null
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import SALES_COLUMNS, SALES_SCHEMA
from dipscope.session import default_settings, shuffle_partitions, run_concurrently
from dipscope.sources.files import Location
from dipscope.sources.literals import literal_frame
from dipscope.sources.text import scan_lines, write_mounted_files

LOADED = "loaded"

# By default, Spark starts a task for each subdirectory that it lists, up to 10,000, and one for
# every 32 files that it reads, however small they are.
LISTING_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "32m",
}

_NUMERIC_COLUMNS = [
    field.name for field in SALES_SCHEMA if isinstance(field.dataType, NumericType)
]
_CHUNK_PATH_PATTERN = r"\Apiece=([^/]*)~[0-9]{9}(?:\.txt|/[^/]+)\z"

_NAMES_FOLDER = "_names"

# Escaping may triple a name's size, and directory names are limited to 255 bytes. An alias is 64.
_MAX_PLAIN_NAME_LENGTH = 63

# Patterns for metadata files, and for hidden paths that Spark's readers skip.
_METADATA_FILE_PATTERN = re.compile(
    rf"\A{_NAMES_FOLDER}/|(\A|/)(_SUCCESS|\.[^/]*\.crc)\Z"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\Z)")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as the union of ``validate_files`` and ``unreadable_files``.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
    """
    source = Location(spark, path).require("CSV delivery")

    def read_and_validate() -> DataFrame:
        with default_settings(spark, LISTING_DEFAULTS):
            return validate_files(scan_lines(spark.read, str(source)), source)

    validated_df, unreadable_df = run_concurrently(
        spark, [read_and_validate, partial(unreadable_files, source)]
    )
    return validated_df.unionByName(unreadable_df, allowMissingColumns=True)


def unreadable_files(source: Location) -> DataFrame:
    """Return a placeholder row per file that yields no lines: ``hidden_name`` or ``empty_file``."""
    rejected_files = [
        (
            name,
            None,
            None,
            "hidden_name" if _HIDDEN_PATH_PATTERN.search(name) else "empty_file",
        )
        for name, size in source.file_sizes()
        if (_HIDDEN_PATH_PATTERN.search(name) or not size)
        and not _METADATA_FILE_PATTERN.search(name)
    ]
    schema = "file_name string, line_no bigint, line string, outcome string"
    return literal_frame(source.spark, rejected_files, schema)


def validate_files(raw_df: DataFrame, source: Location) -> DataFrame:
    """Validate and materialize whole files from ``scan_lines``, dropping empty lines.

    Otherwise equivalent to ``validate_lines`` followed by ``materialize_parsed_lines``.

    File names are relative to the source, and ``row_no`` numbers each file's data lines. The first
    scan finds the header and the line counts of each split. The second numbers and parses the lines
    as it reads them, so they are never sorted and are materialized only once.
    """
    spark = raw_df.sparkSession
    is_non_empty = F.col("line") != ""
    indexed_df = raw_df.withColumn("place", F.monotonically_increasing_id())
    lines_df = indexed_df.where(is_non_empty).withColumn(
        "filled_place", F.monotonically_increasing_id()
    )
    in_split_bounds = F.col("place").between(
        F.col("first"), F.col("first") + F.col("count") - 1
    )
    line_no = F.when(in_split_bounds, F.col("place") + F.col("line_shift")).otherwise(
        F.raise_error(F.concat("path", F.lit(" changed while it was read")))
    )
    # Both scans must use identical file splits, even if executors are added or removed in between.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, split_settings):
        splits = checkpoint_with_metrics(
            _compute_split_metadata(indexed_df, source),
            blank=F.count_if(F.isnull("header_no")),
        )
        numbered_df = lookup_join(
            lines_df, splits, ["path", "split"], "left", splits.frame
        ).withColumns(
            {"line_no": line_no, "row_no": F.col("filled_place") + F.col("row_shift")}
        )
        validated_df = materialize_parsed_lines(
            _parse_and_validate_lines(
                numbered_df, ["file_name", "line_no", "row_no", "line"]
            )
        )
    if not splits.metrics["blank"]:
        return validated_df
    headerless_df = splits.frame.where("header_no is null and split = 0").selectExpr(
        "file_name", "1 as line_no", "false as good_header"
    )
    return validated_df.unionByName(headerless_df, allowMissingColumns=True)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``good_header``, ``outcome`` and the typed sales columns to every line.

    The outcome of a data line is the first match among ``bad_header``, ``malformed``,
    ``missing_value``, ``bad_date``, ``bad_number`` and ``loaded``; for other lines it is null.
    The sales columns are meaningful only for loaded lines.
    """
    headers_df = _extract_headers(lines_df).select(
        "file_name", "header_no", _header_column_positions(F.col("header"))
    )
    return _parse_and_validate_lines(
        lookup_join(lines_df, headers_df, ["file_name"], "left"), lines_df.columns
    )


def materialize_parsed_lines(validated_df: DataFrame) -> DataFrame:
    """Checkpoint parsed lines for reuse across outputs; only rejected lines keep their raw text."""
    return checkpoint(
        validated_df.withColumn(
            "line", F.when(F.col("outcome") != LOADED, F.col("line"))
        )
    )


def select_valid_rows(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid data lines, with ``extra_cols`` followed by the sales columns."""
    return validated_df.where(F.col("outcome") == LOADED).select(
        *extra_cols, *SALES_COLUMNS
    )


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected data lines with their file name, line number, raw text and ``reason``."""
    return validated_df.where(F.col("outcome") != LOADED).select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def restore_files(
    archive_df: DataFrame, output_dir: str, piece_lines: int = 100_000
) -> None:
    """Write an archived delivery as CSV files in a new directory, so that it can be replayed.

    Large files are written in chunks, so no task writes more than ``piece_lines`` lines of a file.
    Every line keeps its outcome: an embedded LF is written as a CR, so that it stays one invalid
    line, and a header's byte order mark is doubled, because readers drop the first.
    """
    offset_from_header = F.greatest(F.col("line_no") - F.col("header_no"), F.lit(0))
    chunk_index = F.floor(offset_from_header / piece_lines)
    header = F.regexp_replace("header", r"\A\uFEFF", "$0$0")
    alias = F.when(
        F.octet_length("file_name") > _MAX_PLAIN_NAME_LENGTH, F.sha2("file_name", 256)
    )
    files = checkpoint_with_metrics(
        _extract_headers(archive_df).withColumn("alias", alias),
        aliases=F.count("alias"),
    )
    base_name = F.coalesce("alias", "file_name")
    chunked_df = lookup_join(archive_df, files, ["file_name"]).withColumns(
        {
            "piece": F.concat_ws(
                "~", base_name, F.lpad(chunk_index.cast("string"), 9, "0")
            ),
            "line": F.when(F.col("line_no") == F.col("header_no"), header).otherwise(
                F.col("line")
            ),
        }
    )
    repeated_headers_df = chunked_df.where(chunk_index > 0).select(
        "piece", "header_no", header
    )
    lines_df = chunked_df.select("piece", "line_no", "line").union(
        repeated_headers_df.distinct()
    )
    # Creating many small files is slow, so AQE must not coalesce the partitions.
    output_df = (
        lines_df.repartition(shuffle_partitions(archive_df.sparkSession), "piece")
        .sortWithinPartitions("piece", "line_no")
        .select("piece", F.replace("line", F.lit("\n"), F.lit("\r")).alias("line"))
    )
    if mounted_path := Location(archive_df.sparkSession, output_dir).mounted_path:
        chunk_file_name = F.concat(F.lit("piece="), "piece", F.lit(".txt"))
        write_mounted_files(
            output_df.select(chunk_file_name.alias("name"), "line"), mounted_path
        )
    else:
        output_df.write.partitionBy("piece").options(maxRecordsPerFile=0).text(
            output_dir, lineSep="\r\n"
        )
    if files.metrics["aliases"]:
        files.frame.select("alias", "file_name").dropna().write.parquet(
            f"{output_dir}/{_NAMES_FOLDER}"
        )


def _parse_and_validate_lines(lines_df: DataFrame, extra_cols: list[str]) -> DataFrame:
    """Parse and validate lines joined with their file's ``header_no`` and column ``positions``."""
    # Wrapping the split in a generator stops Catalyst from inlining it into each downstream filter.
    fields = F.explode(F.array(split_fields(F.col("line"))))
    typed_cols = {
        field.name: strict_cast(
            F.try_element_at("fields", F.col("positions")[index]), field.dataType
        )
        for index, field in enumerate(SALES_SCHEMA)
    }
    outcome = (
        F.when((F.col("line") == "") | (F.col("line_no") == F.col("header_no")), None)
        .when(F.isnull("positions"), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(len(SALES_COLUMNS)), "malformed")
        .when(F.array_contains("fields", ""), "missing_value")
        .when(F.isnull("date"), "bad_date")
        .when(~all_not_null(_NUMERIC_COLUMNS), "bad_number")
        .otherwise(LOADED)
    )
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(typed_cols)
        .withColumns({"good_header": F.isnotnull("positions"), "outcome": outcome})
        .select(*extra_cols, "good_header", "outcome", *SALES_COLUMNS)
    )


def _header_column_positions(header: Column) -> Column:
    """Return each sales column's position in the header, or null if the header is invalid."""
    names = split_fields(header)
    positions = F.transform(
        F.lit(list(SALES_COLUMNS)), lambda name: F.array_position(names, name)
    )
    is_valid = F.sort_array(names) == F.lit(sorted(SALES_COLUMNS))
    return F.when(is_valid, positions.cast("array<int>")).alias("positions")


def _compute_split_metadata(indexed_df: DataFrame, source: Location) -> DataFrame:
    """Compute each split's file header and offsets from monotonic IDs to line and row numbers."""
    # Only header candidates keep their text, so the other lines are counted without sorting.
    header_candidate = F.when(F.col("line").contains("units_sold"), F.col("line"))
    non_empty_id = F.when(F.col("line") != "", F.col("place"))
    partial_stats_df = indexed_df.groupBy(
        "path", "split", header_candidate.alias("text")
    ).agg(
        F.count("*").alias("count"),
        F.min("place").alias("first"),
        F.count(non_empty_id).alias("filled"),
        F.min(non_empty_id).alias("place"),
    )
    first_line = F.when(
        F.col("filled") > 0, F.struct("place", F.col("text").alias("line"))
    )
    splits_df = partial_stats_df.groupBy("path", "split").agg(
        F.sum("count").alias("count"),
        F.min("first").alias("first"),
        F.sum("filled").alias("filled"),
        F.min(first_line).alias("opening"),
    )
    path_window = Window.partitionBy("file_name", "path")
    file_window = Window.partitionBy("file_name").orderBy("path", "split")
    # The upper bits of monotonically_increasing_id() hold the partition ID.
    task_window = Window.partitionBy(F.shiftright("first", 33)).orderBy("first")
    last_non_empty_id = (
        F.min("first").over(task_window) + F.sum("filled").over(task_window) - 1
    )
    line_offset = F.sum("count").over(path_window.orderBy("split")) - F.expr(
        "first + count - 1"
    )
    numbered_first_line = F.expr(
        "struct(opening.place + line_shift as no, opening.line)"
    )
    header = F.min(F.when(F.col("filled") > 0, numbered_first_line))
    data_line_count = F.expr(
        "filled - if(opening.place + line_shift = header.no, 1, 0)"
    )
    return (
        _with_file_names(splits_df.withColumn("last_filled", last_non_empty_id), source)
        .withColumn("line_shift", line_offset)
        .withColumn("header", header.over(path_window))
        .select(
            *["path", "split", "count", "first", "file_name", "line_shift"],
            (F.sum(data_line_count).over(file_window) - F.col("last_filled")).alias(
                "row_shift"
            ),
            F.col("header.no").alias("header_no"),
            _header_column_positions(F.col("header.line")),
        )
    )


def _with_file_names(splits_df: DataFrame, source: Location) -> DataFrame:
    aliased_df = splits_df.withColumn(
        "alias", _relative_file_name(F.col("path"), source)
    )
    if source.is_file() or not (source / _NAMES_FOLDER).exists():
        return aliased_df.withColumnRenamed("alias", "file_name")
    name_lookup_df = source.spark.read.parquet(f"{source / _NAMES_FOLDER}/*.parquet")
    joined_df = aliased_df.join(name_lookup_df, "alias", "left")
    return joined_df.withColumn("file_name", F.coalesce("file_name", "alias"))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-empty line as ``header_no`` and ``header``."""
    non_empty_line_no = F.when(F.col("line") != "", F.col("line_no"))
    return lines_df.groupBy("file_name").agg(
        F.min(non_empty_line_no).alias("header_no"),
        F.min_by("line", non_empty_line_no).alias("header"),
    )


def _relative_file_name(path: Column, source: Location) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    if source.is_file():
        return percent_decode(F.substring_index(path, "/", -1))
    prefix = f"{source.uri_path.rstrip('/')}/"
    relative_path = percent_decode(F.substr(path, F.instr(path, prefix) + len(prefix)))
    base_name = percent_decode(F.regexp_extract(relative_path, _CHUNK_PATH_PATTERN, 1))
    return F.when(relative_path.rlike(_CHUNK_PATH_PATTERN), base_name).otherwise(
        relative_path
    )

"""Export result tables as data files or as Markdown."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.markdown import table_header, table_row
from dipscope.session import run_folder
from dipscope.sources.csv_files import csv_sink
from dipscope.sources.files import Location, validate_export_folder
from dipscope.sources.literals import literal_frame
from dipscope.sources.text import read_document

_log = logging.getLogger(__name__)


class Section(NamedTuple):
    """A table in a document, sorted by ``order_by``, ascending with nulls last."""

    name: str
    rows: DataFrame
    order_by: Sequence[Column | str]


@dataclass(frozen=True)
class Document:
    """An exported Markdown file, with the first and last line number of each of its tables."""

    location: Location
    size_bytes: int
    spans: Mapping[str, tuple[int, int]]

    def lines(self) -> DataFrame:
        """Read the document as a DataFrame of ``line_no`` and ``line``."""
        return read_document(self.location.spark, str(self.location))

    def text(self) -> str:
        """Read the document into one string. Check first that ``size_bytes`` is small."""
        return self.location.read_text()

    def tables(self) -> DataFrame:
        """Return each table ``line`` with its ``section`` and ``position`` in that section."""
        position_exprs = [
            f"if(line_no between {first} and {last}, "
            f"struct('{name}' as section, line_no - {first - 1} as position), null)"
            for name, (first, last) in self.spans.items()
        ]
        tagged_df = self.lines().withColumn(
            "place", F.coalesce(*map(F.expr, position_exprs))
        )
        return tagged_df.where(F.isnotnull("place")).select("place.*", "line")


def result_export(
    df: DataFrame,
    path: str,
    file_format: Literal["parquet", "csv", "markdown"],
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write a DataFrame of any size as a directory of part files, overwriting any prior export.

    Read in file name order, the part files hold the rows sorted by ``order_by``. For Markdown,
    they concatenate into a single table.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order_by) if order_by else df
    if file_format == "parquet":
        sorted_df.write.parquet(
            validate_export_folder(spark, path, ".parquet"), mode="overwrite"
        )
    elif file_format == "csv":
        csv_sink(sorted_df, path)
    elif file_format == "markdown":
        lines_df = _markdown_lines(df, order_by)
        lines_df.write.mode("overwrite").text(
            validate_export_folder(spark, path, ".txt")
        )
    else:
        raise ValueError(f"unknown export format: {file_format!r}")


def write_markdown(
    spark: SparkSession, path: str, blocks: Sequence[str | Section]
) -> Document:
    """Write paragraphs and tables to a single Markdown file, overwriting any existing one.

    The executors render and sort all lines in one job; the part files are concatenated as bytes.
    """
    static_lines, table_dfs = [], []
    for block_index, block in enumerate(blocks):
        is_table = isinstance(block, Section)
        block_lines = (
            table_header(block.rows.columns) if is_table else block.split("\n")
        )
        static_lines += [
            (block_index, i, line)
            for i, line in enumerate([""] * (block_index > 0) + block_lines)
        ]
        if is_table:
            table_dfs.append(_table_lines(block_index, block))

    lines_df = literal_frame(spark, static_lines, "block int, fixed int, line string")
    for table_df in table_dfs:
        lines_df = lines_df.unionByName(table_df, allowMissingColumns=True)
    sorted_df = lines_df.orderBy(
        "block", F.asc_nulls_last("fixed"), *lines_df.columns[3:]
    )
    observation = Observation()
    staging_dir = Location(spark, run_folder(spark, "markdown"))
    block_ends = F.array(
        *[
            F.count_if(F.col("block") <= block_index)
            for block_index in range(len(blocks))
        ]
    )
    sorted_df.observe(observation, block_ends.alias("ends")).select("line").write.text(
        str(staging_dir)
    )

    target = Location(spark, path)
    target.publish([staging_dir / name for name in staging_dir.names()], replace=True)
    spans = {
        block.name: (previous_end + 2, end)
        for block, (previous_end, end) in zip(
            blocks, pairwise([-1, *observation.get["ends"]])
        )
        if isinstance(block, Section)
    }
    document = Document(target, target.size_in_bytes(), spans)
    _log.info("wrote %d bytes of Markdown to %s", document.size_bytes, target)
    return document


def _table_lines(block_index: int, section: Section) -> DataFrame:
    sort_keys = [expr for key in section.order_by for expr in (F.isnull(key), key)]
    return section.rows.select(
        F.lit(block_index).alias("block"),
        table_row(section.rows.schema.fields).alias("line"),
        F.struct(*sort_keys).alias(f"order_{block_index}"),
    )


def _markdown_lines(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    header_df = literal_frame(
        df.sparkSession, enumerate(table_header(df.columns)), "_head int, _line string"
    )
    return (
        df.withColumn("_line", table_row(df.schema.fields))
        .unionByName(header_df, allowMissingColumns=True)
        .orderBy(F.asc_nulls_last("_head"), *order_by)
        .select("_line")
    )

"""Shared transformations for document tables. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.names import quoted
from dipscope.scale.joins import join_one_to_one, lookup_join
from dipscope.scale.pinning import checkpoint_with_metrics

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches all but the last byte of a multi-byte UTF-8 character.
_LEADING_BYTES_PATTERN = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"


def whole_text(column: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` so that results can reference documents by id.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row whose text
    sorts last is kept. If ids are already unique, the only cost is one scan of that column.
    """
    valid_docs = docs.where(F.isnotnull("doc_id"))
    duplicate_counts = valid_docs.groupBy("doc_id").count().where("count > 1")
    if not duplicate_counts.count():
        return valid_docs
    duplicate_ids = checkpoint_with_metrics(duplicate_counts.select("doc_id"))
    rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    deduped = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row"))
    )
    return (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti")
        .union(deduped)
        .select("row.*")
    )


def write_bucketed_table(
    docs: DataFrame, name: str, buckets: int, path: str
) -> DataFrame:
    """Write a corpus to a new catalog table bucketed by ``doc_id``, and read it back.

    Joins then shuffle only an operator's results, however large, and never the texts. Each bucket
    is processed by one task, so aim for a few hundred megabytes per bucket.

    Raises:
        AnalysisException: if the table already exists, or ``path`` contains files.
    """
    writer = (
        docs.repartition(buckets, "doc_id")
        .write.bucketBy(buckets, "doc_id")
        .sortBy("doc_id")
    )
    writer.saveAsTable(name, "parquet", path=path)
    return docs.sparkSession.table(name)


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows deterministically, taking the lowest ``doc_id`` hashes.

    A pre-filter limits the sort to about twice that many rows, regardless of the partition count.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * size + 32) / max(df.count(), 1)
    return df.where(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(size)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same names.

    The struct is evaluated once per row, even if downstream filters and projections all use it.
    """
    columns = F.inline(F.array(struct_col))
    passthrough_columns = df.drop(*df.select(columns).columns).columns
    return df.select(*map(quoted, passthrough_columns), columns)


def left_join_on_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join per-document results on ``doc_id``; unmatched documents get nulls."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return join_one_to_one(docs.drop(*result_columns), results, ["doc_id"], "left")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def last_bytes(text: Column) -> Column:
    """Keep only the last UTF-8 byte of each character, allowing random access to substrings.

    Equal substrings stay equal. ``text`` is evaluated several times, so pass a plain column.
    """
    raw_bytes = text.cast("binary")
    stripped = F.regexp_replace(
        F.decode(raw_bytes, "ISO-8859-1"), _LEADING_BYTES_PATTERN, ""
    )
    return F.when(F.octet_length(text) == F.length(text), raw_bytes).otherwise(
        F.encode(stripped, "ISO-8859-1")
    )


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping the line feeds."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines with the given zero-based line numbers. Null text stays null."""

    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda index: lines[index]), "\n")

    return F.when(
        F.size(line_numbers) > 0, bind(split_lines(text), join_remaining)
    ).otherwise(text)


def empty_line_numbers() -> Column:
    """Return an empty array of line numbers."""
    return F.array().cast("array<int>")

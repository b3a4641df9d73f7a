"""Rule-based quality filtering using text statistics and per-host boilerplate detection.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.llm.documents import (
    WORD_PATTERN,
    bind,
    deduplicate_documents,
    split_lines,
    empty_line_numbers,
    whole_text,
    with_struct_fields,
    left_join_on_doc_id,
    remove_lines,
)
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    Attributes:
        line_documents: a boilerplate line must appear in more than this many documents of one host.
        line_share: it must also appear in more than this fraction of the host's documents.
        min_words: minimum word count, both before and after boilerplate removal.
        min_own_share: minimum fraction of words that must remain after boilerplate removal.
        max_repeat_percent: maximum percentage of words covered by repeated n-grams.
    """

    line_documents: int = 5
    line_share: float = 0.002
    min_words: int = 20
    min_own_share: float = 0.25
    max_repeat_percent: int = 30


def apply_quality_rules(
    docs_df: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag which documents to keep.

    Adds the fields of ``text_statistics`` for the original text, ``removed_lines`` (zero-based line
    numbers), ``n_removed_words`` and three flags: ``base_failed`` (too short or repetitive),
    ``depleted`` (too few words remain after boilerplate removal) and ``kept`` (neither).

    Lines are compared by their lowercased letters only; lines without letters are never removed.
    Documents with identical text count once, so duplicates of a good page do not turn its content
    into boilerplate. Null hosts form their own group. A null or empty text has no words, fails the
    checks, and is left unchanged. Null and duplicate ids are handled by ``deduplicate_documents``;
    other columns pass through.
    """
    docs_df = deduplicate_documents(docs_df)
    boilerplate_df = _find_boilerplate(docs_df, host, limits)
    stats_df = left_join_on_doc_id(
        with_struct_fields(docs_df, text_statistics(whole_text())), boilerplate_df
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    min_remaining = F.greatest(F.lit(limits.min_words), limits.min_own_share * n_words)
    too_few_remaining = (n_removed > 0) & (n_words - n_removed < min_remaining)
    return stats_df.withColumns(
        {
            "text": remove_lines(F.col("text"), F.col("removed_lines")),
            "removed_lines": F.coalesce("removed_lines", empty_line_numbers()),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": too_few_remaining,
            "kept": ~(base_failed | too_few_remaining),
        }
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts markup
    characters, ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once.
    """
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_stats(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines_with_words, _count_duplicates),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in fields.items()]
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_stats)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _words_in_repeated_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(repeated_starts, i - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(repeated_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        repeated_starts = bind(F.sort_array(ngrams), find_repeated_starts)
        return F.when(
            _count_duplicates(hashes) > 0, bind(repeated_starts, count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, bind(ngram_hashes, count_repeated_words)
    ).otherwise(0)


def _find_boilerplate(
    docs_df: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` per document. Shuffles hashes, not text."""
    normalized_line = F.lower(F.regexp_replace("line", r"[^\p{L}\p{M}]+", ""))
    lines_df = checkpoint(
        docs_df.select("doc_id", "text", F.xxhash64(host).alias("host"))
        .withColumn("content", F.xxhash64("text"))
        .select("*", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\p{L}"))
        .select(
            "doc_id",
            "host",
            "content",
            "line_no",
            F.xxhash64(normalized_line).alias("wording"),
            F.regexp_count("line", F.lit(WORD_PATTERN)).alias("words"),
        )
    )
    host_counts_df = lines_df.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    frequent_lines_df = (
        lines_df.groupBy("host", "wording")
        .agg(F.count_distinct("content").alias("documents"))
        .where(F.col("documents") > limits.line_documents)
    )
    boilerplate_df = lookup_join(frequent_lines_df, host_counts_df, ["host"]).where(
        F.col("documents") > limits.line_share * F.col("host_documents")
    )
    return (
        lookup_join(
            lines_df,
            boilerplate_df.select("host", "wording"),
            ["host", "wording"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )

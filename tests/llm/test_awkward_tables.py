"""Test every operator on empty tables, nulls, duplicates, column name collisions and long text."""

import pytest
from pyspark.sql import functions as F

from dipscope.llm.byte_bpe import encode_documents
from dipscope.llm.documents import deduplicate_documents
from dipscope.llm.fingerprints import add_fingerprints
from dipscope.llm.jaccard_join import drop_near_duplicates, jaccard_join
from dipscope.llm.language_id import fit_language_model, identify_languages
from dipscope.llm.line_dedup import dedup_lines
from dipscope.llm.packing import pack_documents
from dipscope.llm.quality_classifier import fit_quality_model, score_quality
from dipscope.llm.quality_rules import apply_quality_rules
from dipscope.llm.token_counts import count_tokens
from dipscope.llm.vocabulary import read_ranks, tokenizer_file
from tests.llm.corpus import generate_text, table, add_clashing_columns
from tests.support import collect_tuples

ROWS = [
    (None, generate_text(0, 30), None, None),
    (1, None, None, None),
    (2, ""),
    (3, generate_text(3, 30)),
    (3, generate_text(3, 30)),
    (4, "a lesser text under the same id"),
    (4, generate_text(4, 60_000)),
    (-(2**63), generate_text(3, 30), "bb"),
]


def scored(docs):
    labels = docs.selectExpr("doc_id", "pmod(doc_id, 2) as quality")
    return score_quality(docs, fit_quality_model(docs, labels))


def packed(docs):
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 512, 2).where(
        "piece = 0"
    )


ROW_LEVEL_OPERATORS = {
    "quality score": scored,
    "fingerprints": add_fingerprints,
    "token counts": lambda docs: count_tokens(
        docs, tokenizer_file("word_bpe_49k.json")
    ),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
}
ID_KEYED_OPERATORS = {
    "line dedup": dedup_lines,
    "quality rules": apply_quality_rules,
    "encoding": lambda docs: encode_documents(
        docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ),
    "join": jaccard_join,
    "packing": packed,
}
OPERATORS = ROW_LEVEL_OPERATORS | ID_KEYED_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_unaffected_by_extra_columns(spark, scaled_out, name):
    baseline_df = OPERATORS[name](table(spark, ROWS))
    expected = sorted(collect_tuples(baseline_df), key=repr)
    ids = [row[0] for row in ROWS]
    expected_ids = ids if name in ROW_LEVEL_OPERATORS else set(ids) - {None}
    assert [row[0] for row in expected] == sorted(expected_ids, key=repr)

    actual = OPERATORS[name](add_clashing_columns(table(scaled_out, ROWS))).collect()
    assert (
        sorted((tuple(row[c] for c in baseline_df.columns) for row in actual), key=repr)
        == expected
    )
    if "lang" in baseline_df.columns:
        assert {(row["row"], row["_salt"], row["a.b"]) for row in actual} == {
            ("mine",) * 3
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # Deliberately append bytes that are not valid UTF-8.
    invalid_text = F.concat("text", F.lit(b"\xff\xc3 end").cast("string"))
    docs = table(spark, [(1, generate_text(1, 30))]).withColumn("text", invalid_text)
    assert len(OPERATORS[name](docs).drop("text").collect()) == 1


def test_deduplicate_documents_keeps_max_text_per_id(either_session):
    rows = [(1, None), (1, "b", "bb"), (1, "b", "aa"), (1, "a"), (2, None), (None, "c")]
    docs = deduplicate_documents(table(either_session, rows))
    assert sorted(collect_tuples(docs)) == [
        (1, "b", "bb", "site"),
        (2, None, "aa", "site"),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(add_clashing_columns(table(spark, ROWS)))
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "row")) == [
        (i, "mine") for i in (-(2**63), 1, 2, 4)
    ]

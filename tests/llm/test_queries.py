"""Test the predefined corpus queries on the sample tables."""

import pytest

from dipscope.llm import queries
from tests.llm.corpus import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import assert_same_rows, read_rows, run_sql


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.similar_documents])
def test_query_matches_reference_sql(spark, sample, query):
    expected = run_sql(sample, queries.get_reference_sql(query.__name__))
    actual = query(spark, sample).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "prediction", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.predicted_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_held_out_accuracy(spark, sample, query, prediction, table, truth):
    labels = {row["doc_id"]: row[truth] for row in read_rows(sample, table)}
    held_out = query(spark, sample).where("held_out").collect()
    correct = [
        row[prediction] == labels[row.doc_id]
        for row in held_out
        if row.doc_id in labels
    ]
    assert len(correct) > 50 and sum(correct) / len(correct) > 0.96


def test_similar_documents_counts_links_per_document(spark, tmp_path):
    text = generate_text(1, 100)
    docs_df = create_documents_df(
        spark, [text, text, f"{text} more", generate_text(2, 100), None]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_by_id(
        queries.similar_documents(spark, str(tmp_path)), "n_links"
    ) == [2, 2, 2, 0, 0]


def test_packing_efficiency_exceeds_99_percent(spark, sample):
    pieces_df = queries.packed_pieces(spark, sample)
    num_tokens, num_sequences = pieces_df.selectExpr(
        "sum(length)", "count(distinct sequence_id)"
    ).first()
    assert num_tokens / (num_sequences * queries.SEQUENCE_TOKENS) > 0.99


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.quality_verdicts]
)
def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, sample, capsys, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    query(spark, sample).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_token_counts_prunes_columns_and_avoids_shuffle(spark, sample, capsys):
    queries.token_counts(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan and "Exchange" not in plan

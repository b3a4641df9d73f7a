"""Test that results too large to broadcast join an ID-bucketed corpus without shuffling text."""

import pytest
from pyspark.errors import AnalysisException

from dipscope.llm.documents import write_bucketed_table
from dipscope.llm.jaccard_join import drop_near_duplicates
from dipscope.llm.line_dedup import dedup_lines
from dipscope.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import generate_text, table
from tests.support import collect_tuples

# Synthetic data: pairs of near-duplicates that all end with the same line.
ROWS = [
    (doc_id, f"{generate_text(doc_id // 2, 60)} {doc_id}\nRead more")
    for doc_id in range(20)
]


@pytest.fixture(scope="module")
def bucketed(scaled_out, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "buckets"
    return write_bucketed_table(
        table(scaled_out, ROWS), "bucketed_corpus", 3, str(path)
    )


@pytest.fixture
def stored_steps(scaled_out, monkeypatch):
    """Capture checkpointed DataFrames, whose lineage does not appear in the result's query plan."""
    df_class = type(scaled_out.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(frame):
        checkpointed_dfs.append(frame)
        return original_checkpoint(frame)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def shuffles_text(frame) -> bool:
    plan = frame._sc._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    return any(") Exchange" in node and "text#" in node for node in plan.split("\n\n"))


def test_writes_one_file_per_bucket(bucketed):
    assert len(bucketed.inputFiles()) == 3
    assert sorted(collect_tuples(bucketed, "doc_id", "text")) == ROWS


def test_write_to_non_empty_path_fails_without_overwriting(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(AnalysisException):
        write_bucketed_table(table(spark, ROWS), "misplaced_corpus", 3, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_unbucketed_corpus_shuffles_text(scaled_out):
    assert shuffles_text(apply_quality_rules(table(scaled_out, ROWS)))


@pytest.mark.parametrize(
    "operator", [apply_quality_rules, dedup_lines, drop_near_duplicates]
)
def test_bucketed_corpus_does_not_shuffle_text(spark, bucketed, stored_steps, operator):
    result = operator(bucketed)
    actual = sorted(collect_tuples(result))
    assert stored_steps and not any(map(shuffles_text, [*stored_steps, result]))
    assert actual == sorted(collect_tuples(operator(table(spark, ROWS))))

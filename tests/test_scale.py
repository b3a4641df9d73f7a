"""Scale-out plans return the same results as the plain plans and distribute skewed keys."""

import random
import time
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from dipscope.models.peer_groups import build_store_profiles
from dipscope.operators.change_points import revenue_change_points
from dipscope.operators.cleaning import conform_keys
from dipscope.operators.comparison import overall_kpi
from dipscope.operators.inference import (
    bootstrap_change_interval,
    sample_stratum_indices,
)
from dipscope.operators.raking import raked_expected_revenue
from dipscope.plans.inputs import read, read_sales
from dipscope.scale.components import connected_components
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import (
    exact_quantiles,
    repartition_by_range,
    with_rank,
    with_row_number,
)
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.session import shared_folder
from dipscope.sources.literals import literal_frame
from tests.support import (
    assert_same_rows,
    make_sale,
    make_sales_df,
    collect_tuples,
    make_two_week_sales,
)


def get_max_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return 8,000 rows, 90% of which have the same key."""
    row_id = F.col("id")
    return spark.range(8000, numPartitions=16).select(
        F.when(row_id % 10 == 0, row_id).otherwise(-1).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_session, how):
    keys = [1] * 60 + [None] * 40 + list(range(8))
    df = literal_frame(either_session, enumerate(keys), "n int, key int")
    lookup_rows = [(1, "a"), (1, "b"), (2, None), (None, "c"), (99, "d")]
    lookup_df = literal_frame(either_session, lookup_rows, "key int, label string")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(df.join(lookup_df, "key", how), *joined_df.columns),
    )


def test_lookup_join_distributes_skewed_key(scaled_out):
    lookup_df = scaled_out.range(-1, 8000).toDF("key")
    assert (
        get_max_partition_share(
            lookup_join(make_skewed_df(scaled_out), lookup_df, ["key"])
        )
        < 0.55
    )


def test_repartition_by_range_splits_duplicate_keys(scaled_out):
    assert (
        get_max_partition_share(
            repartition_by_range(make_skewed_df(scaled_out), ["key"])
        )
        < 0.4
    )


def test_row_numbers_are_consecutive_and_ordered(scaled_out):
    numbered_rows = sorted(
        collect_tuples(
            with_row_number(make_skewed_df(scaled_out), ["key"], "n"), "n", "key"
        )
    )
    row_numbers, keys = map(list, zip(*numbered_rows))
    assert row_numbers == list(range(1, 8001)) and keys == sorted(keys)


@pytest.fixture
def scores():
    rng = random.Random(3)
    values = [None, -1.0, -1.0, -1.0, 0.0, 0.5, 2.0, 7.0]
    return [
        (rng.choice(["big"] * 8 + ["small", None]), rng.choice(values))
        for _ in range(300)
    ]


def test_rank_handles_ties_nulls_and_null_groups(either_session, scores):
    def expected_rank(group, score):
        group_scores = [
            other for key, other in scores if key == group and other is not None
        ]
        return 1 + sum(score is None or other < score for other in group_scores)

    df = literal_frame(either_session, scores, "key string, score double")
    ranked_df = with_rank(df, F.col("score"), "rank", within=["key"])
    assert_same_rows(
        collect_tuples(ranked_df), [(*row, expected_rank(*row)) for row in scores]
    )


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(either_session, scores, method):
    probabilities = {"low": 0.0, "inner": 0.57, "high": 1.0}
    df = literal_frame(either_session, scores, "key string, score double")
    quantiles_df = exact_quantiles(
        df, "score", ["key"], probabilities, interpolate=method == "linear"
    )
    expected = []
    for group in ("big", "small", None):
        values = [score for key, score in scores if key == group and score is not None]
        quantiles = np.quantile(
            values, list(probabilities.values()), method=method
        ).tolist()
        expected.append((group, len(values), *quantiles))
    assert_same_rows(collect_tuples(quantiles_df), expected)


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:299], nodes[299:] * 2]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = connected_components(literal_frame(spark, edges, "a int, b int"))
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(collect_tuples(components_df)) == expected


def test_raking_converges_with_minimal_category_overlap(either_session):
    """A chain of cells has no degrees of freedom, so the fit must equal the current revenue."""
    rows = []
    for i in range(4):
        store = f"S{i}"
        rows += make_two_week_sales(
            1000, 700 + 200 * i, store_id=store, category=f"C{i}"
        )
        rows += make_two_week_sales(1, 3, store_id=store, category=f"C{i + 1}")
    fitted_df = raked_expected_revenue(
        make_sales_df(either_session, rows), max_sweeps=60
    )
    assert [row.actual_to_expected for row in fitted_df.collect()] == pytest.approx(
        [1] * 8, rel=1e-6
    )


def test_multi_stratum_bootstrap_matches_single_stratum_and_ignores_partitioning(spark):
    rng, rows = random.Random(6), []
    for store in range(600):
        revenue = rng.choice([100] * 9 + [2000])
        rows += make_two_week_sales(
            revenue, rng.randrange(revenue // 2, revenue), store_id=f"S{store}"
        )
    sales_df = make_sales_df(spark, rows)

    def get_interval_bounds(df, stratum_stores):
        interval_df = bootstrap_change_interval(df, stratum_stores=stratum_stores)
        return collect_tuples(interval_df, "lower_pct", "upper_pct")[0]

    (lower, upper), multi_stratum_bounds = get_interval_bounds(
        sales_df, 600
    ), get_interval_bounds(sales_df, 150)
    assert multi_stratum_bounds == pytest.approx(
        (lower, upper), abs=(upper - lower) / 10
    )
    assert multi_stratum_bounds == get_interval_bounds(sales_df.repartition(7), 150)


def test_strata_share_one_multinomial_draw():
    draw_counts = np.array(
        [sample_stratum_indices(7, 450, stratum, 100, 20_000) for stratum in range(5)]
    )
    probabilities = np.array([100, 100, 100, 100, 50]) / 450
    assert (draw_counts.sum(axis=0) == 450).all()
    assert draw_counts.mean(axis=1) == pytest.approx(450 * probabilities, rel=0.01)
    assert draw_counts.var(axis=1) == pytest.approx(
        450 * probabilities * (1 - probabilities), rel=0.05
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_max_decimal_amounts_sum_exactly(spark, ansi):
    session = spark.newSession()
    max_amount = Decimal("9999999999999999.99")
    session.conf.set("spark.sql.ansi.enabled", ansi)
    sales_df = make_sales_df(session, [make_sale(revenue=max_amount)] * 10)
    assert overall_kpi(sales_df).first().total_revenue == 10 * max_amount
    assert revenue_change_points(sales_df).first().mean_revenue == pytest.approx(1e17)
    assert build_store_profiles(sales_df, sales_df).first().morning_share == 1


def test_conform_keys_without_broadcast_scans_sales_twice(scaled_out, odd_dir):
    rows_read = scaled_out.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sales_df = read_sales(scaled_out, odd_dir)
    dimension_dfs = [read(scaled_out, odd_dir, name) for name in ("stores", "products")]
    conformed_rows = conform_keys(
        sales_df.mapInArrow(count_rows, sales_df.schema), *dimension_dfs
    ).collect()
    assert rows_read.value == 2 * len(conformed_rows)


def test_checkpoint_reports_metrics_and_uses_reliable_storage(spark):
    checkpointed = checkpoint_with_metrics(
        spark.range(10).withColumn("text", F.lit("é" * 500)), top=F.max("id")
    )
    assert (checkpointed.rows, checkpointed.metrics) == (10, {"top": 9})
    assert 10_000 < checkpointed.size_bytes < 11_000
    assert b"ReliableCheckpointRDD" in checkpointed.frame.rdd.toDebugString()


def test_checkpoint_cleans_up_upstream_shuffles(spark):
    def get_shuffle_blocks():
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return {
            name for name in blocks.mkString(" ").split() if name.startswith("shuffle")
        }

    blocks_before = get_shuffle_blocks()
    conf_before = spark.conf.getAll
    counts_df = spark.range(1000).groupBy(F.col("id") % 2).count()
    checkpointed_df = checkpoint(counts_df)
    deadline = time.monotonic() + 5
    while get_shuffle_blocks() - blocks_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_shuffle_blocks() <= blocks_before and spark.conf.getAll == conf_before
    assert (
        sorted(collect_tuples(checkpointed_df))
        == sorted(collect_tuples(counts_df))
        == [(0, 500), (1, 500)]
    )


class StubClusterSession:
    """Stub for a SparkSession and its SparkContext, since no cluster is available in tests."""

    master = "yarn"
    conf: dict = {}
    sparkContext = property(lambda self: self)

    def getCheckpointDir(self):
        return None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(StubClusterSession())


def test_size_estimates_stay_bounded_across_repeated_checkpoints(scaled_out):
    df = scaled_out.range(3)
    for _ in range(8):
        df = checkpoint_with_metrics(lookup_join(df, df, ["id"])).frame
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10**60
    assert sorted(collect_tuples(df)) == [(0,), (1,), (2,)]

"""Test that large sorts shuffle compressed blocks and produce the same order as ``orderBy``."""

import re

from pyspark.sql import functions as F

from dipscope.plans.storage import restore_from_csv
from dipscope.scale.packed_ranges import sort_rows
from dipscope.sources import csv_files
from dipscope.sources.table import Table
from tests.support import assert_same_rows, collect_tuples


def test_packed_sort_matches_order_by(scaled_out):
    names = F.array(*map(F.lit, [None, "", "a", "B", "é", "￮", "😀"]))
    df = scaled_out.range(3000, numPartitions=5).select(
        F.hash("id").alias("id"), names[F.col("id") % 7].alias("name")
    )
    assert collect_tuples(sort_rows(df, ["name", "id"])) == collect_tuples(
        df.orderBy("name", "id")
    )


def test_skewed_key_is_spread_across_partitions(scaled_out):
    df = sort_rows(
        scaled_out.range(8000, numPartitions=16).withColumn("key", F.lit(1)), ["key"]
    )
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


def test_large_restore_shuffles_only_packed_blocks(
    spark, scaled_out, odd_dir, monkeypatch, capsys
):
    expected = collect_tuples(restore_from_csv(spark, odd_dir))
    sink, write = csv_files.csv_sink, Table._write
    monkeypatch.setattr(
        csv_files, "csv_sink", lambda *args: args[0].explain("formatted") or sink(*args)
    )
    monkeypatch.setattr(
        Table, "_write", lambda *args: args[1].explain("formatted") or write(*args)
    )
    assert_same_rows(collect_tuples(restore_from_csv(scaled_out, odd_dir)), expected)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "revenue" in columns for columns in shuffle_inputs
    )

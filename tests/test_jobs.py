"""Test that loads, reloads and merges are idempotent and resume without data loss or duplicates."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dipscope.jobs import corrections, loading
from dipscope.jobs.end_to_end import close_trading_week
from dipscope.jobs.exporting import price_valid_store_days, build_sales_csv
from dipscope.operators.preparation import UnknownProductError
from dipscope.plans.inputs import FEED_WEEKS, read, copy_sales_table
from dipscope.schema import CORRECTION_SCHEMA
from dipscope.sources.delivery import read_delivery
from dipscope.sources.sales_table import table_layout
from dipscope.sources.table import Table
from dipscope.streaming.ingest import apply_corrections, ingest_csv_files
from dipscope.streaming.job import StreamJob, parquet_stream
from tests.support import (
    HEADER,
    make_csv_line,
    date_from_offset,
    frame,
    make_sale,
    make_sales_df,
    collect_tuples,
)


def make_delivery_df(spark, directory, **files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return read_delivery(spark, directory)


def make_correction(correction_id, row_id, hour, **values):
    """Build a correction record with the given sales values, or a deletion if none are given."""
    metadata = {
        "correction_id": correction_id,
        "id": row_id,
        "corrected_at": datetime(2026, 5, 1, hour),
    }
    return (
        metadata | {"is_deleted": not values} | (make_sale(**values) if values else {})
    )


def count_parquet_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


@pytest.fixture
def table(spark, tmp_path):
    """Create a sales table with three rows (ids 1 to 3), each on a different date."""
    sales_table = table_layout(spark, tmp_path / "sales")
    sales_table.replace(
        make_sales_df(
            spark, [make_sale(date=date_from_offset(offset)) for offset in range(3)]
        )
    )
    return sales_table


def test_invalid_files_are_fully_rejected_with_first_error(spark, tmp_path, table):
    delivery_df = make_delivery_df(
        spark,
        tmp_path / "in",
        b=[HEADER, make_csv_line(units_sold=3)],
        a=[HEADER, make_csv_line(units_sold=1), "", make_csv_line(units_sold=2)],
        cut=[HEADER, make_csv_line(), make_csv_line()[:20], make_csv_line(date="soon")],
        shouting=[HEADER.upper()],
    )
    result = loading.load_valid_files(delivery_df, table)
    assert (result.files_loaded, result.files_refused, result.audit.stored_rows) == (
        2,
        2,
        3,
    )
    assert sorted(collect_tuples(table.read(), "id", "units_sold")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    expected_rejections = [
        ("cut.csv", 3, "malformed"),
        ("shouting.csv", 1, "bad_header"),
    ]
    assert sorted(collect_tuples(result.refusals)) == expected_rejections


def test_every_input_file_is_loaded_or_rejected(spark, tmp_path, table):
    input_dir = tmp_path / "in"
    (input_dir / "_late").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".c.csv", "_late/d.csv"):
        (input_dir / name).write_text(f"{HEADER}\n{make_csv_line()}\n")
    for name, text in (("empty.csv", ""), ("blank.csv", "\n\r\n"), ("_SUCCESS", "")):
        (input_dir / name).write_text(text)
    unreadable_files = dict.fromkeys(["_b.csv", ".c.csv", "_late/d.csv"], "hidden_name")
    unreadable_files["empty.csv"] = "empty_file"

    result = loading.load_valid_files(read_delivery(spark, input_dir), table)
    assert (result.files_loaded, result.files_refused) == (1, 5)
    rejections = dict(collect_tuples(result.refusals, "file_name", "reason"))
    assert rejections == unreadable_files | {"blank.csv": "bad_header"}

    job = StreamJob(spark, tmp_path / "job")
    sales, quarantine = ingest_csv_files(job, input_dir)
    job.wait()
    assert collect_tuples(sales.read(), "file_name") == [("a.csv",)]
    assert (
        dict(collect_tuples(quarantine.read(), "file_name", "reason"))
        == unreadable_files
    )


def test_load_checkpoints_and_shuffles_rows_once(
    spark, tmp_path, table, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    write = Table._write
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        Table, "_write", lambda *args: args[1].explain() or write(*args)
    )
    loading.load_valid_files(
        make_delivery_df(spark, tmp_path / "in", a=[HEADER, make_csv_line()]), table
    )
    (lines_df,) = [
        df for df in checkpointed_dfs if {"line", "revenue"} & set(df.columns)
    ]
    assert capsys.readouterr().out.count(" Exchange ") == 1
    lines_df.explain()
    assert " Exchange " not in capsys.readouterr().out


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER.upper()],
        [HEADER, make_csv_line(shift="")],
        [HEADER, make_csv_line(cost=0.125)],
        [HEADER, "1"],
    ],
)
def test_restore_rejects_invalid_export(tmp_path, table, lines):
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with pytest.raises(
        Exception, match="instead of|lack a required|is not a|MALFORMED"
    ):
        loading.restore_table(tmp_path / "export.csv", table)
    assert table.read().count() == 3


def test_restore_maps_columns_by_each_file_header(tmp_path, table):
    (tmp_path / "export" / "later").mkdir(parents=True)
    rows = [
        make_sale(product_name=f"a\r\n\n{HEADER}\r"),
        make_sale(product_name=""),
        make_sale(shift="NA"),
    ]
    for name, step, file_rows in (
        ("a.csv", 1, rows[:2]),
        ("later/b.csv", -1, rows[2:]),
    ):
        with (tmp_path / "export" / name).open("w", newline="") as file:
            writer = csv.DictWriter(
                file, HEADER.split(",")[::step], quoting=csv.QUOTE_ALL
            )
            writer.writeheader()
            writer.writerows(file_rows)
    loading.restore_table(tmp_path / "export", table)
    restored = [row.asDict() for row in table.read().orderBy("id").collect()]
    assert restored == [{"id": row_id} | row for row_id, row in enumerate(rows, 1)]


def test_table_is_unchanged_when_all_files_are_rejected(spark, tmp_path, table):
    result = loading.load_valid_files(
        make_delivery_df(spark, tmp_path / "in", a=[make_csv_line()]), table
    )
    assert (result.files_loaded, result.files_refused, table.read().count()) == (
        0,
        1,
        3,
    )


def test_reload_is_idempotent_and_writes_only_affected_partitions(
    spark, tmp_path, table
):
    lines = [
        HEADER,
        make_csv_line(units_sold=7),
        make_csv_line(store_id="new"),
        make_csv_line(cost="?"),
    ]
    delivery_df = make_delivery_df(spark, tmp_path / "in", a=lines)
    quarantine = Table(spark, tmp_path / "bad")
    unaffected_files = set(
        table.read([date_from_offset(1), date_from_offset(2)]).inputFiles()
    )
    loading.reload_store_days(delivery_df, table, quarantine)
    files = set(table.read().inputFiles())
    loading.reload_store_days(delivery_df, table, quarantine)
    assert unaffected_files < files == set(table.read().inputFiles())
    assert sorted(collect_tuples(table.read(), "id", "units_sold")) == [
        (2, 1),
        (3, 1),
        (4, 7),
        (5, 1),
    ]
    assert collect_tuples(quarantine.read(), "line_no", "reason") == [(4, "bad_number")]


@pytest.mark.parametrize("stopped_in", ["sales", "ledger"])
def test_interrupted_merge_completes_on_rerun(
    spark, tmp_path, table, monkeypatch, stopped_in
):
    ledger = corrections.get_correction_ledger(spark, tmp_path / "ledger")
    changes = [
        make_correction(1, 1, 9, date=date_from_offset(9)),
        make_correction(2, 2, 9),
        make_correction(3, 8, 9, cost=2),
    ]
    changes = frame(spark, changes, CORRECTION_SCHEMA)
    unaffected_files = set(table.read([date_from_offset(2)]).inputFiles())

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            {"sales": table, "ledger": ledger}[stopped_in], "patch", raise_interrupted
        )
        corrections.merge_corrections(changes, table, ledger)
    assert table.read().count() == 3
    corrections.merge_corrections(changes, table, ledger)
    assert sorted(collect_tuples(table.read(), "id", "date")) == [
        (1, date_from_offset(9)),
        (3, date_from_offset(2)),
        (8, date_from_offset(0)),
    ]
    files = set(table.read().inputFiles())
    assert corrections.merge_corrections(changes, table, ledger).isEmpty()
    assert unaffected_files < files == set(table.read().inputFiles())


@pytest.mark.parametrize("streamed", [False, True])
def test_corrections_across_all_partitions_write_only_changed_rows(
    spark, tmp_path, streamed
):
    table = table_layout(spark, tmp_path / "job" / "sales")
    table.replace(
        make_sales_df(
            spark, [make_sale(date=date_from_offset(n // 100)) for n in range(1000)]
        )
    )
    changes = [
        make_correction(n, 1 + 100 * n, 9, date=date_from_offset(20)) for n in range(10)
    ]
    changes = frame(spark, [*changes, make_correction(10, 2, 9)], CORRECTION_SCHEMA)
    if streamed:
        changes.write.parquet(str(tmp_path / "inbox"))
        job = StreamJob(spark, tmp_path / "job")
        apply_corrections(
            job, parquet_stream(spark, tmp_path / "inbox", CORRECTION_SCHEMA), table
        )
        job.wait()
    else:
        ledger = corrections.get_correction_ledger(spark, tmp_path / "job" / "ledger")
        corrections.merge_corrections(changes, table, ledger)
    assert count_parquet_rows(tmp_path / "job") == 1000 + 2 * 11
    row_counts = [
        table.read(dates).count()
        for dates in (None, [date_from_offset(0)], [date_from_offset(20)])
    ]
    assert row_counts == [999, 98, 10]


def test_reload_overwrites_corrected_rows(spark, tmp_path, table):
    ledger = corrections.get_correction_ledger(spark, tmp_path / "ledger")
    date_correction_df = frame(
        spark, [make_correction(1, 2, 9, date=date_from_offset(0))], CORRECTION_SCHEMA
    )
    corrections.merge_corrections(date_correction_df, table, ledger)
    delivery_df = make_delivery_df(
        spark, tmp_path / "in", a=[HEADER, make_csv_line(units_sold=7)]
    )
    loading.reload_store_days(delivery_df, table, Table(spark, tmp_path / "bad"))
    assert sorted(collect_tuples(table.read(), "id", "units_sold")) == [(3, 1), (4, 7)]


def test_compaction_preserves_rows_and_vacuums_only_table_files(spark, tmp_path, table):
    ledger = corrections.get_correction_ledger(spark, tmp_path / "ledger")
    for change in (
        make_correction(1, 1, 9, cost=2),
        make_correction(2, 1, 10, cost=3),
        make_correction(3, 2, 9),
    ):
        corrections.merge_corrections(
            frame(spark, [change], CORRECTION_SCHEMA), table, ledger
        )
    (tmp_path / "sales" / "notes.txt").write_text("keep me")
    expected = sorted(collect_tuples(table.read()))

    corrections.compact_table(table)
    table_layout(spark, table.path).retire()
    assert count_parquet_rows(table.path) == table.read_all_files().count() == 3 + 3 + 2
    before, after = corrections.compact_table(table, retire=True)
    assert count_parquet_rows(table.path) == after.files == 2 < before.files
    assert sorted(collect_tuples(table.read())) == expected and [
        row[0] for row in expected
    ] == [1, 3]
    assert (tmp_path / "sales" / "notes.txt").exists()


def test_close_trading_week_is_idempotent(spark, odd_dir, tmp_path):
    table_names = ("sales_corrections", "sales_feed", "stores", "products")
    inputs = [
        copy_sales_table(spark, odd_dir),
        *[read(spark, odd_dir, name) for name in table_names],
    ]
    first, second = (
        close_trading_week(*inputs, tmp_path, FEED_WEEKS).collect() for _ in range(2)
    )
    assert sorted(first, key=repr) == sorted(second, key=repr)
    report = (tmp_path / "report.md").read_text(encoding="utf-8")
    assert report.count("\n| ") == len(first) + 2 * 4


def test_unknown_product_rejects_store_day_or_raises_in_strict_mode(spark, tmp_path):
    rows = [
        make_sale(),
        make_sale(product_name="Pear"),
        make_sale(date=None, units_sold=3),
        make_sale(date=None),
    ]
    counts_df = make_sales_df(spark, rows).select(
        "store_id", "date", "product_name", "units_sold"
    )
    products_df = make_sales_df(spark, [make_sale(unit_price=2)])
    priced_table = Table(spark, tmp_path / "booked")
    rejected_table = Table(spark, tmp_path / "refusals")
    with pytest.raises(UnknownProductError, match="Pear"):
        price_valid_store_days(
            counts_df, products_df, priced_table, rejected_table, strict=True
        )
    assert not priced_table.exists()
    price_valid_store_days(counts_df, products_df, priced_table, rejected_table)
    assert set(collect_tuples(priced_table.read(), "date", "revenue")) == {
        (None, 6),
        (None, 2),
    }
    assert collect_tuples(rejected_table.read()) == [
        ("North_S01", date_from_offset(0), "Pear", 1)
    ]


def test_summary_refresh_applies_each_correction_once(spark, tmp_path):
    sales_df = make_sales_df(spark, [make_sale(revenue=5)] * 2)
    summary = Table(spark, tmp_path)
    changes = [
        make_correction(1, 1, 9, week="Week_2", revenue=7),
        make_correction(2, 1, 10),
    ]
    corrections.publish_weekly_summary(sales_df, summary)

    def refresh_and_get_restatements(correction_count):
        corrections_df = frame(spark, changes[:correction_count], CORRECTION_SCHEMA)
        corrections.refresh_weekly_summary(sales_df, corrections_df, summary)
        columns = ["week", "revenue_before", "total_revenue"]
        return sorted(collect_tuples(corrections.get_restatements(summary), *columns))

    assert (
        refresh_and_get_restatements(1)
        == refresh_and_get_restatements(1)
        == [("Week_1", 10, 5), ("Week_2", 0, 7)]
    )
    assert refresh_and_get_restatements(2) == [("Week_1", 10, 5)]


def test_exported_and_quarantined_row_counts_sum_to_input(spark, odd_dir, tmp_path):
    inputs = [
        read(spark, odd_dir, name) for name in ("shift_counts", "stores", "products")
    ]
    quarantine = Table(spark, tmp_path / "set_aside")
    profile = build_sales_csv(*inputs, tmp_path / "csv", quarantine)
    reason_counts = dict(collect_tuples(quarantine.read().groupBy("reason").count()))
    assert reason_counts.keys() == {"missing_value", "unknown_store", "unknown_product"}
    assert profile.row_count + sum(reason_counts.values()) == inputs[0].count()

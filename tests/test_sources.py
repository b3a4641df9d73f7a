"""Files and tables round-trip their data, and failed writes leave existing data intact."""

import csv
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dipscope.jobs.loading import load_valid_files
from dipscope.operators.preparation import MissingValuesError
from dipscope.plans.inputs import read
from dipscope.schema import SALES_COLUMNS, SALES_SCHEMA
from dipscope.sources.csv_files import csv_scan, csv_sink
from dipscope.sources.delivery import (
    validate_lines,
    select_valid_rows,
    read_delivery,
    restore_files,
)
from dipscope.sources.exports import result_export, write_markdown
from dipscope.sources.literals import literal_frame
from dipscope.sources.sales_table import (
    load_audit,
    table_layout,
    table_load,
    table_scan,
)
from dipscope.sources.table import Table
from dipscope.sources.text import read_document
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    date_from_offset,
    frame,
    run_queries,
    make_sale,
    collect_tuples,
)

# Synthetic strings that naive CSV handling would corrupt.
EDGE_CASE_STRINGS = [
    "",
    " x ",
    '"',
    '""',
    'a","b',
    "\\",
    '\\"',
    "\r",
    "a\r\nb",
    "\n",
    "NA",
    "NULL",
    "\0",
]


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_csv_round_trip_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        make_sale(product_name=text, revenue="1234567890123456.70")
        for text in EDGE_CASE_STRINGS
    ]
    sales_df = frame(spark, rows * 2, SALES_SCHEMA)
    for _ in range(2):
        csv_sink(sales_df, tmp_path / "new" / "csv")
    assert_same_rows(
        collect_tuples(csv_scan(spark, tmp_path / "new" / "csv")),
        collect_tuples(sales_df),
    )
    parsed_names = []
    for path in (tmp_path / "new" / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_names += [row["product_name"] for row in csv.DictReader(file)]
    assert sorted(parsed_names) == sorted(EDGE_CASE_STRINGS * 2)


@pytest.mark.parametrize("name", ["notes.csv", "part-00000.parquet"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            csv_sink(spark.range(1), target)
    with pytest.raises(FileExistsError):
        write_markdown(spark, tmp_path, ["text"])
    assert (tmp_path / name).read_text() == "keep me"


def test_csv_scan_resolves_columns_by_name_and_rejects_invalid_input(spark, tmp_path):
    def write_and_scan(*lines):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text("\n".join(lines))
        return [row.asDict() for row in csv_scan(spark, path).collect()]

    reversed_lines = [
        ",".join(line.split(",")[::-1]) for line in (HEADER, make_csv_line(shift=""))
    ]
    assert write_and_scan(*reversed_lines) == [make_sale(shift=None)]
    with pytest.raises(ValueError, match="instead of"):
        write_and_scan(f"{HEADER},note", f"{make_csv_line()},x")
    with pytest.raises(Exception, match="units_sold is not a bigint: many"):
        write_and_scan(HEADER, make_csv_line(units_sold="many"))


@pytest.mark.parametrize("reader", [csv_scan, table_scan, read_delivery, read_document])
def test_missing_source_raises(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError):
        reader(spark, tmp_path / "absent")


def test_lines_are_numbered_across_file_splits(tiny_splits, tmp_path):
    lines = ["", HEADER] + [
        make_csv_line(units_sold=n) if n % 9 else "" for n in range(3, 200)
    ]
    (tmp_path / "in box").mkdir()
    names = ["in box/1+1 100%.csv", "März.csv"]
    for name, line_ending in zip(names, ("\n", "\r\n")):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    valid_df = select_valid_rows(
        read_delivery(tiny_splits, tmp_path), "file_name", "line_no"
    )
    expected = [(name, n, n) for name in names for n in range(3, 200) if n % 9]
    assert_same_rows(
        collect_tuples(valid_df, "file_name", "line_no", "units_sold"), expected
    )
    table = table_layout(tiny_splits, tmp_path.with_name("numbered"))
    load_valid_files(read_delivery(tiny_splits, tmp_path), table)
    expected_with_ids = [
        (row_id, row[2]) for row_id, row in enumerate(sorted(expected), 1)
    ]
    assert sorted(collect_tuples(table.read(), "id", "units_sold")) == expected_with_ids


def test_archive_preserves_file_names_of_any_length(spark, tmp_path):
    names = ["n" * 300 + ".csv", "/".join(["Ordner ä"] * 40), "_a.csv"]
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name in names
        for line_no, line in enumerate([HEADER, make_csv_line(units_sold=len(name))], 1)
    ]
    pq.write_table(pa.Table.from_pylist(lines), tmp_path / "sales_csv_lines.parquet")
    queries = ["csv_scan", "stream_csv_ingest", "load_sales_csv", "sales_csv_to_report"]
    scanned, streamed, loaded, run_summary = (
        future.result() for future in run_queries(spark, tmp_path, queries).values()
    )
    for result in (scanned, streamed):
        assert sorted(result["file_name"].to_pylist()) == sorted(names)
    assert loaded.sort_by("id")["units_sold"].to_pylist() == list(
        map(len, sorted(names))
    )
    assert run_summary["files_loaded"].to_pylist() == [3]


def test_archive_restored_in_chunks_matches_original(spark, odd_dir, tmp_path):
    archive_df = read(spark, odd_dir, "sales_csv_lines")
    restore_files(archive_df, str(tmp_path / "files"), piece_lines=50)
    assert len(list((tmp_path / "files").glob("piece=b.csv~*"))) == 3
    restored_rows, archived_rows = (
        collect_tuples(
            validated_df.dropna(subset="outcome"),
            "file_name",
            "outcome",
            *SALES_COLUMNS,
        )
        for validated_df in (
            read_delivery(spark, tmp_path / "files"),
            validate_lines(archive_df),
        )
    )
    assert_same_rows(restored_rows, archived_rows)


def test_failed_writes_leave_table_unchanged(spark, tmp_path):
    table = table_layout(spark, tmp_path / "a b")
    valid_df = frame(
        spark, [make_sale(region=text) for text in EDGE_CASE_STRINGS], SALES_SCHEMA
    )
    assert (
        table_load(valid_df, table)
        == table_load(valid_df, table)
        == len(EDGE_CASE_STRINGS)
    )
    with pytest.raises(
        MissingValuesError, match=r"1 of 2 rows .* shift \(1\), cost \(1\)"
    ):
        table_load(
            frame(spark, [make_sale(), make_sale(shift=None, cost=None)], SALES_SCHEMA),
            table,
        )
    with pytest.raises(Exception, match="lost"):
        table.replace(
            valid_df.withColumn("shift", F.raise_error(F.lit("lost")).cast("string"))
        )
    with pytest.raises(OSError, match="instead of 5"):
        table.replace(valid_df.limit(1), expected_rows=5)
    assert_same_rows(
        collect_tuples(table_scan(spark, table.path)), collect_tuples(valid_df)
    )
    assert table.read().dtypes == valid_df.dtypes


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    with pytest.raises(OSError):
        Table(spark, tmp_path).replace(spark.range(3), expected_rows=4)
    with pytest.raises(FileNotFoundError):
        table_scan(spark, tmp_path)


def test_write_fails_if_concurrent_write_commits_first(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path)
    concurrent_table = Table(spark, tmp_path)
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        concurrent_table.replace(spark.range(2))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(9))
    assert table.read().count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(*rows):
        return literal_frame(spark, rows, "block int, key string, value int")

    table = Table(spark, tmp_path, partition_by="block")
    table.replace(make_df((1, "a", 1), (1, None, 1), (2, "a", 1), (3, "a", 1)))
    original_df = table.read()
    table.upsert(make_df((1, None, 2), (4, "a", 2)), ["block", "key"])
    table.replace_partitions(make_df(), [3])
    assert_same_rows(
        collect_tuples(table.read()),
        [(1, "a", 1), (1, None, 2), (2, "a", 1), (4, "a", 2)],
    )
    assert set(original_df.inputFiles()) & set(table.read().inputFiles()) == set(
        table.read([2]).inputFiles()
    )
    assert original_df.count() == 4
    assert sorted(folder[-7:] for folder in table.superseded_folders()) == [
        "block=1",
        "block=3",
    ]


def test_retention_keeps_only_latest_table_versions(spark, tmp_path):
    table = Table(spark, tmp_path, keep_versions=2)
    snapshots = []
    for row_count in range(1, 5):
        table.replace(spark.range(row_count))
        snapshots.append(table.read())
    assert len(list(tmp_path.glob("write=*"))) == 2
    assert [df.count() for df in snapshots[-2:]] == [3, 4]


def test_replace_partitions_rejects_mismatched_partitioning(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(ValueError, match="another partitioning"):
        Table(spark, tmp_path, partition_by="id").replace_partitions(
            spark.range(1), [0]
        )


def test_table_layout_enables_data_skipping(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    rows = [
        make_sale(
            date=date_from_offset(7 * w),
            week=f"Week_{w + 1}",
            region=f"R{s % 4}",
            store_id=f"R{s % 4}_S{s}",
        )
        for _ in range(5)
        for s in range(16)
        for w in range(3)
    ]
    table = table_layout(session, tmp_path)
    table.replace(frame(session, rows, SALES_SCHEMA))
    paths = list(tmp_path.rglob("*.parquet"))
    files = [pq.ParquetFile(path).read().to_pydict() for path in paths]
    for column, value in (("week", "Week_2"), ("region", "R1"), ("store_id", "R1_S5")):
        candidates = [
            file for file in files if min(file[column]) <= value <= max(file[column])
        ]
        assert 0 < len(candidates) < 0.4 * len(files)
    assert load_audit(table).size_bytes == sum(path.stat().st_size for path in paths)


def test_markdown_export_escapes_text_and_uses_fixed_point_numbers(
    scaled_out, tmp_path
):
    rows = [
        ("c", None, -0.001),
        ("a|b\r\n", Decimal("12345678.90"), 1.5e10),
        (None, 0, -7.1),
    ]
    result_df = literal_frame(
        scaled_out, rows, "name string, amount decimal(18,2), pct double"
    )
    result_export(result_df, tmp_path, "markdown", ["name"])
    part_files = sorted(tmp_path.glob("part-*"))
    assert "".join(path.read_text() for path in part_files).splitlines() == [
        "| name | amount | pct |",
        "| --- | --- | --- |",
        "|  | 0.00 | -7.10 |",
        "| a\\|b   | 12345678.90 | 15000000000.00 |",
        "| c |  | 0.00 |",
    ]

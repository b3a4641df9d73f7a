"""Deliveries of many small files are processed without a directory, JVM call or task per file."""

from dipscope.plans.inputs import read
from dipscope.session import default_settings
from dipscope.sources.delivery import select_valid_rows, read_delivery, restore_files
from dipscope.sources.files import Location
from dipscope.sources.text import write_mounted_files
from dipscope.streaming.job import StreamJob
from tests.support import HEADER, make_csv_line


def test_archive_is_restored_without_per_file_directories(spark, odd_dir, tmp_path):
    restore_files(read(spark, odd_dir, "sales_csv_lines"), str(tmp_path / "a %20b"))
    chunk_paths = list((tmp_path / "a %20b").glob("piece=*"))
    assert chunk_paths and all(path.is_file() for path in chunk_paths)
    assert (tmp_path / "a %20b" / "_SUCCESS").exists()


def test_output_file_can_span_multiple_batches(spark, tmp_path):
    lines_df = spark.range(25_000, numPartitions=1).selectExpr(
        "if(id < 3, 'a/b', 'c') as name", "string(id) as line"
    )
    write_mounted_files(lines_df, str(tmp_path / "out"))
    assert (tmp_path / "out" / "a%2Fb").read_bytes() == b"0\r\n1\r\n2\r\n"
    assert (tmp_path / "out" / "c").read_text().split() == list(
        map(str, range(3, 25_000))
    )


def test_mounted_directory_is_listed_without_jvm(spark, tmp_path, monkeypatch):
    (tmp_path / "late").mkdir()
    for name, text in (("a.csv", "abc"), (".a.csv.crc", "x"), ("late/.b", "")):
        (tmp_path / name).write_text(text)
    location = Location(spark, tmp_path)
    monkeypatch.setattr(location, "_system", None)
    assert sorted(location.file_sizes()) == [("a.csv", 3), ("late/.b", 0)]


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(640):
        (tmp_path / f"{i}.csv").write_text(
            f"\n{HEADER}\n{make_csv_line(units_sold=i)}\n"
        )
    valid_df = select_valid_rows(
        read_delivery(spark, tmp_path), "file_name", "line_no", "row_no"
    )
    assert valid_df.selectExpr("spark_partition_id()").distinct().count() <= 12
    has_expected_position = (
        "file_name = units_sold || '.csv' and line_no = 3 and row_no = 1"
    )
    assert valid_df.where(has_expected_position).count() == valid_df.count() == 640


def test_default_setting_persists_until_last_holder_releases_it(spark, tmp_path):
    session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    job = StreamJob(session, tmp_path)
    job.hold_defaults({key: "1k"})
    with default_settings(session, {key: "1k"}):
        job.stop()
        assert session.conf.get(key, None) == "1k"
    assert session.conf.get(key, None) is None

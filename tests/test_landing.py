"""Tests for string-typed CSV I/O and the landing directory."""

import csv
from datetime import date
from itertools import product

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from rollwatch import (
    SnapshotError,
    list_snapshots,
    read_latest,
    read_text_csv,
    write_snapshot,
)
from rollwatch.feed import FEED_FIELDS
from rollwatch.functions.csv_records import (
    field_count,
    split_record_lenient,
    split_record,
)
from rollwatch.plans.ingest.records import land_records, landed_records
from rollwatch.plans.snapshots import get_dated_records
from rollwatch.sources.datasets import load
from rollwatch.sources.files import FileSystem
from rollwatch.sources.text_csv import is_malformed_csv
from tests.building import frame
from tests.comparing import assert_rows, collect_sorted_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
edge_case_text = st.text(alphabet='",\\\r\n\t #0aé\x00\U0001f600', max_size=6)
edge_case_rows = st.lists(
    st.tuples(edge_case_text, edge_case_text, edge_case_text), min_size=60, max_size=90
)
# Each example is a Spark job on many rows, so a few suffice and shrinking would take minutes.
few_examples = settings(
    max_examples=4,
    phases=[Phase.explicit, Phase.generate],
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(rows=edge_case_rows)
@example(
    rows=[
        ("007", "NA", "NULL"),
        ("", "", ""),
        (" a ", "NaN", '""'),
        ("x" * 100_000, "#", "\\"),
    ]
)
@example(rows=[("".join(chars),) * 3 for chars in product('",\r\n \x00a', repeat=4)])
def test_snapshot_round_trip_preserves_strings(spark, tmp_path_factory, rows):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    write_snapshot(
        frame(spark, "a string, b string, c string", rows), landing_dir, "feed"
    )
    assert_rows(read_latest(spark, landing_dir, "feed")[0], rows)


@few_examples
@given(rows=edge_case_rows)
@example(rows=[('"' * 50_000, "x" * 100_000, ""), ("",) * 20_000])
def test_split_record_round_trips_quoted_values(spark, rows):
    lines = [
        (",".join('"' + value.replace('"', '""') + '"' for value in row),)
        for row in rows
    ]
    parsed_df = frame(spark, "line string", lines).select(
        split_record("line"), field_count("line")
    )
    assert_rows(parsed_df, [(list(row), len(row)) for row in rows])


def test_records_with_invalid_quoting_parse_to_null(spark):
    # These lines are deliberately malformed.
    lines_df = frame(
        spark,
        "line string",
        zip(['"a', 'a"', '"a"b', '"a" ', ' "a"', "a\nb", "a\r", '"""']),
    )
    assert_rows(
        lines_df.select(split_record("line"), field_count("line")).distinct(),
        [(None, None)],
    )


def test_lenient_split_matches_stdlib_csv_reader(spark):
    def parse_with_stdlib(line: str) -> list[str] | None:
        # An unclosed quote makes the reader consume the next line as part of the same field.
        values, *remaining_rows = csv.reader([line.replace("\n", "N"), "next"])
        return (
            [value.replace("N", "\n") for value in values] if remaining_rows else None
        )

    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('",a\n', repeat=size)
    ]
    lines.append('"' * 50_000 + "x" * 50_000 + "," * 20_000)
    parsed_df = frame(spark, "line string", zip(lines)).select(
        "line", split_record_lenient("line")
    )
    assert_rows(parsed_df, [(line, parse_with_stdlib(line)) for line in lines])


def test_single_column_snapshot_preserves_blank_rows(spark, tmp_path):
    path = write_snapshot(
        frame(spark, "a string", [("",), (None,), ("x",)]), str(tmp_path), "feed"
    )
    assert_rows(read_text_csv(spark, path), [("",), ("",), ("x",)])


@pytest.mark.parametrize("gap", [" ", "\r\n"])
def test_spreadsheet_export_is_read_as_strings(spark, tmp_path, gap):
    path = tmp_path / "feed_20240101.csv"
    path.write_bytes(
        f'"Id.No",Año\r\n007,\r\n\r\nNA,"a{gap}""b"""\r\n'.encode("utf-8-sig")
    )
    df, _ = read_latest(spark, str(tmp_path), "feed")
    assert df.columns == ["Id.No", "Año"]
    assert_rows(df, [("007", ""), ("NA", f'a{gap}"b"')])


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Return a session that splits a 200 KB file into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    return session


def write_csv(path, rows, line_end="\n", encoding="utf-8") -> None:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


LINE_ENDS = [("\n", "utf-8"), ("\r\n", "utf-8-sig"), ("\r", "utf-8")]


@pytest.mark.parametrize(("line_end", "encoding"), LINE_ENDS)
def test_quoted_line_breaks_are_preserved_at_any_split_size(
    spark, small_blocks, tmp_path, line_end, encoding
):
    values = ["".join(chars) for chars in product('",\r\né', repeat=4)]
    header = ["A,", "B" if line_end == "\r\n" else "B\nC"]
    rows = [(value, value[::-1]) for value in [*values, "", "\n" * 500] * 20]
    rows.append((f"longer than a block{line_end}" * 1000, ""))
    write_csv(
        tmp_path / "feed_20240101.csv", [(), header, (), *rows, ()], line_end, encoding
    )
    for session in (spark, small_blocks):
        df, _ = read_latest(session, str(tmp_path), "feed")
        assert df.columns == header
        assert df.collect() == rows


@pytest.mark.parametrize(("line_end", "encoding"), LINE_ENDS)
def test_file_without_quoted_line_breaks_is_splittable(
    spark, small_blocks, tmp_path, line_end, encoding
):
    rows = [("A", "B"), *((str(i), ' "x", é') for i in range(8000))]
    write_csv(tmp_path / "feed.csv", [("A", "B"), *rows], line_end, encoding)
    assert read_text_csv(spark, str(tmp_path)).collect() == rows
    partitioned_rows = (
        read_text_csv(small_blocks, str(tmp_path))
        .select("*", spark_partition_id())
        .collect()
    )
    assert [row[:2] for row in partitioned_rows] == rows
    assert len({row[2] for row in partitioned_rows}) > 8


def test_mixed_line_endings_are_rejected_only_with_multiline_values(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b"a,b\n1,2\r\n3,4\r5,6")
    assert_rows(read_text_csv(spark, str(tmp_path)), ["12", "34", "56"])
    (tmp_path / "feed.csv").write_bytes(b'a,b\n1,2\r\n3,"4\n"\n')
    with pytest.raises(SnapshotError, match="line end"):
        read_text_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "record", ['1,"open', 'stray",2', 'a"b"c,2', "1", "1,2,3", " "]
)
def test_large_file_read_rejects_malformed_records(small_blocks, tmp_path, record):
    # The record is deliberately malformed.
    valid_lines = "1,2\n" * 2500
    (tmp_path / "feed_20240101.csv").write_text(
        f"a,b\n{valid_lines}{record}\n{valid_lines}"
    )
    with pytest.raises(Exception, match="(?i)malformed.record"):
        read_text_csv(small_blocks, str(tmp_path)).collect()


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "part-0").write_text("a,b\n1,2\n")
    (tmp_path / "part-1").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, check=is_malformed_csv):
        read_text_csv(spark, str(tmp_path)).collect()


def test_lists_file_and_directory_snapshots_and_selects_latest_by_name(spark, tmp_path):
    landing_dir = tmp_path / "landing [1], new"
    write_snapshot(spark.range(3, numPartitions=3), str(landing_dir), "feed", JANUARY)
    (landing_dir / "feed_b_20240201.csv").write_text("id\nwinner\n")
    (landing_dir / "feed_a_20240201.csv").write_text("id\nloser\n")
    (landing_dir / "feed_20231231.csv").write_text("")
    (landing_dir / "other_20250101.csv").write_text("id\nforeign\n")
    assert_rows(
        list_snapshots(spark, str(landing_dir), "feed").select("name", "snapshot_date"),
        [
            ("feed_20231231.csv", date(2023, 12, 31)),
            ("feed_20240101.csv", JANUARY),
            ("feed_a_20240201.csv", FEBRUARY),
            ("feed_b_20240201.csv", FEBRUARY),
        ],
    )
    df, snapshot_date = read_latest(spark, str(landing_dir), "feed")
    assert (collect_sorted_rows(df), snapshot_date, len(df.inputFiles())) == (
        [("winner",)],
        FEBRUARY,
        1,
    )
    df, snapshot_date = read_latest(spark, str(landing_dir), "feed", exact=True)
    assert (df.count(), snapshot_date) == (3, JANUARY)


def test_rerun_overwrites_only_its_date_and_failed_write_changes_nothing(
    spark, tmp_path
):
    landing_dir = str(tmp_path)
    january_path = write_snapshot(spark.range(1), landing_dir, "feed", JANUARY)
    write_snapshot(spark.range(5), landing_dir, "feed", FEBRUARY)
    february_path = write_snapshot(spark.range(7, 8), landing_dir, "feed", FEBRUARY)
    failing_df = spark.range(4, numPartitions=2).select(
        expr("if(id = 3, raise_error('cut'), id) AS id")
    )
    for snapshot_date in (FEBRUARY, date(2024, 3, 1)):
        with pytest.raises(Exception, match="cut"):
            write_snapshot(failing_df, landing_dir, "feed", snapshot_date)
    assert sorted(map(str, tmp_path.glob("feed*"))) == [january_path, february_path]
    assert_rows(read_text_csv(spark, january_path), [("0",)])
    assert_rows(read_text_csv(spark, february_path), [("7",)])
    assert len(list(tmp_path.glob("_replaced/feed_20240201.csv*"))) == 1


def test_crash_between_renames_does_not_cause_stale_reads(spark, tmp_path, monkeypatch):
    landing_dir = str(tmp_path)
    original_move = FileSystem.move
    for snapshot_date in (JANUARY, FEBRUARY):
        write_snapshot(spark.range(1), landing_dir, "feed", snapshot_date)

    def fail_unless_backup_move(fs, source, target):
        if "_replacing" not in target:
            raise ConnectionError("stopped for the test")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "move", fail_unless_backup_move)
        write_snapshot(spark.range(2), landing_dir, "feed", FEBRUARY)
    for reader in (read_latest, landed_records):
        with pytest.raises(SnapshotError, match="feed_20240201.csv is only in"):
            reader(spark, landing_dir, "feed")
    write_snapshot(spark.range(2), landing_dir, "feed", FEBRUARY)
    assert read_latest(spark, landing_dir, "feed")[0].count() == 2


def test_landed_records_round_trip_with_file_names(spark, odd_dir, tmp_path):
    records_df = load(spark, odd_dir, "feed_records")
    landing_dir = str(tmp_path / "a b+c%")
    land_records(records_df, landing_dir)
    landed_rows = landed_records(spark, landing_dir, "feed").collect()
    assert len({row.record_id for row in landed_rows}) == len(landed_rows)
    assert_rows(
        get_dated_records(records_df).select("file_name", *FEED_FIELDS),
        [r[1:] for r in landed_rows],
    )


def test_landed_records_align_columns_by_normalized_name(spark, tmp_path):
    (tmp_path / "feed_20240101.csv").write_text("NPI,ZIP\n1,\n")
    (tmp_path / "feed_20240201.csv").write_text("D.O.B.,npi\n2,3\n")
    (tmp_path / "feed_20240301.csv").write_text("")
    assert_rows(
        landed_records(spark, str(tmp_path), "feed").select(
            "file_name", "npi", "zip", "dob"
        ),
        [("feed_20240101.csv", "1", "", None), ("feed_20240201.csv", "3", None, "2")],
    )


def test_landed_records_preserve_extra_and_reserved_name_columns(spark, tmp_path):
    (tmp_path / "other.csv").write_text("STATE,Record ID,_metadata\nTX,9,x\n")
    records_df = landed_records(spark, str(tmp_path)).drop(*FEED_FIELDS)
    assert records_df.columns == [
        "record_id",
        "file_name",
        "_metadata",
        "record_id-field",
        "state",
    ]
    assert_rows(records_df, [(1, "other.csv", "x", "9", "TX")])


def test_record_ids_follow_file_part_and_split_order(small_blocks, tmp_path):
    (tmp_path / "b").mkdir()
    row_counts = {"a": 3, "b/part-9": 10, "b/part-10": 5000, "c": 2000}
    npis = iter(range(1, 10_000))
    for name, row_count in row_counts.items():
        write_csv(tmp_path / name, [["NPI"], *([next(npis)] for _ in range(row_count))])
    records_df = landed_records(small_blocks, str(tmp_path)).select("record_id", "npi")
    assert_rows(records_df, [(i, str(i)) for i in range(1, 7014)])


def test_job_count_does_not_grow_with_landed_file_count(spark, tmp_path):
    def count_jobs(file_count: int) -> int:
        for i in range(file_count):
            (tmp_path / f"feed_{i}.csv").write_text("NPI\n1\n")
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{file_count} files"
        )
        assert len(landed_records(spark, str(tmp_path)).collect()) == file_count
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    # Adaptive execution may add a job or two, depending on which stage finishes first.
    assert count_jobs(2) + 3 >= count_jobs(30)

"""Tests for landing, loading and refreshing downloads. Lines are synthetic, some deliberately malformed."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from rollwatch import StoredTable, authority_table, read_text_csv, refresh
from rollwatch.plans.ingest import regional
from rollwatch.plans.ingest.downloads import validate_lines, land_downloads
from rollwatch.plans.ingest.feed_archive import (
    archive_downloads,
    read_archived_records,
    to_named_values,
)
from rollwatch.plans.ingest.quarantine import load_lines, recover_records
from rollwatch.plans.ingest.records import POSITION_COLUMN, landed_records
from rollwatch.plans.ingest.regional import consolidate_lists, refresh_feeds
from rollwatch.sources.files import make_unique_name
from tests.building import make_download, frame, make_line_rows
from tests.comparing import assert_rows, list_table_files
from tests.faults import RENAME_STEPS, failing_at

HEADER = "Name,DOB,EXCLTYPE,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE"


def make_input_dfs(spark, downloads, lines_by_download):
    reversed_rows = make_line_rows(lines_by_download)[::-1]
    return frame(spark, "downloads", downloads), frame(
        spark, "download_lines", reversed_rows
    )


def test_large_download_is_validated_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_lines = {1: [f"{i},x" for i in range(4000)], 2: ["a,b"]}
    downloads_df, lines_df = make_input_dfs(
        session, [make_download(1, "north", "2024-01-01 09:00", "A,B")], raw_lines
    )
    validated_df = validate_lines(lines_df, downloads_df)
    assert_rows(
        validated_df.groupBy("problem").count(), [(None, 4000), ("unknown_download", 1)]
    )
    rows = validated_df.select("problem", spark_partition_id().alias("task")).collect()
    assert max(Counter(row.task for row in rows).values()) < 4000 / 3


def test_latest_successful_download_per_day_lands_byte_for_byte(spark, tmp_path):
    expected_lines = [' a ,"b"', "", '"open', "x\r\ny", "é", "é"]
    downloads = [
        make_download(1, "north", "2024-01-01 09:00", "A,B"),
        make_download(2, "north", "2024-01-01 08:00", "A,B"),
        make_download(3, "north", "2024-01-01 10:00", "A,B", completed=False),
        make_download(4, "north", "2024-01-02 10:00", "A,B", http_status=500),
        make_download(5, "../south", "2024-01-01 10:00", None),
    ]
    raw_lines = {
        1: expected_lines,
        **{download_id: ["lost"] for download_id in range(2, 7)},
    }
    for _ in range(2):
        land_downloads(*make_input_dfs(spark, downloads, raw_lines), str(tmp_path))
        landed = {
            part.parent.name: part.read_bytes()
            for part in tmp_path.glob("*.csv/part-*")
        }
        assert landed == {
            "north_20240101.csv": "\n".join(["A,B", *expected_lines, ""]).encode(),
            "%2E.%2Fsouth_20240101.csv": b"",
        }


def test_large_download_is_split_into_part_files_with_headers(spark, tmp_path):
    raw_lines = {1: [f"{i},x" for i in range(300)]}
    input_dfs = make_input_dfs(
        spark, [make_download(1, "north", "2024-01-01", "A,B")], raw_lines
    )
    land_downloads(*input_dfs, str(tmp_path), part_bytes=150)
    parts = list(tmp_path.glob("north_20240101.csv/part-*"))
    assert len(parts) > 8
    assert_rows(
        read_text_csv(spark, str(parts[0].parent)), [(str(n), "x") for n in range(300)]
    )


def test_part_files_preserve_line_order_with_sparse_ids(spark, tmp_path):
    downloads = [
        make_download(1, "north", "2024-01-01", "NPI"),
        make_download(2, "x", "2024-01-01", "NPI"),
    ]
    lines = [(n**6, 1 if n <= 400 else 2, str(n)) for n in range(480, 0, -1)]
    input_dfs = frame(spark, "downloads", downloads), frame(
        spark, "download_lines", lines
    )
    land_downloads(*input_dfs, str(tmp_path), part_bytes=130)
    assert max(part.stat().st_size for part in tmp_path.glob("*/part-*")) < 200
    records_df = landed_records(spark, str(tmp_path)).select("record_id", "npi")
    assert_rows(records_df, [(i, str(i)) for i in range(1, 481)])


def test_each_line_is_loaded_or_quarantined_once_after_rerun(spark, tmp_path):
    raw_lines = {1: ['"open,,', '1,"x,y",', "", "1,2", "1,2,3,4"]}
    input_dfs = make_input_dfs(
        spark, [make_download(1, "north", "2024-01-01", "Id,Name,NAME")], raw_lines
    )
    loaded_path = str(tmp_path / "good")
    quarantine = StoredTable(spark, str(tmp_path / "bad"))
    for _ in range(2):
        load_lines(*input_dfs, loaded_path, quarantine)
    (valid_row,) = spark.read.parquet(loaded_path).collect()
    assert tuple(valid_row) == (2, 1, {"id": "1", "name": "x,y", "name-3": ""}, 0)
    assert_rows(
        quarantine.read().select("line_id", "reason", "field_count"),
        [(1, "bad_quoting", None), (4, "too_few_fields", 2), (5, "too_many_fields", 4)],
    )


def test_recovery_moves_parseable_lines_exactly_once_across_retries(spark, tmp_path):
    raw_lines = {
        1: ["1,2", '"A "B" C",x"y', "short", " \t", '1,"open""', "1,2,3"],
        2: ["headless"],
    }
    downloads = [
        make_download(1, "north", "2024-01-01", "A,B"),
        make_download(2, "south", "2024-01-01", None),
    ]
    downloads_df, lines_df = make_input_dfs(spark, downloads, raw_lines)
    loaded_path = str(tmp_path / "good")
    quarantine = StoredTable(spark, str(tmp_path / "bad"))

    def assert_recovered() -> None:
        assert_rows(
            spark.read.parquet(loaded_path).select(
                "line_id", "record.a", "record.b", "recovered"
            ),
            [(1, "1", "2", 0), (2, 'A B" C"', 'x"y', 1), (3, "short", "", 1)],
        )
        expected = [*enumerate(raw_lines[1][3:], start=4), (7, "headless")]
        assert_rows(quarantine.read().select("line_id", "line_text"), expected)

    load_lines(downloads_df, lines_df, loaded_path, quarantine)
    initial_files = list_table_files(loaded_path)
    with failing_at(1, RENAME_STEPS, for_good=True), pytest.raises(ConnectionError):
        recover_records(downloads_df, loaded_path, quarantine)
    assert_rows(
        recover_records(downloads_df, loaded_path, quarantine).drop("download_id"),
        [
            (2, "complete", ['A B" C"', 'x"y']),
            (3, "padded", ["short", ""]),
            (4, "blank", None),
            (5, "unclosed", None),
            (6, "too_long", ["1", "2", "3"]),
        ],
    )
    recover_records(downloads_df, loaded_path, quarantine)
    assert_recovered()
    assert initial_files < list_table_files(loaded_path)
    load_lines(downloads_df, lines_df, loaded_path, quarantine)
    assert spark.read.parquet(loaded_path).count() == 1
    recover_records(downloads_df, loaded_path, quarantine)
    assert_recovered()


def test_failed_feed_keeps_its_table_and_does_not_block_other_feeds(spark, tmp_path):
    prefix = make_unique_name("list")
    authority_df = authority_table(spark)
    downloads = [make_download(1, "north", "2024-01-01", HEADER)]
    raw_lines = {
        1: ["first,,1156,,,,"],
        2: ["too,short"],
        3: ["fine,,,,,,"],
        5: ["fine,,,,,,"],
    }
    refresh_feeds(
        *make_input_dfs(spark, downloads, raw_lines),
        authority_df,
        str(tmp_path),
        prefix,
    )
    (tmp_path / "west_20250101.csv").write_text("")
    downloads += [
        make_download(2, "north", "2024-02-01", HEADER),
        make_download(3, "south", "2024-02-01", HEADER),
        make_download(4, "east", "2024-02-01", None, http_status=404),
        make_download(5, "west", "2024-02-01", HEADER),
    ]
    results = refresh_feeds(
        *make_input_dfs(spark, downloads, raw_lines),
        authority_df,
        str(tmp_path),
        prefix,
    )
    failures = {result.feed_prefix: result.failure for result in results}
    assert "is empty" in failures.pop("west")
    assert failures == {
        "east": "no_successful_download",
        "north": "malformed_records",
        "south": None,
    }
    assert_rows(
        spark.table(f"{prefix}_north").select("name", "ssa_num"), [("first", "1156")]
    )
    south_df = spark.table(f"{prefix}_south")
    added_columns = ["ssa_num", "42_usc_num", "excl_description", "_input_file_date"]
    assert south_df.columns == HEADER.lower().split(",") + added_columns
    assert south_df.count() == 1


def test_storage_error_is_raised_after_other_feeds_refresh(
    spark, tmp_path, monkeypatch
):
    def failing_refresh(spark, landing, prefix, *args, **kwargs):
        if prefix == "east":
            raise OSError("made to fail for the test")
        return refresh(spark, landing, prefix, *args, **kwargs)

    monkeypatch.setattr(regional, "refresh", failing_refresh)
    downloads = [
        make_download(n, name, "2024-01-01", HEADER)
        for n, name in enumerate(["east", "west"])
    ]
    input_dfs = make_input_dfs(spark, downloads, {1: ["fine,,,,,,"]})
    prefix = make_unique_name("list")
    with pytest.raises(OSError, match="made to fail"):
        refresh_feeds(
            *input_dfs, authority_table(spark), str(tmp_path), prefix, feeds_at_once=1
        )
    assert spark.table(f"{prefix}_west").count() == 1


def test_feed_archive_evolves_schema_without_rewrite_and_is_idempotent(spark, tmp_path):
    downloads = [
        make_download(1, "north", "2024-01-01", "EXCLTYPE,Name"),
        make_download(2, "south", "2024-01-01 08:00", "EXCLTYPE"),
        make_download(3, "north", "2024-02-01", "Table Part,ExclType"),
        make_download(4, "south", "2024-01-01 09:00", "Name"),
    ]
    raw_lines = {
        1: ["a,", "", 'a,"x\r\ny"'],
        2: ["replaced"],
        3: [" new ,b"],
        4: ["refused"],
    }
    landing_dir = str(tmp_path / "landing")
    archive_dir = str(tmp_path / "archive")

    def archive_batch(batch: list) -> dict:
        return dict(
            archive_downloads(
                *make_input_dfs(spark, batch, raw_lines), landing_dir, archive_dir
            ).collect()
        )

    # Two snapshots are landed and one is archived before the injected failure.
    with failing_at(3, RENAME_STEPS, for_good=True), pytest.raises(ConnectionError):
        archive_batch(downloads[:2])
    assert archive_batch(downloads[:2]) == {}
    initial_files = list_table_files(f"{archive_dir}/records")
    assert archive_batch(downloads[2:]) == {"south_20240101.csv": "missing_column"}
    assert archive_batch(downloads[:3]) == {}
    assert len(initial_files & list_table_files(f"{archive_dir}/records")) == 1
    assert spark.read.parquet(f"{archive_dir}/records", mergeSchema=True).count() == 3
    assert spark.read.parquet(f"{archive_dir}/loads").count() == 4
    archived_df = read_archived_records(spark, archive_dir)
    assert archived_df.drop(POSITION_COLUMN).columns == [
        "excltype",
        "name",
        "table_part",
    ]
    assert_rows(
        to_named_values(archived_df),
        [
            ("north", date(2024, 1, 1), 1, ["excltype", "name"], ["a", ""]),
            ("north", date(2024, 1, 1), 2, ["excltype", "name"], ["a", "x\r\ny"]),
            ("north", date(2024, 2, 1), 1, ["excltype", "table_part"], ["b", " new "]),
        ],
    )


def test_header_only_download_overwrites_its_date_and_evolves_archive_schema(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    archive_dir = str(tmp_path / "archive")
    for download_id, header in [(1, "EXCLTYPE"), (2, "EXCLTYPE,New")]:
        download = make_download(
            download_id, "a b*~é%", f"2024-01-01 0{download_id}:00", header
        )
        archive_downloads(
            *make_input_dfs(spark, [download], {1: ["replaced"]}),
            landing_dir,
            archive_dir,
        )
    archived_df = read_archived_records(spark, archive_dir).drop(POSITION_COLUMN)
    assert archived_df.columns == ["excltype", "new"] and archived_df.isEmpty()


def test_consolidation_aligns_columns_by_normalized_name(spark, tmp_path):
    downloads = [
        make_download(1, "north", "2024-01-01", "NPI,Zip,ZIP"),
        make_download(2, "south", "2024-01-01", "Excl-Date,N.P.I."),
        make_download(3, "east", "2024-01-01", "Zip"),
    ]
    table = StoredTable(spark, str(tmp_path))
    consolidate_lists(
        *make_input_dfs(spark, downloads, {1: ["1,,z", "bad"], 2: ["d,2"], 3: ["z"]}),
        table,
    )
    assert table.read().columns == [
        "feed_prefix",
        "line_id",
        "npi",
        "excldate",
        "zip",
        "zip-3",
    ]
    assert_rows(
        table.read(),
        [("north", 1, "1", None, "", "z"), ("south", 3, "2", "d", None, None)],
    )

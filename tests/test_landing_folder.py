"""Tests for bulk writes, listing and retention of snapshots in the landing directory."""

import os
from datetime import date, datetime
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, substring_index

from rollwatch import SnapshotError, list_files, read_latest, write_snapshot
from rollwatch.plans.ingest.records import read_landed_headers, landed_records
from rollwatch.plans.ingest.retention import expire_snapshots, evaluate_retention
from rollwatch.sources.datasets import load
from rollwatch.sources.files import FileSystem
from rollwatch.sources.inventory import read_headers
from rollwatch.sources.landing import write_empty_snapshots, write_snapshots
from tests.comparing import assert_rows
from tests.faults import RENAME_STEPS, failing_at


def write_test_snapshots(
    spark, landing_dir: Path, value: str, n_feeds: int = 24
) -> None:
    df = spark.range(n_feeds).selectExpr("'f' || id || '_20240101.csv' AS file_name")
    write_snapshots(df.withColumn("npi", lit(value)), str(landing_dir))


def write_files(base_dir: Path, contents: dict[str, str]) -> None:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())


def test_snapshots_are_renamed_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(24, timeout=20)
    original_move = FileSystem.move

    def move_after_barrier(fs, source, target):
        barrier.wait()
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_after_barrier)
    for value in ("old", "new"):
        write_test_snapshots(spark, tmp_path, value)
    write_empty_snapshots(
        spark, str(tmp_path), [f"e{n}_20240101.csv" for n in range(24)]
    )
    assert len(list(tmp_path.glob("*.csv"))) == 48
    assert_rows(
        landed_records(spark, str(tmp_path)).groupBy("npi").count(), [("new", 24)]
    )


@pytest.mark.parametrize("for_good", [False, True])
def test_failed_bulk_rename_does_not_corrupt_snapshots_and_rerun_recovers(
    spark, tmp_path, for_good
):
    write_test_snapshots(spark, tmp_path, "old")
    with failing_at(30, RENAME_STEPS, for_good=for_good), pytest.raises(
        ConnectionError
    ):
        write_test_snapshots(spark, tmp_path, "new")
    for i in range(24):
        name = f"f{i}_20240101.csv"
        parts = list(tmp_path.glob(f"{name}/part-*"))
        if for_good and not parts:
            parts = list(tmp_path.glob(f"_replacing/{name}/part-*"))
        assert [part.read_text() for part in parts] in (["npi\nold\n"], ["npi\nnew\n"])
    write_test_snapshots(spark, tmp_path, "newest")
    assert_rows(
        landed_records(spark, str(tmp_path)).groupBy("npi").count(), [("newest", 24)]
    )
    assert not [*tmp_path.glob("_replacing/*"), *tmp_path.glob("_staging*")]


def test_snapshots_are_read_only_on_executors(spark, tmp_path, monkeypatch):
    contents = {f"f{i}.csv": f"NPI\n{i}\n" for i in range(600)}
    write_files(tmp_path, contents)
    monkeypatch.delattr(FileSystem, "children")
    monkeypatch.delattr(FileSystem, "_open")
    headers_df = read_headers(spark, str(tmp_path), list(contents))
    partition_counts = (
        headers_df.groupBy(spark_partition_id(), "column_names").count().collect()
    )
    assert len(partition_counts) == 3 and {
        row.column_names[0] for row in partition_counts
    } == {"NPI"}
    assert landed_records(spark, str(tmp_path), "f1").count() == 111


@pytest.mark.parametrize("only_for_hadoop", [False, True])
def test_file_and_header_listings_include_empty_files(spark, tmp_path, only_for_hadoop):
    # The last header is deliberately malformed.
    contents = {
        "a b%25+[1]_20240101.csv": '﻿\r\n"A,\n",Ñ\r\n1,2\r\n',
        "b_20240201.csv/_SUCCESS": "marker",
        "b_20240201.csv/part-0": "",
        "b_20240201.csv/part-1": "X",
        "b_20240201.csv/below/part-2": "Y\n",
        "c_20240301.csv": "",
        "d.gz": '"open\n',
    }
    write_files(tmp_path, contents | {"_staging/part-0": "hidden"})
    for path in contents:
        os.utime(tmp_path / path, (0, 86_400))
    session = spark.newSession()
    landing_dir = str(tmp_path)
    if only_for_hadoop:
        session.conf.set("fs.viewfs.mounttable.mounted.link./in", tmp_path.as_uri())
        landing_dir = "viewfs://mounted/in"
    expected = [
        (path, len(text.encode()), datetime(1970, 1, 2))
        for path, text in contents.items()
    ]
    assert_rows(list_files(session, landing_dir), expected)
    assert_rows(
        read_landed_headers(session, landing_dir),
        [
            ("a b%+[1]_20240101.csv", date(2024, 1, 1), "ok", ["A,\n", "Ñ"]),
            ("b_20240201.csv", date(2024, 2, 1), "ok", ["X"]),
            ("c_20240301.csv", date(2024, 3, 1), "empty", None),
            ("d.gz", None, "bad_header", None),
        ],
    )
    with pytest.raises(SnapshotError, match="d.gz has a misquoted header"):
        landed_records(session, landing_dir)


def test_expiry_returns_empty_result_for_missing_directory(spark, tmp_path):
    assert expire_snapshots(spark, str(tmp_path / "absent")).isEmpty()


def test_expiry_moves_only_expired_snapshots_and_resumes_after_failure(spark, tmp_path):
    retained_files = {
        "a_20240402.csv": ("", "newest"),
        "a_20240323.csv": ("x\n", "recent"),
        "a_b_20240210.csv": ("x\n", "monthly"),
        "a_notes": ("x\n", "undated"),
        "A_20240101.csv": ("x\n", "newest"),
    }
    expired_files = dict.fromkeys(
        ["a_20240322.csv", "a_20240220.csv/_SUCCESS", "a_20240210.csv/p"], "x"
    )
    write_files(
        tmp_path,
        {name: text for name, (text, _) in retained_files.items()} | expired_files,
    )
    for _ in range(2):
        write_snapshot(spark.range(1), str(tmp_path), "a", date(2024, 2, 1))
    contents_before = sorted(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )

    with failing_at(2, RENAME_STEPS, for_good=True), pytest.raises(ConnectionError):
        expire_snapshots(spark, str(tmp_path), keep_days=10)
    verdicts_df = expire_snapshots(spark, str(tmp_path), keep_days=10)
    assert verdicts_df.filter("verdict = 'expired'").count() == 2
    retained_df = verdicts_df.filter("verdict != 'expired'").select(
        "entry_name", "verdict"
    )
    assert_rows(
        retained_df, [(name, verdict) for name, (_, verdict) in retained_files.items()]
    )
    assert {entry.name for entry in tmp_path.glob("[!_]*")} == set(retained_files)
    assert (
        sorted(file.read_bytes() for file in tmp_path.rglob("*") if file.is_file())
        == contents_before
    )
    assert read_landed_headers(spark, str(tmp_path)).count() == len(retained_files)
    assert read_latest(spark, str(tmp_path), "A")[1] == date(2024, 1, 1)


@pytest.mark.parametrize("keep_days", [0, 45])
def test_retention_is_stable_after_removing_expired_entries(
    spark, sample_data, keep_days
):
    files_df = load(spark, str(sample_data / "sf0.01"), "landing_files")
    verdicts_df = evaluate_retention(files_df, keep_days)
    retained_df = verdicts_df.filter("verdict != 'expired'")
    join_condition = substring_index("file_path", "/", 1) == col("entry_name")
    assert 0 < retained_df.count() < verdicts_df.count()
    remaining_files_df = files_df.join(retained_df, join_condition, "left_semi")
    assert_rows(
        evaluate_retention(remaining_files_df, keep_days), retained_df.collect()
    )

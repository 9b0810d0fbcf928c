"""Tests for stored tables, partitioned tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from rollwatch import ConcurrentWriteError, StoredTable
from rollwatch.sources.files import FileSystem
from rollwatch.sources.partitions import PartitionedTable
from rollwatch.sources.workspace import materialize, scratch_path, short_lived_tables
from tests.comparing import assert_rows, list_table_files


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), notes={"step": 1})
    with pytest.raises(Exception, match="cut"):
        table.replace(
            spark.range(2).selectExpr("if(id = 1, raise_error('cut'), id) AS id")
        )
    reopened = StoredTable(spark, str(tmp_path))
    assert reopened.notes == {"step": 1}
    assert_rows(reopened.read(), [(0,), (1,)])
    assert len(list(tmp_path.glob("rows_*"))) == 1


def test_reads_are_snapshot_isolated_and_stale_commit_is_rejected(spark, tmp_path):
    table, concurrent_writer = (
        StoredTable(spark, str(tmp_path / "a [b]")) for _ in range(2)
    )
    table.replace(spark.range(1))
    first_version_df = table.read()
    staged_write = concurrent_writer.stage(spark.range(9))
    table.replace(spark.range(4, 5))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.commit(staged_write)
    assert_rows(concurrent_writer.read(), [(4,)])
    assert_rows(first_version_df, [(0,)])


def test_partitions_update_independently_and_are_readable_as_plain_parquet(
    spark, tmp_path
):
    def make_df(*ids: int):
        return (
            spark.range(9)
            .filter(f"id IN {(*ids, -1)}")
            .selectExpr("id", "'a/' || id % 3 AS p")
        )

    table = PartitionedTable(spark, str(tmp_path / "parts"), "p")
    assert table.read("id bigint").isEmpty()
    table.write_partitions(make_df(0, 1, 2, 4))
    files_before = list_table_files(table.path)
    with pytest.raises(Exception, match="cut"):
        table.write_partitions(
            make_df(3, 7).filter("if(id = 7, raise_error('cut'), true)")
        )
    assert list_table_files(table.path) == files_before
    table.write_partitions(make_df(7))
    table.set_aside(["a/2", "never written"])
    assert_rows(spark.read.parquet(table.path), [(0, "a/0"), (7, "a/1")])
    assert spark.read.parquet(table.path, recursiveFileLookup=True).count() == 2
    assert sorted(table.partitions()) == [("a/0",), ("a/1",)]
    assert len(files_before & list_table_files(table.path)) == 1
    assert all(any(tmp_path.rglob(file.name)) for file in files_before)


def test_table_opens_at_latest_version(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    reader = StoredTable(spark, str(tmp_path))
    for step in range(6):
        writer.replace(spark.range(0), notes={"step": step})
        assert StoredTable(spark, str(tmp_path)).notes == {"step": step}
    assert reader.notes == {"step": 5}


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert materialized.byte_size > 0
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.frame.inputFiles()
    )


def test_byte_size_estimates_in_memory_size(spark):
    exprs = (
        "repeat('x', 300) AS `a.b`",
        "map(1, array(named_struct('c', repeat('y', 700)))) AS d",
    )
    materialized = materialize(spark.range(10_000).selectExpr(*exprs), "repetitive")
    assert 10_000 * 1000 < materialized.byte_size < 10_000 * 1300


def test_only_tables_created_by_current_run_can_be_deleted(spark, tmp_path):
    materialized = materialize(spark.range(3), "superseded")
    materialized.discard()
    fs = FileSystem(spark, str(tmp_path))
    assert not any(map(fs.exists, materialized.frame.inputFiles()))
    with pytest.raises(ValueError, match="not made by this run"):
        fs.remove_own(str(tmp_path))


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with short_lived_tables(spark):
        intermediate_df = materialize(spark.range(3), "step").frame
        result_df = materialize(intermediate_df, "result", lasting=True).frame
    fs = FileSystem(spark, spark.conf.get("spark.checkpoint.dir"))
    assert not any(map(fs.exists, intermediate_df.inputFiles()))
    assert materialize(result_df, "later").frame.count() == 3


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")

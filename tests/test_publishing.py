"""Test publishing to the catalog, including pre-existing tables and concurrent writes."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from rollwatch import ConcurrentWriteError, StoredTable, open_table, publish_table
from rollwatch.sources.files import make_unique_name
from rollwatch.sources.publishing import get_table_location
from rollwatch.sources.table_names import TableName
from tests.comparing import assert_rows
from tests.faults import PUBLISHING_STEPS, failing_at

FOREIGN_TABLES = {
    "managed": "CREATE TABLE {name} USING orc AS SELECT 7L AS id",
    "other_format": "CREATE TABLE {name} USING parquet AS SELECT 7L AS id",
    "external": "CREATE TABLE {name} USING orc LOCATION '{folder}' AS SELECT 7L AS id, 1 AS Type",
    "partitioned": "CREATE TABLE {name} USING orc PARTITIONED BY (p) AS SELECT 7L AS id, 1 AS p",
    "view": "CREATE VIEW {name} AS SELECT 7L AS id",
}


def test_republish_replaces_data_and_schema(spark):
    publish_table(spark.range(3), "default.republished")
    publish_table(spark.range(1).selectExpr("'x' AS `42_name`"), "default.republished")
    assert_rows(spark.sql("SELECT `42_name` FROM republished"), [("x",)])
    assert [table.name for table in spark.catalog.listTables(pattern="republ*")] == [
        "republished"
    ]


def assert_visible_to_all_readers(
    spark, name: str, location: str, expected: list[tuple]
) -> None:
    """Check reads by name, via ``open_table``, from a new session and without a catalog entry."""
    assert_rows(spark.table(name).select("id"), expected)
    assert_rows(open_table(spark, name, location).select("id"), expected)
    assert_rows(spark.newSession().table(name).select("id"), expected)
    if StoredTable(spark, location).exists:
        assert_rows(
            open_table(spark, make_unique_name("unknown"), location).select("id"),
            expected,
        )


@pytest.mark.parametrize("takes_effect", [False, True])
@pytest.mark.parametrize(
    "start", ["same_columns", "other_columns", "managed", "external", "view"]
)
def test_reads_match_reported_outcome_after_failure_at_any_step(
    spark, tmp_path, start, takes_effect
):
    name = make_unique_name(start)
    location = str(tmp_path / "the list [1]")
    if start in FOREIGN_TABLES:
        spark.sql(FOREIGN_TABLES[start].format(name=name, folder=tmp_path / "foreign"))
    else:
        publish_table(spark.sql("SELECT 7L AS id, 1 AS Type"), name, "orc", location)
    new_df = spark.range(2).selectExpr(
        "id", "1 AS other" if start == "other_columns" else "1 AS Type"
    )
    for step in count():
        try:
            with failing_at(step, PUBLISHING_STEPS, takes_effect):
                publish_table(new_df, name, location=location)
            break
        except ConnectionError:
            assert_visible_to_all_readers(spark, name, location, [(7,)])
            assert [
                table.name for table in spark.catalog.listTables(pattern=f"{name}*")
            ] == [name]
    assert step >= 2
    assert_visible_to_all_readers(spark, name, location, [(0,), (1,)])


def test_failed_initial_commit_leaves_no_table(spark, tmp_path):
    name = make_unique_name("stillborn")
    with failing_at(2, PUBLISHING_STEPS), pytest.raises(ConnectionError):
        publish_table(spark.range(1), name, location=str(tmp_path))
    assert not spark.catalog.tableExists(name)
    with pytest.raises(FileNotFoundError):
        open_table(spark, name, str(tmp_path))


@pytest.mark.parametrize(
    ("start", "step"),
    [("same_columns", 1), ("other_columns", 2), ("other_columns", 3), ("managed", 2)],
)
def test_open_table_rolls_back_interrupted_publish(spark, tmp_path, start, step):
    name = make_unique_name(start)
    location = str(tmp_path)
    if start in FOREIGN_TABLES:
        spark.sql(FOREIGN_TABLES[start].format(name=name))
    else:
        publish_table(spark.range(7, 8), name, location=location)
    new_df = (
        spark.range(2)
        if start == "same_columns"
        else spark.range(2).selectExpr("id", "1 AS b")
    )
    with failing_at(step, PUBLISHING_STEPS, for_good=True), pytest.raises(
        ConnectionError
    ):
        publish_table(new_df, name, location=location)
    assert_rows(open_table(spark, name, location), [(7,)])
    assert_visible_to_all_readers(spark, name, location, [(7,)])
    publish_table(new_df, name, location=location)
    assert_visible_to_all_readers(spark, name, location, [(0,), (1,)])


def test_read_before_commit_returns_old_rows_and_does_not_affect_publish(
    spark, tmp_path, monkeypatch
):
    name = make_unique_name("watched")
    location = str(tmp_path)
    commit = StoredTable.commit
    publish_table(spark.range(7, 8), name, location=location)

    def read_and_commit(table, version):
        assert_rows(open_table(spark, name, location), [(7,)])
        commit(table, version)

    monkeypatch.setattr(StoredTable, "commit", read_and_commit)
    publish_table(spark.range(1), name, location=location)
    assert_visible_to_all_readers(spark, name, location, [(0,)])


def test_write_conflict_raises_and_preserves_committed_rows(spark, tmp_path):
    name = make_unique_name("contested")
    location = str(tmp_path)

    def publish_concurrently(_):
        publish_table(spark.range(7, 8), name, location=location)

    with pytest.raises(ConcurrentWriteError):
        publish_table(
            spark.range(3), name, location=location, audit=publish_concurrently
        )
    assert_visible_to_all_readers(spark, name, location, [(7,)])


def test_write_conflict_during_relocation_does_not_restore_stale_rows(
    spark, tmp_path, monkeypatch
):
    name = make_unique_name("contested")
    location = str(tmp_path)
    relocate = TableName._relocate
    publish_table(spark.range(1), name, location=location)

    def publish_and_relocate(table, path):
        monkeypatch.undo()
        publish_table(spark.range(7, 8), name, location=location)
        relocate(table, path)

    monkeypatch.setattr(TableName, "_relocate", publish_and_relocate)
    with pytest.raises(ConcurrentWriteError):
        publish_table(spark.range(3), name, location=location)
    assert_visible_to_all_readers(spark, name, location, [(7,)])


def test_audit_receives_staged_rows_and_can_abort_publish(spark, tmp_path):
    name = make_unique_name("audited")
    location = str(tmp_path)
    publish_table(spark.range(7, 8), name, location=location)

    def audit(df):
        raise ValueError(f"{df.count()} rows beside {spark.table(name).count()}")

    with pytest.raises(ValueError, match="3 rows beside 1"):
        publish_table(spark.range(3), name, location=location, audit=audit)
    assert_visible_to_all_readers(spark, name, location, [(7,)])
    assert len(list(tmp_path.glob("rows_*"))) == 1


def test_managed_table_becomes_external_and_survives_schema_change(spark):
    name = make_unique_name("managed")
    spark.sql(FOREIGN_TABLES["managed"].format(name=name))
    publish_table(spark.range(1), name)
    old_df = spark.table(name)
    publish_table(spark.range(5, 6).selectExpr("id", "'x' AS more"), name)
    assert_rows(old_df, [(0,)])
    assert_rows(spark.table(name), [(5, "x")])
    assert all(file.endswith(".orc") for file in spark.table(name).inputFiles())
    published, backup = sorted(spark.catalog.listTables(pattern=f"{name}*"))
    assert (published.name, published.tableType) == (name, "EXTERNAL")
    assert_rows(spark.table(backup.name), [(7,)])


@pytest.mark.parametrize("kind", FOREIGN_TABLES)
def test_foreign_table_survives_failed_publish_and_can_be_replaced(
    spark, tmp_path, kind
):
    spark.sql("CREATE SCHEMA IF NOT EXISTS inherited")
    name = f"spark_catalog.inherited.{make_unique_name(kind)}"
    spark.sql(FOREIGN_TABLES[kind].format(name=name, folder=tmp_path))
    old_files = [Path(file).name for file in spark.table(name).inputFiles()]
    failing_df = spark.range(2).selectExpr("if(id = 1, raise_error('cut'), id) AS id")
    with pytest.raises(Exception, match="cut"):
        publish_table(failing_df, name, "orc")
    assert_rows(spark.table(name).select("id"), [(7,)])
    for size in (1, 2):
        publish_table(spark.range(size), name, "orc")
        assert_rows(spark.table(name), zip(range(size)))
    assert all(file.endswith(".orc") for file in spark.table(name).inputFiles())
    warehouse = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    assert all([*warehouse.rglob(file), *tmp_path.rglob(file)] for file in old_files)


def test_open_table_recovers_table_and_format_without_catalog_entry(spark):
    publish_table(spark.range(2), "forgotten.list", "orc")
    spark.sql("DROP SCHEMA forgotten CASCADE")
    assert_rows(open_table(spark, "spark_catalog.forgotten.list"), [(0,), (1,)])
    with pytest.raises(FileNotFoundError):
        open_table(spark, "forgotten.never_published")


@pytest.mark.parametrize("format", ["orc", "parquet"])
def test_open_table_reads_version_published_from_another_catalog(
    spark, tmp_path, format
):
    name = make_unique_name("followed")
    location = str(tmp_path / "the list")
    publish_table(spark.range(1), name, "orc", location)
    StoredTable(spark, location).replace(spark.range(5, 6), format=format)
    assert_rows(open_table(spark, name, location), [(5,)])


def test_open_table_preserves_table_recreated_by_another_job(spark, tmp_path):
    name = make_unique_name("reused")
    publish_table(spark.range(1), name, location=str(tmp_path))
    spark.sql(f"DROP TABLE {name}")
    spark.range(7, 8).write.saveAsTable(name)
    assert_rows(open_table(spark, name, str(tmp_path)), [(7,)])


def test_transactional_format_uses_native_overwrite(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "saveAsTable", lambda _, *a, **kw: calls.append((*a, kw))
    )
    publish_table(spark.range(1), "spark_catalog.default.list", "delta", "/tables/list")
    options = {"format": "delta", "mode": "overwrite", "path": "/tables/list"}
    assert calls == [("`spark_catalog`.`default`.`list`", options)]


def test_rejects_unsafe_target_before_writing(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("fleeting")
    for name, format, message in [
        ("unsafe", "jdbc", "jdbc"),
        ("fleeting", "orc", "temporary"),
    ]:
        with pytest.raises(ValueError, match=message):
            publish_table(spark.range(1), name, format, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_cluster_requires_shared_warehouse_dir():
    conf = {"spark.sql.warehouse.dir": "file:/home/job/spark-warehouse"}
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf=conf
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        get_table_location(cluster_session, "anything")

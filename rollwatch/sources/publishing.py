"""Publish catalog tables so that new data is visible only once fully written and committed.

Publishing writes the data to a new directory, audits it, points the catalog entry at it, and
finally commits the version pointer, which is the only commit point. A failure up to and including
the commit rolls back the catalog entry; nothing raises afterwards. ``open_table`` repairs a catalog
that is out of sync with the committed version, because it is new or because a job was killed.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from rollwatch.sources.table_names import CatalogEntry, TableName, only_logged
from rollwatch.sources.tables import StoredTable, TableVersion

_FILE_FORMATS = ("parquet", "orc")
_TRANSACTIONAL_FORMATS = ("delta", "iceberg")
FORMATS = (*_FILE_FORMATS, *_TRANSACTIONAL_FORMATS)


def publish_table(
    df: DataFrame,
    name: str,
    format: str | None = None,
    location: str | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Create or overwrite the table ``name``. If this raises, the existing data is unchanged.

    The schema is created if missing. A table or view created by another job is replaced in the
    catalog, but its files are never deleted. ``location`` defaults to a path under the warehouse.
    ``format`` defaults to the table's current format, or Parquet. ``audit`` is called with the new
    data before it is visible to readers, and can reject it by raising.

    If two jobs publish concurrently, the second to finish gets a ``ConcurrentWriteError``. Delta
    and Iceberg use their own atomic overwrite and require their packages on the cluster.
    """
    spark = df.sparkSession
    table = TableName(df.sparkSession, name)
    format = _resolve_format(
        format, table.entry(), location or _get_warehouse_table_path(table), spark
    )
    table.ensure_schema()
    if format in _TRANSACTIONAL_FORMATS:
        if audit:
            audit(df)
        options = {"path": location} if location else {}
        df.write.saveAsTable(
            table.identifier, format=format, mode="overwrite", **options
        )
        return

    stored_table = StoredTable(spark, location or get_table_location(spark, name))
    version = stored_table.stage(df, format=format)
    if audit:
        try:
            audit(stored_table.read(version))
        except Exception:
            stored_table.abandon(version)
            raise
    try:
        with _switch_catalog_entry(table, table.entry(), stored_table, version):
            stored_table.commit(version)
    finally:
        # A concurrent writer, or a reader attempting crash recovery, may have changed the entry.
        with only_logged(f"The catalog entry of {name} could not be confirmed"):
            _sync_catalog_entry(table, stored_table)


def open_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DataFrame:
    """Return the latest version of the table ``name`` published by any process.

    If this session's catalog entry is missing or points to another version, it is repaired first.
    A table that another job created under the same name is returned unchanged. Raises
    ``FileNotFoundError`` if neither exists.
    """
    table = TableName(spark, name)
    _sync_catalog_entry(
        table, StoredTable(spark, location or _get_warehouse_table_path(table))
    )
    table.undo_broken_swap()
    if not table.exists:
        raise FileNotFoundError(f"{name} has never been published")
    return spark.table(table.identifier)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the default storage location of ``name``, whether or not it is fully qualified."""
    warehouse = _get_warehouse_dir(spark)
    is_default = warehouse.startswith("file:") and warehouse.endswith(
        "/spark-warehouse"
    )
    if is_default and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Give a location, or set spark.sql.warehouse.dir to a shared folder"
        )
    return _get_warehouse_table_path(TableName(spark, name))


def _get_warehouse_table_path(table: TableName) -> str:
    return f"{_get_warehouse_dir(table.spark)}/published.tables/{'.'.join(table.parts).lower()}"


def _get_warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _resolve_format(
    requested: str | None, entry: CatalogEntry | None, path: str, spark: SparkSession
) -> str:
    if requested is not None:
        if requested not in FORMATS:
            raise ValueError(f"A {requested} table cannot be replaced safely")
        return requested
    stored_table = StoredTable(spark, path)
    if (
        entry
        and entry.format in FORMATS
        and not stored_table.has_folder(entry.folder_name)
    ):
        return entry.format
    return version.format if (version := stored_table.current) else _FILE_FORMATS[0]


def _switch_catalog_entry(
    table: TableName,
    entry: CatalogEntry | None,
    stored_table: StoredTable,
    version: TableVersion,
) -> AbstractContextManager:
    is_foreign = entry is not None and not stored_table.has_folder(entry.folder_name)
    schema = stored_table.read(version).schema
    return table.moved_to(
        version.folder, version.format, schema, entry, keep_old=is_foreign
    )


def _sync_catalog_entry(table: TableName, stored_table: StoredTable) -> None:
    """Point the catalog entry at the committed version, repeating after any concurrent commit."""
    synced_version = None
    while (version := stored_table.current) != synced_version:
        entry, synced_version = table.entry(), version
        if entry is None:
            table.ensure_schema()
        elif entry.folder_name == basename(version.folder):
            continue
        elif not stored_table.has_folder(entry.folder_name):
            return
        with _switch_catalog_entry(table, entry, stored_table, version):
            pass

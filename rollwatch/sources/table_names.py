"""Resolve catalog table names and switch their locations with rollback on failure."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollwatch.functions.text import quoted
from rollwatch.sources.files import literal_path, make_unique_name

_log = logging.getLogger(__name__)
_SUCCESSOR, _PREDECESSOR = "_next", "_replaced"


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table or view.

    If ``is_managed`` is true, renaming or dropping the table also moves or deletes its files.
    """

    is_view: bool
    is_managed: bool
    is_flat: bool
    format: str
    location: str

    @property
    def folder_name(self) -> str:
        """The last path component of the location."""
        return basename(self.location)


class TableName:
    """A table identifier of the form ``[[catalog.]schema.]table`` in a session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        parts = name.split(".")
        if len(parts) > 3 or not all(parts):
            raise ValueError(f"{name!r} is no table name of one to three parts")
        self.spark = spark
        self._name = name
        self._given = parts
        self.identifier = ".".join(map(quoted, parts))

    @property
    def parts(self) -> list[str]:
        """The catalog, schema and table names, using session defaults for omitted parts."""
        defaults = [
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        ]
        return defaults[: 3 - len(self._given)] + self._given

    @property
    def exists(self) -> bool:
        """Whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.identifier)

    def entry(self) -> CatalogEntry | None:
        """Return the catalog entry, if any. Raises ``ValueError`` for a temporary view."""
        if not self.exists:
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.identifier}").collect()
        labels = [row[0] for row in rows]
        if "# Detailed Table Information" not in labels:
            raise ValueError(
                f"{self._name} is a temporary view, which would hide a table"
            )
        details = {
            row[0]: row[1]
            for row in rows[labels.index("# Detailed Table Information") :]
        }
        is_purge_enabled = (
            "external.table.purge=true" in details.get("Table Properties", "").lower()
        )
        return CatalogEntry(
            is_view=details["Type"] == "VIEW",
            is_managed=details["Type"] == "MANAGED" or is_purge_enabled,
            is_flat="# Partition Information" not in labels
            and "Num Buckets" not in details,
            format=details.get("Provider", "").lower(),
            location=details.get("Location", ""),
        )

    def ensure_schema(self) -> None:
        """Create the parent schema if it does not exist."""
        if not self.spark.catalog.databaseExists(schema := self._schema()):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    @contextmanager
    def moved_to(
        self,
        location: str,
        format: str,
        schema: StructType,
        old_entry: CatalogEntry | None,
        keep_old: bool,
    ) -> Iterator[None]:
        """Point this name at an external table in ``location``, rolling back if the block fails.

        ``old_entry`` is the current catalog entry. An unpartitioned, unbucketed external table with
        the same columns and format only has its location updated. Anything else is swapped for a
        new table, so the name briefly does not exist. The old table is then retained as
        ``<name>_replaced_<id>`` if ``keep_old`` is set, or if dropping it would delete files.
        """
        suffix = make_unique_name("")
        staging_table = self._beside(_SUCCESSOR + suffix)
        backup_table = self._beside(_PREDECESSOR + suffix)
        needs_swap = old_entry is not None and not self._can_take(
            old_entry, format, schema
        )
        try:
            if needs_swap:
                staging_table._create(location, format, schema)
                self._rename(backup_table)
                staging_table._rename(self)
            elif old_entry:
                self._relocate(literal_path(location))
            else:
                self._create(location, format, schema)
            yield
        except BaseException:
            with only_logged(f"{self._name} could not be put back"):
                self._take_back(
                    basename(location),
                    None if needs_swap else old_entry,
                    staging_table,
                    backup_table,
                )
            raise
        if needs_swap and not keep_old and not old_entry.is_managed:
            with only_logged(f"{backup_table._name} could not be dropped"):
                backup_table._drop()

    def undo_broken_swap(self) -> None:
        """Restore the backup table if a swap was interrupted between its two renames."""
        if self.exists or not self.spark.catalog.databaseExists(self._schema()):
            return
        prefix = (self._given[-1] + _SUCCESSOR).lower()
        for staging_table in self.spark.catalog.listTables(
            self._schema(), f"{prefix}_*"
        ):
            backup_table = self._beside(
                _PREDECESSOR + staging_table.name.removeprefix(prefix)
            )
            if backup_table.exists and not self.exists:
                backup_table._rename(self)

    def _take_back(
        self,
        folder_name: str,
        old_entry: CatalogEntry | None,
        staging_table: "TableName",
        backup_table: "TableName",
    ) -> None:
        # A step that raised may still have taken effect, so check the actual catalog state.
        has_moved = (
            current_entry := self.entry()
        ) and current_entry.folder_name == folder_name
        if has_moved and old_entry:
            self._relocate(old_entry.location)
        elif has_moved:
            self._drop()
        if backup_table.exists:
            backup_table._rename(self)
        if staging_table.exists:
            staging_table._drop()

    def _can_take(self, entry: CatalogEntry, format: str, schema: StructType) -> bool:
        if entry.is_managed or not entry.is_flat or entry.format != format:
            return False
        columns = self.spark.sql(f"DESCRIBE TABLE {self.identifier}").collect()
        return [row[:2] for row in columns] == [
            (f.name, f.dataType.simpleString()) for f in schema
        ]

    def _schema(self) -> str:
        return ".".join(map(quoted, self.parts[:2]))

    def _beside(self, suffix: str) -> "TableName":
        return TableName(self.spark, self._name + suffix)

    def _create(self, location: str, format: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self.identifier, literal_path(location), format, schema
        )

    def _relocate(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET LOCATION :folder", {"folder": location}
        )

    def _rename(self, target: "TableName") -> None:
        object_type = "VIEW" if self.entry().is_view else "TABLE"
        without_catalog = ".".join(map(quoted, target._given[-2:]))
        self.spark.sql(
            f"ALTER {object_type} {self.identifier} RENAME TO {without_catalog}"
        )

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.identifier}")


@contextmanager
def only_logged(message: str) -> Iterator[None]:
    """Log and suppress exceptions from a step that must not mask the outcome of the write."""
    try:
        yield
    except Exception:
        _log.warning(message, exc_info=True)

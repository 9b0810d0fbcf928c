"""Versioned tables with atomic overwrites, so readers never see a partial write.

Overwriting Parquet in place deletes the old data before the new data exists. Instead, each write
goes to a new directory of plain files and is then committed with a small, numbered pointer file.
A failed write changes nothing, readers keep the version they opened, and old versions are retained.
"""

import json
from collections.abc import Mapping
from posixpath import basename
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollwatch.errors import ConcurrentWriteError
from rollwatch.sources.files import FileSystem, literal_path, make_unique_name

VersionMetadata = Mapping[str, Any]


class TableVersion(NamedTuple):
    """A fully written data directory and the metadata recorded by its writer."""

    number: int
    folder: str
    format: str
    notes: VersionMetadata


class StoredTable:
    """A versioned table at ``path`` whose data and metadata (``notes``) are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self._last_seen: TableVersion | None = None
        self._schemas: dict[str, StructType] = {}

    @property
    def current(self) -> TableVersion | None:
        """The latest version committed by any process."""
        # Version numbers have no gaps, so exponential search finds the latest without a listing.
        last_seen = latest = self._last_seen.number if self._last_seen else 0
        step = 1
        while step:
            if self._files.exists(self._pointer_path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if latest > last_seen:
            self._last_seen = self._committed(latest)
        return self._last_seen

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.current is not None

    @property
    def notes(self) -> VersionMetadata:
        """The metadata of the current version."""
        return version.notes if (version := self.current) else {}

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the current version, or the given ``version``, which may be uncommitted."""
        if not (version := version or self.current):
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        schema = self._schemas.get(version.folder)
        return self.spark.read.load(
            literal_path(version.folder), version.format, schema
        )

    def has_folder(self, name: str) -> bool:
        """Return whether ``name`` is one of this table's data directories, committed or not."""
        return name.startswith("rows_") and self._files.exists(f"{self.path}/{name}")

    def replace(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        format: str = "parquet",
    ) -> None:
        """Atomically overwrite the table with ``df``."""
        self.commit(self.stage(df, notes, format))

    def stage(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        format: str = "parquet",
    ) -> TableVersion:
        """Write the next version without making it visible to readers."""
        version_number = current.number + 1 if (current := self.current) else 1
        data_dir = f"{self.path}/{make_unique_name('rows')}"
        try:
            df.write.save(data_dir, format)
        except Exception:
            self._files.remove_own(data_dir)
            raise
        self._schemas[data_dir] = df.schema
        return TableVersion(version_number, data_dir, format, notes or {})

    def abandon(self, staged: TableVersion) -> None:
        """Delete an unreferenced version staged by this run."""
        self._files.remove_own(staged.folder)

    def commit(self, staged: TableVersion) -> None:
        """Make a staged version current. If this raises, the version is not current.

        Raises ``ConcurrentWriteError`` if another version was committed after staging began.
        """
        dir_name = basename(staged.folder)
        pointer_path = self._pointer_path(staged.number)
        pointer = {"folder": dir_name, "format": staged.format, "notes": staged.notes}
        try:
            with self._files.staging(self.path) as temp_path:
                self._files.write_text(temp_path, json.dumps(pointer))
                self._files.move(temp_path, pointer_path)
        except Exception as error:
            # A rename can succeed even if its response is lost.
            if not self._files.exists(pointer_path):
                raise
            if self._committed(staged.number).folder != staged.folder:
                raise ConcurrentWriteError(
                    f"Another job has replaced {self.path}"
                ) from error

    def _committed(self, version_number: int) -> TableVersion:
        pointer = json.loads(
            "".join(self._files.lines(self._pointer_path(version_number)))
        )
        data_dir = f"{self.path}/{pointer['folder']}"
        return TableVersion(
            version_number, data_dir, pointer["format"], pointer["notes"]
        )

    def _pointer_path(self, version_number: int) -> str:
        return f"{self.path}/versions/v{version_number:09d}.json"

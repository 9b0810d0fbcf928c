"""Directories with all-or-nothing writes for each entry.

An entry is staged under a hidden name and committed by renaming it. The previous version stays in
``_replacing`` until the rename succeeds, so an interrupted run can be detected, and is then
archived in ``_replaced``. Entries are never deleted. On HDFS or a mount, a rename is a single
metadata request that copies no data, so renames are issued concurrently.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import batched

from pyspark.sql import SparkSession

from rollwatch.sources.files import FileSystem, is_hidden, make_unique_name

RENAME_CONCURRENCY_KEY = "spark.rollwatch.renamesAtOnce"
REPLACING, REPLACED = "_replacing", "_replaced"
_DEFAULT_RENAME_CONCURRENCY = "32"
_MAX_QUEUED_NAMES = 10_000


class Folder:
    """Manages the entries of the directory at ``path``. Assumes one writer per entry at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = FileSystem(spark, path)
        self._renames_at_once = int(
            spark.conf.get(RENAME_CONCURRENCY_KEY, _DEFAULT_RENAME_CONCURRENCY)
        )

    def names(self, prefix: str = "") -> set[str]:
        """Return the names of visible entries that start with ``prefix``."""
        return {
            name for name in self.files.names(self.path, prefix) if not is_hidden(name)
        }

    def being_replaced(self, prefix: str = "") -> set[str]:
        """Return the entries with an unfinished replacement, which may currently be missing."""
        pending_names = self.files.names(f"{self.path}/{REPLACING}", prefix)
        return {name for name in pending_names if not is_hidden(name)}

    def staging(self) -> AbstractContextManager[str]:
        """Return a context manager for a hidden staging path that is deleted on exit."""
        return self.files.staging(self.path)

    def put(self, staging_paths: Mapping[str, str]) -> None:
        """Commit each staging path under its entry name.

        After a failure, each entry holds either its old or its new version.
        """
        self.for_each(staging_paths, lambda name: self._put(name, staging_paths[name]))

    def set_aside(self, names: Iterable[str], archive_dir: str = REPLACED) -> None:
        """Move the named entries to the hidden ``archive_dir``, skipping any that do not exist."""

        def archive_entry(name: str) -> None:
            self._shelve(f"{REPLACING}/{name}", name, REPLACED)
            self._shelve(name, name, archive_dir)

        self.for_each(names, archive_entry)

    def for_each(self, names: Iterable[str], operation: Callable[[str], None]) -> None:
        """Run a short storage operation for each name concurrently.

        The first error is raised after in-flight operations finish.
        """
        with ThreadPoolExecutor(self._renames_at_once) as pool:
            for batch in batched(names, _MAX_QUEUED_NAMES):
                list(
                    pool.map(operation, batch)
                    if len(batch) > 1
                    else map(operation, batch)
                )

    def _put(self, name: str, staging_path: str) -> None:
        target = f"{self.path}/{name}"
        backup = f"{REPLACING}/{name}"
        if target_existed := self.files.exists(target):
            self._shelve(backup, name, REPLACED)
            self.files.move(target, f"{self.path}/{backup}")
        try:
            self.files.move(staging_path, target)
        except BaseException:
            if target_existed and not self.files.exists(target):
                self.files.move(f"{self.path}/{backup}", target)
            raise
        self._shelve(backup, name, REPLACED)

    def _shelve(self, relative_path: str, name: str, archive_dir: str) -> None:
        if self.files.exists(source := f"{self.path}/{relative_path}"):
            self.files.move(
                source, f"{self.path}/{archive_dir}/{make_unique_name(name)}"
            )

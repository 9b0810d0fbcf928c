"""Materialize intermediate tables in the cluster's shared scratch directory.

A materialized table truncates lineage, survives executor loss and has a known size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from rollwatch.functions.sizes import estimate_row_bytes
from rollwatch.sources.files import FileSystem, literal_path, make_unique_name
from rollwatch.sources.tables import StoredTable

# Spark's broadcast size limit. Tables larger than this on disk need no in-memory estimate.
_NEVER_BROADCAST_BYTES = 8 * 1024**3
_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


class MaterializedTable:
    """An intermediate table written to a new directory by this run and read back as ``frame``."""

    def __init__(self, rows: DataFrame, path: str):
        spark = rows.sparkSession
        self._path = path
        rows.write.parquet(self._path)
        self.frame = spark.read.schema(rows.schema).parquet(literal_path(self._path))

    @cached_property
    def byte_size(self) -> int:
        """The estimated in-memory size, which may be many times the size on disk."""
        file_bytes = FileSystem(self.frame.sparkSession, self._path).size(self._path)
        return (
            file_bytes
            if file_bytes > _NEVER_BROADCAST_BYTES
            else estimate_memory_bytes(self.frame)
        )

    def discard(self) -> None:
        """Delete the files. Call only after all derived results have been written elsewhere."""
        FileSystem(self.frame.sparkSession, self._path).remove_own(self._path)


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in a join hash table, scanning only variable-width columns."""
    return df.agg(zeroifnull(F.sum(estimate_row_bytes(df.schema)))).first()[0]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{make_unique_name(label)}"


def create_scratch_table(spark: SparkSession, label: str) -> StoredTable:
    """Return a new, unwritten table in the scratch directory."""
    return StoredTable(spark, _allocate_table_path(spark, label))


def materialize(df: DataFrame, label: str, lasting: bool = False) -> MaterializedTable:
    """Write ``df`` to the scratch directory and read it back."""
    allocate_path = scratch_path if lasting else _allocate_table_path
    return MaterializedTable(df, allocate_path(df.sparkSession, label))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch tables this thread created in the block, except ``lasting`` ones."""
    token = _temp_paths.set(paths := [])
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            FileSystem(spark, path).remove_own(path)


def _allocate_table_path(spark: SparkSession, label: str) -> str:
    _temp_paths.get([]).append(path := scratch_path(spark, label))
    return path

"""Distributed listing of the files and snapshot headers in a landing directory.

The driver lists only the top-level entries and distributes them across tasks. Each task inspects
its entries, reading at most the first line of a snapshot. Storage that only Hadoop can access is
scanned by a thread pool on the driver instead, with the same results.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rollwatch.errors import SnapshotError
from rollwatch.shipping import ship_library
from rollwatch.sources.files import ArrowFiles, FileSystem, ReadableFiles
from rollwatch.sources.folders import Folder
from rollwatch.sources.text_csv import parse_header

_log = logging.getLogger(__name__)

_ENTRIES_PER_TASK = 256
_MAX_CONCURRENT_REQUESTS = 16
_FILES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_HEADERS_SCHEMA = pa.schema(
    {
        "entry_name": pa.string(),
        "is_empty": pa.bool_(),
        "column_names": pa.list_(pa.string()),
        "line_end": pa.string(),
        "problem": pa.string(),
    }
)

_EntryVisitor = Callable[[ReadableFiles, str, str], list[dict]]


def list_files(spark: SparkSession, landing: str, prefix: str = "") -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` (UTC) for files in visible entries.

    Paths are relative to the landing directory. Empty files and marker files are included. The
    result is the ``landing_files`` table, used by jobs that operate on a file listing.
    """
    entries = sorted(Folder(spark, landing).names(prefix))
    return _visit_entries(spark, landing, entries, _list_entry_files, _FILES_SCHEMA)


def read_headers(
    spark: SparkSession, landing: str, entries: Sequence[str]
) -> DataFrame:
    """Return ``entry_name``, ``is_empty``, ``column_names`` and ``line_end`` for each entry.

    The last two are null if the snapshot has zero bytes or an invalid header. For an invalid
    header, ``problem`` holds the error message.
    """
    return _visit_entries(spark, landing, entries, _read_entry_header, _HEADERS_SCHEMA)


def _list_entry_files(fs: ReadableFiles, root: str, entry: str) -> list[dict]:
    return [
        dict(
            zip(
                _FILES_SCHEMA.names,
                (path.removeprefix(f"{root}/"), size, 1000 * modified_ms),
            )
        )
        for path, _, size, modified_ms in fs.walk(f"{root}/{entry}")
    ]


def _read_entry_header(fs: ReadableFiles, root: str, entry: str) -> list[dict]:
    first_file = next(fs.data_files(f"{root}/{entry}"), None)
    row = {"entry_name": entry, "is_empty": first_file is None}
    if first_file:
        try:
            row["column_names"], row["line_end"] = parse_header(
                fs.lines(first_file), entry
            )
        except SnapshotError as error:
            row["problem"] = str(error)
    return [row]


def _visit_entries(
    spark: SparkSession,
    landing: str,
    entries: Sequence[str],
    visit: _EntryVisitor,
    schema: pa.Schema,
) -> DataFrame:
    hadoop_fs = FileSystem(spark, landing)
    spark_schema = from_arrow_schema(schema, True)
    root = hadoop_fs.absolute(landing).rstrip("/")

    def visit_all(fs: ReadableFiles, names: Iterable[str]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batched(names, _ENTRIES_PER_TASK):
                rows = chain.from_iterable(
                    pool.map(lambda name: visit(fs, root, name), batch)
                )
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    def visit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["entry"].to_pylist())
        return visit_all(ArrowFiles(root), names)

    if not entries:
        return spark.createDataFrame(schema.empty_table(), spark_schema)
    if not _is_accessible_from_tasks(root):
        table = pa.Table.from_batches(visit_all(hadoop_fs, entries))
        return spark.createDataFrame(table, spark_schema)
    ship_library(spark)
    entries_df = spark.createDataFrame(pa.table({"entry": entries}))
    num_partitions = math.ceil(len(entries) / _ENTRIES_PER_TASK)
    return entries_df.repartition(num_partitions, "entry").mapInArrow(
        visit_partition, spark_schema
    )


def _is_accessible_from_tasks(root: str) -> bool:
    try:
        return ArrowFiles(root).exists(root)
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "Tasks cannot open %s, so the session looks into it: %s", root, error
        )
        return False

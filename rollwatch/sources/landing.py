"""Read and write dated feed snapshots in the landing directory.

A snapshot is named ``<prefix>_yyyyMMdd.csv`` and is either a single file or a directory of part
files, each with a header. Snapshots are staged under a hidden name and renamed concurrently once
complete, so a partial write is never mistaken for the latest list. A snapshot replaced by a rerun
is archived in ``_replaced`` as an audit trail.
"""

import re
from collections.abc import Iterable
from datetime import date
from urllib.parse import quote, unquote, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    desc_nulls_first,
    length,
    lit,
    pmod,
    replace,
    url_encode,
)

from rollwatch.errors import SnapshotError
from rollwatch.functions.dates import parse_filename_date
from rollwatch.session import get_shuffle_partitions
from rollwatch.sources.folders import REPLACING, Folder
from rollwatch.sources.text_csv import read_text_csv, make_text_csv_writer

_PARTITION_COLUMN = "slot"


def snapshot_name(prefix: str, snapshot_date: date) -> str:
    """Return the file name of a feed's snapshot for the given date."""
    return f"{prefix}_{snapshot_date.isoformat().replace('-', '')}.csv"


def snapshot_name_column(prefix: Column, snapshot_date: Column) -> Column:
    """Build the column expression equivalent of ``snapshot_name``."""
    date_digits = replace(snapshot_date.cast("string"), lit("-"))
    return concat(prefix, lit("_"), date_digits, lit(".csv"))


def snapshot_path(landing: str, name: str) -> str:
    """Return a snapshot's landing path, escaping ``name`` to prevent path traversal."""
    return f"{landing}/{_escape_name(name)}"


def write_snapshot(
    df: DataFrame, landing: str, prefix: str, snapshot_date: date | None = None
) -> str:
    """Write ``df`` as the feed's snapshot for a date (today by default) and return its path."""
    name = snapshot_name(prefix, snapshot_date or date.today())
    folder = Folder(df.sparkSession, landing)
    with folder.staging() as staging_path:
        make_text_csv_writer(df).save(staging_path)
        folder.put({_escape_name(name): staging_path})
    return snapshot_path(landing, name)


def write_snapshots(
    df: DataFrame, landing: str, sort_column: str | None = None
) -> list[str]:
    """Write one snapshot per distinct ``file_name`` and return the names written.

    Rows are shuffled only if ``sort_column`` is given. That column orders the rows and is
    dropped from the output.
    """
    output_df = _with_partition_column(df)
    if sort_column:
        output_df = output_df.orderBy(_PARTITION_COLUMN, sort_column).drop(sort_column)
    return _write_snapshot_partitions(
        df.sparkSession, make_text_csv_writer(output_df), landing
    )


def write_raw_snapshots(lines_df: DataFrame, landing: str, max_parts: int) -> list[str]:
    """Write text lines verbatim as snapshots in a single job and return the names written.

    ``lines_df`` has ``file_name``, ``part`` (``0 <= part < max_parts``), ``position`` and
    ``line_text``. Each part becomes one file, sorted by position with nulls first. A snapshot's
    files are numbered in part order.
    """
    spark = lines_df.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    num_partitions = num_buckets + max_parts - 1
    # Hash partitioning could send two parts of a snapshot to one task, merging them into one file.
    partition_id = (pmod(F.hash("file_name"), num_buckets) + col("part")).cast("int")
    sorted_df = _with_partition_column(
        lines_df.repartitionById(num_partitions, partition_id)
    ).sortWithinPartitions(_PARTITION_COLUMN, "position")
    # Disable splitting by record count, since the additional files would have no header.
    writer = (
        sorted_df.select(_PARTITION_COLUMN, "line_text")
        .write.format("text")
        .option("maxRecordsPerFile", 0)
    )
    return _write_snapshot_partitions(spark, writer, landing)


def write_empty_snapshots(
    spark: SparkSession, landing: str, names: Iterable[str], header: str | None = None
) -> None:
    """Write header-only snapshots, or zero-byte snapshots if no header is given."""
    folder = Folder(spark, landing)
    text = "" if header is None else f"{header}\n"
    with folder.staging() as staging_path:
        paths = {entry: f"{staging_path}/{entry}" for entry in map(_escape_name, names)}
        part_files = (f"{path}/part-00000.csv" for path in paths.values())
        folder.for_each(
            part_files, lambda part_file: folder.files.write_text(part_file, text)
        )
        folder.put(paths)


def list_snapshots(spark: SparkSession, landing: str, prefix: str) -> DataFrame:
    """List ``name``, ``path`` and ``snapshot_date`` for all entries that start with ``prefix``.

    The date is parsed from the name and is null for undated names. The path is null if a rerun
    moved the old snapshot but stopped before committing its replacement. No snapshots are
    opened, and empty ones are included.
    """
    entries = _resolve_entry_paths(spark, landing, prefix)
    listing = pa.table(
        {
            "name": pa.array([unquote(entry) for entry in entries], pa.string()),
            "path": pa.array(list(entries.values()), pa.string()),
        }
    )
    return spark.createDataFrame(listing).withColumn(
        "snapshot_date", parse_filename_date("name")
    )


def list_snapshot_paths(spark: SparkSession, landing: str, prefix: str) -> list[str]:
    """Return the ``list_snapshots`` paths. Raises ``SnapshotError`` if a rerun left one missing."""
    entries = _resolve_entry_paths(spark, landing, prefix)
    for entry, path in entries.items():
        if path is None:
            raise _make_interrupted_write_error(landing, unquote(entry))
    return list(entries.values())


def latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the ``list_snapshots`` row with the latest date, breaking ties by greatest name.

    An undated entry takes precedence, because it might be the latest.
    """
    return snapshots_df.orderBy(desc_nulls_first("snapshot_date"), desc("name")).limit(
        1
    )


def read_latest(
    spark: SparkSession, landing: str, prefix: str, exact: bool = False
) -> tuple[DataFrame, date]:
    """Return the latest snapshot for ``prefix`` as string columns, along with its date.

    With ``exact``, only names of the form ``<prefix>_<date>.csv`` match, which excludes other
    feeds whose prefix starts the same way. Older snapshots are never opened, even as a fallback:
    a missing, undated, partially replaced or empty latest snapshot raises ``SnapshotError``.
    """
    snapshots_df = list_snapshots(spark, landing, f"{prefix}_" if exact else prefix)
    if exact:
        snapshots_df = snapshots_df.filter(
            length("name") == len(f"{prefix}_yyyyMMdd.csv")
        )
    latest = latest_snapshot(snapshots_df).first()
    if latest is None:
        raise SnapshotError(f"No snapshot in {landing} starts with {prefix!r}")
    if latest.snapshot_date is None:
        raise SnapshotError(
            f"{latest.path} does not end in a real yyyyMMdd date and .csv"
        )
    if latest.path is None:
        raise _make_interrupted_write_error(landing, latest.name)
    return read_text_csv(spark, latest.path), latest.snapshot_date


def _resolve_entry_paths(
    spark: SparkSession, landing: str, prefix: str
) -> dict[str, str | None]:
    folder = Folder(spark, landing)
    prefixes = {prefix, _escape_name(prefix)}
    # Check pending replacements before and after listing, so a concurrent rerun hides no entries.
    pending = set().union(*map(folder.being_replaced, prefixes))
    existing = set().union(*map(folder.names, prefixes))
    entries = sorted(existing.union(pending, *map(folder.being_replaced, prefixes)))
    return {
        entry: f"{landing}/{entry}" if entry in existing else None for entry in entries
    }


def _make_interrupted_write_error(landing: str, name: str) -> SnapshotError:
    return SnapshotError(f"{name} is only in {landing}/{REPLACING}; land it again")


def _escape_name(name: str) -> str:
    # A leading _ or . would hide the snapshot from every Hadoop reader.
    return re.sub(
        r"^[_.]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" ")
    )


def _with_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(_PARTITION_COLUMN, url_encode("file_name")).drop("file_name")


def _write_snapshot_partitions(
    spark: SparkSession, writer: DataFrameWriter, landing: str
) -> list[str]:
    folder = Folder(spark, landing)
    with folder.staging() as staging_path:
        writer.partitionBy(_PARTITION_COLUMN).save(staging_path)
        # Decode twice: Spark escapes the URL-encoded partition values again in directory names.
        partition_dirs = folder.files.names(staging_path, f"{_PARTITION_COLUMN}=")
        names = [
            unquote_plus(unquote(dir_name.removeprefix(f"{_PARTITION_COLUMN}=")))
            for dir_name in partition_dirs
        ]
        folder.put(
            {
                _escape_name(name): f"{staging_path}/{dir_name}"
                for name, dir_name in zip(names, partition_dirs)
            }
        )
    return names

"""Combined snapshot archive for all regional feeds, with schema evolution for new header columns.

The archive directory holds two Parquet tables. ``records`` is partitioned by snapshot and read with
``mergeSchema``. ``loads`` has one row per loaded or rejected download.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    left,
    length,
    struct,
    url_encode,
    when,
)

from rollwatch.feed import AUTHORITY_KEY
from rollwatch.functions.dates import parse_filename_date
from rollwatch.functions.text import quoted
from rollwatch.plans.ingest.downloads import (
    get_daily_downloads,
    download_verdicts,
    land_downloads,
)
from rollwatch.plans.ingest.records import POSITION_COLUMN, read_numbered_records
from rollwatch.sources.landing import snapshot_path
from rollwatch.sources.partitions import PartitionedTable
from rollwatch.sources.workspace import materialize

_log = logging.getLogger(__name__)

# Cleaned column names never contain a hyphen, so this name cannot collide with them.
_SOURCE_FILE_COLUMN = "source-file"
_LOAD_COLUMNS = ("file_name", "started_at", "download_id")


def archive_downloads(
    downloads: DataFrame, lines: DataFrame, landing_dir: str, path: str
) -> DataFrame:
    """Land the snapshots not yet archived, and load the valid ones from the landed files.

    New columns do not rewrite existing rows. A later download for the same day replaces that
    snapshot, even if it is rejected. A load is recorded only after its records are written, so an
    interrupted run is safe to retry. Returns ``file_name`` and ``verdict`` for the snapshots
    rejected in this run.
    """
    spark = downloads.sparkSession
    records = _records(spark, path)
    loads = PartitionedTable(spark, f"{path}/loads", "run")
    pending = materialize(
        _get_pending_downloads(downloads, loads), "new_downloads"
    ).frame
    # Validate line by line: in the landed file, two malformed lines can parse as one record.
    verdicts = download_verdicts(pending, lines, [AUTHORITY_KEY]).select(
        "download_id", "verdict"
    )
    validated = pending.select(*_LOAD_COLUMNS).join(verdicts, "download_id")
    if pending.isEmpty():
        return validated.select("file_name", "verdict").limit(0)
    validated = materialize(validated, "download_verdicts").frame
    land_downloads(pending.drop("file_name"), lines, landing_dir)
    _store_records(validated, landing_dir, records)
    loads.write_partition(validated.write, len(loads.partitions()))
    return validated.filter(col("verdict") != "ok").select("file_name", "verdict")


def read_archived_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records, with one string column per cleaned header name.

    Includes the ``POSITION_COLUMN`` struct (``file_name``, ``record_no``). Columns missing from a
    snapshot are null.
    """
    records = _records(spark, path)
    if not records.partitions():
        return records.read(
            f"`{POSITION_COLUMN}` struct<file_name: string, record_no: bigint>"
        )
    return records.read(mergeSchema="true").drop(_SOURCE_FILE_COLUMN)


def to_named_values(archived: DataFrame) -> DataFrame:
    """Convert each record to arrays of its own snapshot's sorted column names and their values."""
    names = sorted(set(archived.columns) - {POSITION_COLUMN})
    values = array(*map(quoted, names)).cast("array<string>")
    present_names = array(*(when(isnotnull(quoted(name)), name) for name in names))
    file_name = col(POSITION_COLUMN).file_name
    return archived.select(
        left(file_name, length(file_name) - len("_yyyyMMdd.csv")).alias("feed_prefix"),
        parse_filename_date(file_name).alias("snapshot_date"),
        col(POSITION_COLUMN).record_no.alias("record_no"),
        array_compact(present_names.cast("array<string>")).alias("column_names"),
        array_compact(values).alias("field_values"),
    )


def _records(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{path}/records", _SOURCE_FILE_COLUMN)


def _store_records(
    validated: DataFrame, landing_dir: str, records: PartitionedTable
) -> None:
    accepted, rejected = {}, []
    snapshots = validated.select("file_name", "verdict", url_encode("file_name"))
    for name, verdict, partition in snapshots.toLocalIterator():
        if verdict == "ok":
            accepted[partition] = snapshot_path(landing_dir, name)
        else:
            _log.warning("%s was not archived: %s", name, verdict)
            rejected.append(partition)
    rows = read_numbered_records(records.spark, landing_dir, list(accepted.values()))
    rows = rows.withColumn(
        POSITION_COLUMN, col(POSITION_COLUMN).dropFields("record_id")
    )
    partitioned = rows.withColumn(
        _SOURCE_FILE_COLUMN, url_encode(col(POSITION_COLUMN).file_name)
    )
    # A header-only snapshot still overwrites its partition and may add a column to the schema.
    for partition in accepted.keys() - records.write_partitions(partitioned):
        records.write_partition(rows.limit(0).write, partition)
    records.set_aside(rejected)


def _get_pending_downloads(downloads: DataFrame, loads: PartitionedTable) -> DataFrame:
    """Return daily downloads with no equal or later attempt in ``loads`` for their ``file_name``."""
    daily = get_daily_downloads(downloads).drop("replaced")
    attempt = struct(*_LOAD_COLUMNS[1:])
    loaded = loads.read(daily.select(*_LOAD_COLUMNS).schema).select(
        "file_name", attempt
    )
    is_processed = [col("file_name") == col("loaded_name"), attempt <= col("loaded")]
    return daily.join(loaded.toDF("loaded_name", "loaded"), is_processed, "left_anti")

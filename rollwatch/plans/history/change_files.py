"""Change files: one small delta CSV per snapshot, from which subscribers can rebuild any list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, zeroifnull

from rollwatch.feed import FEED_FIELDS
from rollwatch.functions.dates import date_literal
from rollwatch.functions.rows import explode_rows
from rollwatch.functions.sizes import estimate_row_bytes
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.session import estimate_task_count
from rollwatch.sources.files import literal_path
from rollwatch.sources.landing import (
    snapshot_name,
    snapshot_name_column,
    list_snapshot_paths,
    write_empty_snapshots,
    write_snapshots,
)
from rollwatch.sources.text_csv import Header, make_text_csv_reader

CHANGE_PREFIX = "changes"
CHANGE_COLUMNS = ("snapshot_date", *FEED_FIELDS, "copies_change")
# Records with more rows than this across all snapshots are hot keys, too large for a single task.
_MANY_COPIES = 100_000
_MAX_HOT_RECORDS = 1000


def compute_record_changes(series: SnapshotSeries) -> DataFrame:
    """Compute the change in each distinct record's row count for each snapshot.

    Each row contributes +1 to its own snapshot and -1 to the next, so a single aggregation
    diffs all consecutive snapshots.

    Records in a snapshot are nearly all unique, so map-side aggregation would buffer a task's
    entire input. Rows are therefore repartitioned by record first, with the partition count based
    on their measured size. Only the few hot records use map-side aggregation. The top-k sketch
    that detects them affects only how rows are routed, never the result.
    """
    rows = series.rows().select("snapshot_date", "next_date", *FEED_FIELDS)
    record_hash = f"xxhash64({', '.join(FEED_FIELDS)})"
    byte_size, top_hash_counts = rows.agg(
        zeroifnull(F.sum(estimate_row_bytes(rows.schema))),
        expr(f"approx_top_k({record_hash}, {_MAX_HOT_RECORDS})"),
    ).first()
    is_hot_record = expr(record_hash).isin(
        [item for item, count in top_hash_counts if count > _MANY_COPIES]
    )
    num_partitions = estimate_task_count(rows.sparkSession, byte_size)
    repartitioned = rows.filter(~is_hot_record).repartition(
        num_partitions, *FEED_FIELDS
    )
    return _sum_copy_deltas(repartitioned).unionByName(
        _sum_copy_deltas(rows.filter(is_hot_record))
    )


def _sum_copy_deltas(rows: DataFrame) -> DataFrame:
    deltas = explode_rows(
        {"snapshot_date": col("snapshot_date"), "copies": lit(1)},
        {"snapshot_date": col("next_date"), "copies": lit(-1)},
    )
    return (
        rows.select(*FEED_FIELDS, deltas)
        .filter(isnotnull("snapshot_date"))
        .groupBy("snapshot_date", *FEED_FIELDS)
        .agg(F.sum("copies").alias("copies_change"))
        .filter(col("copies_change") != 0)
    )


def export_changes(series: SnapshotSeries, folder: str) -> None:
    """Write ``changes_yyyyMMdd.csv`` for each snapshot, overwriting any file for the same date.

    A snapshot with no changes gets a header-only file, so subscribers can distinguish
    "nothing changed" from "not delivered".
    """
    changes = compute_record_changes(series).withColumn(
        "file_name", snapshot_name_column(lit(CHANGE_PREFIX), col("snapshot_date"))
    )
    written_files = write_snapshots(changes, folder)
    empty_files = {snapshot_name(CHANGE_PREFIX, day) for day in series.dates} - set(
        written_files
    )
    write_empty_snapshots(
        changes.sparkSession, folder, empty_files, header=",".join(CHANGE_COLUMNS)
    )


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all change files in ``folder`` with the column types of ``compute_record_changes``."""
    paths = list(map(literal_path, list_snapshot_paths(spark, folder, CHANGE_PREFIX)))
    raw_changes = (
        make_text_csv_reader(spark, Header(CHANGE_COLUMNS), multiline=True)
        .load(paths)
        .na.fill("")
    )
    column_types = {"snapshot_date": "date", "copies_change": "long"}
    return raw_changes.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def rebuild_list(changes: DataFrame, day: date) -> DataFrame:
    """Rebuild the list as of ``day``, returning each distinct record with its ``copies`` count."""
    return (
        changes.filter(col("snapshot_date") <= date_literal(day))
        .groupBy(*FEED_FIELDS)
        .agg(F.sum("copies_change").alias("copies"))
        .filter(col("copies") > 0)
    )

"""Maintain the register, a cumulative table with one row per listing ever published."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, struct

from rollwatch.feed import LISTING_FIELDS
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.sources.tables import StoredTable

_LATEST_VALUE_COLUMNS = ("record_id", "npi", "address", "reindate")


def merge_into_register(series: SnapshotSeries, register: StoredTable) -> None:
    """Upsert unprocessed snapshots into the register in a single shuffle.

    The merge aggregates a min, max and count per listing, so it is order-independent and a
    late-arriving snapshot cannot overwrite newer values. Files already recorded in the
    register's metadata are skipped. Counts cannot be rolled back, so a later-sorting file name
    for an already merged date triggers a full rebuild, which requires ``series`` to contain
    all previously merged snapshots.
    """
    merged_files = register.notes
    pending = series.not_yet_in(merged_files)
    if register.exists and not pending.snapshots:
        return
    needs_rebuild = not register.exists or any(
        day in merged_files for day in pending.names_by_date
    )
    if needs_rebuild:
        pending = series.covering(merged_files)
    records = pending.rows().select(
        *LISTING_FIELDS,
        *_LATEST_VALUE_COLUMNS,
        col("snapshot_date").alias("first_seen"),
        col("snapshot_date").alias("last_seen"),
        lit(0).cast("long").alias("snapshot_count"),
        "snapshot_date",
    )
    if not needs_rebuild:
        records = records.unionByName(
            register.read().drop("is_listed"), allowMissingColumns=True
        )
    listings = records.groupBy(*LISTING_FIELDS).agg(
        F.max(struct("last_seen", *_LATEST_VALUE_COLUMNS)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        (F.sum("snapshot_count") + size(collect_set("snapshot_date"))).alias(
            "snapshot_count"
        ),
    )
    files_by_date = {**merged_files, **pending.names_by_date}
    latest_date = lit(max(files_by_date, default=None)).cast("date")
    register.replace(
        listings.select(
            *LISTING_FIELDS,
            *(f"latest.{name}" for name in _LATEST_VALUE_COLUMNS),
            "first_seen",
            "latest.last_seen",
            "snapshot_count",
            (col("latest.last_seen") == latest_date).alias("is_listed"),
        ),
        notes=files_by_date,
    )

"""Catalog of all feeds in a shared landing directory, built from a recursive file listing.

The listing is a table (``file_path``, ``size_bytes``, ``modified_at``), such as a storage
inventory or the result of ``list_files``, so these jobs never walk the directory. Snapshot dates
are parsed from names, never taken from file timestamps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    substring_index,
    when,
)

from rollwatch.functions.dates import parse_filename_date


def entry_name() -> Column:
    """Return the top-level landing file or directory that ``file_path`` belongs to."""
    return substring_index("file_path", "/", 1)


def is_data_file() -> Column:
    """Return false for marker files: those in a subdirectory with a ``_`` or ``.`` name prefix."""
    return ~col("file_path").rlike(r"/[_.][^/]*\z")


def entry_identity_columns() -> list[Column]:
    """Return ``entry_name`` and the ``feed_prefix`` and ``snapshot_date`` parsed from it."""
    return [
        col("entry_name"),
        substring_index("entry_name", "_", 1).alias("feed_prefix"),
        parse_filename_date("entry_name").alias("snapshot_date"),
    ]


def build_catalog_entries(file_listing: DataFrame) -> DataFrame:
    """Aggregate file statistics per top-level landing file or directory, ignoring marker files."""
    is_data = is_data_file()
    entries = file_listing.groupBy(entry_name().alias("entry_name")).agg(
        count_if(is_data).alias("file_count"),
        F.sum(when(is_data, col("size_bytes")).otherwise(0)).alias("size_bytes"),
        F.max(when(is_data, col("modified_at"))).alias("modified_at"),
    )
    return entries.select(
        *entry_identity_columns(), "file_count", "size_bytes", "modified_at"
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry each feed's refresh would read, with its expected status and staleness."""
    dated_entry = when(
        isnotnull("snapshot_date"), struct("snapshot_date", "entry_name", "size_bytes")
    )
    feeds = entries.groupBy("feed_prefix").agg(
        F.max(dated_entry).alias("newest"),
        bool_or(isnull("snapshot_date")).alias("has_undated"),
    )
    status = (
        when(col("has_undated"), "bad_name")
        .when(col("newest.size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    max_snapshot_date = entries.agg(F.max("snapshot_date")).scalar()
    return feeds.select(
        "feed_prefix",
        "newest.entry_name",
        "newest.snapshot_date",
        status.alias("status"),
        datediff(max_snapshot_date, "newest.snapshot_date").alias("days_behind"),
    )


def compute_arrival_gaps(entries: DataFrame) -> DataFrame:
    """Compute the gap since the previous snapshot and flag late arrivals, per feed and date.

    A snapshot is late if a newer one landed before it. The windows process one row per feed and
    day, regardless of the number of files.
    """
    arrivals = (
        entries.filter(isnotnull("snapshot_date") & (col("file_count") > 0))
        .groupBy("feed_prefix", "snapshot_date")
        .agg(F.max("modified_at").alias("landed_at"))
    )
    feed_window = Window.partitionBy("feed_prefix")
    latest_first = feed_window.orderBy(desc("snapshot_date"))
    gaps = arrivals.select(
        "*",
        datediff("snapshot_date", lead("snapshot_date").over(latest_first)).alias(
            "gap_days"
        ),
        (F.min("landed_at").over(latest_first) < col("landed_at")).alias("is_late"),
    )
    frequency = count("gap_days").over(Window.partitionBy("feed_prefix", "gap_days"))
    ranked = gaps.withColumn("rarity", struct((-frequency).alias("rarity"), "gap_days"))
    with_modal_gap = ranked.withColumn(
        "usual_gap", F.min("rarity").over(feed_window)["gap_days"]
    )
    after_gap = coalesce(col("gap_days") > col("usual_gap"), lit(False)).alias(
        "after_gap"
    )
    return with_modal_gap.select(
        *arrivals.columns, "gap_days", "usual_gap", after_gap, "is_late"
    )

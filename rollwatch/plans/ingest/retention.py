"""Retention policy for the landing directory, which receives a full snapshot per feed each day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, struct, trunc, when

from rollwatch.operators.joins import lookup_join
from rollwatch.plans.ingest.catalog import (
    entry_identity_columns,
    entry_name,
    is_data_file,
)
from rollwatch.sources.folders import Folder
from rollwatch.sources.inventory import list_files
from rollwatch.sources.workspace import materialize

RETENTION_DAYS = 30
EXPIRED_DIR = "_expired"


def evaluate_retention(
    file_listing: DataFrame, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each entry in a file listing with its total size in bytes and retention decision.

    ``verdict`` is the first matching rule: 'undated'; 'newest', the feed's latest entry by date
    and then name, even if empty; 'recent', dated at most ``keep_days`` before that entry;
    'monthly', the latest non-empty entry for its feed and month; otherwise 'expired'. Decisions
    do not depend on file timestamps, the current date or other feeds, and removing expired
    entries does not change any other decision.
    """
    if keep_days < 0:
        raise ValueError("The days to keep cannot be negative")
    entries = file_listing.groupBy(entry_name().alias("entry_name")).agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.sum(when(is_data_file(), col("size_bytes"))).alias("data_bytes"),
    )
    entries = entries.select(*entry_identity_columns(), "size_bytes", "data_bytes")
    entries = entries.withColumn("month", trunc("snapshot_date", "month"))
    entries = materialize(entries, "landed_entries").frame

    # Aggregate first so the window processes one row per feed and month, regardless of entry count.
    sort_key = struct("snapshot_date", "entry_name")
    latest_non_empty = F.max(when(col("data_bytes") != 0, sort_key))
    latest_by_month = (
        entries.groupBy("feed_prefix", "month")
        .agg(F.max(sort_key).alias("last"), latest_non_empty.alias("monthly"))
        .withColumn("newest", F.max("last").over(Window.partitionBy("feed_prefix")))
    )
    decision = (
        when(isnull("snapshot_date"), "undated")
        .when(sort_key == col("newest"), "newest")
        .when(datediff("newest.snapshot_date", "snapshot_date") <= keep_days, "recent")
        .when(sort_key == col("monthly"), "monthly")
        .otherwise("expired")
    )
    return lookup_join(
        entries, latest_by_month.drop("last"), ["feed_prefix", "month"], "left"
    ).select(
        "entry_name",
        "feed_prefix",
        "snapshot_date",
        "size_bytes",
        decision.alias("verdict"),
    )


def expire_snapshots(
    spark: SparkSession, landing: str, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Move expired entries out of a landing directory, and return all retention decisions.

    Each entry is moved to the hidden ``_expired`` directory in a single rename, so there are no
    partial moves and a rerun completes an interrupted run. Nothing is deleted: purging that
    directory is left to its owner.
    """
    decisions = evaluate_retention(list_files(spark, landing), keep_days)
    decisions = materialize(decisions, "retention_verdicts").frame
    expired = (
        decisions.filter(col("verdict") == "expired")
        .select("entry_name")
        .toLocalIterator()
    )
    Folder(spark, landing).set_aside((name for (name,) in expired), EXPIRED_DIR)
    return decisions

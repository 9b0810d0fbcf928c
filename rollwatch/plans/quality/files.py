"""File-level checks for truncation, duplicate content and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    xxhash64,
)

from rollwatch.feed import FEED_FIELDS, NATIONAL_PREFIX
from rollwatch.functions.dates import parse_filename_date
from rollwatch.functions.rows import optimizer_barrier, explode_rows
from rollwatch.plans.ingest.catalog import entry_name
from rollwatch.plans.quality.values import count_values
from rollwatch.plans.snapshots import SnapshotSeries

BASELINE_DATES = 3
MIN_PERCENT_OF_BASELINE = 90
DRIFT_FIELDS = ("excltype", "category", "specialty", "statecode")


def validate_snapshot_sizes(
    file_listing: DataFrame,
    records: DataFrame,
    prefixes: Sequence[str] = (NATIONAL_PREFIX,),
) -> DataFrame:
    """Classify each snapshot of the given feeds as 'empty', 'shrunk' or 'ok'.

    The baseline is the maximum row count over the feed's previous ``BASELINE_DATES`` dates, so
    one truncated file does not mask the next. The directory listing supplies files with no rows.
    """
    row_counts = records.groupBy("file_name").agg(count("*").alias("row_count"))
    landed_files = file_listing.select(
        entry_name().alias("file_name"), lit(0).alias("row_count")
    )
    feed = coalesce(
        *(when(col("file_name").startswith(prefix), prefix) for prefix in prefixes)
    )
    files = (
        row_counts.unionByName(landed_files)
        .withColumn("feed", feed)
        .withColumn(
            "snapshot_date", optimizer_barrier(parse_filename_date("file_name"))
        )
        .dropna(subset=["feed", "snapshot_date"])
        .groupBy("feed", "file_name", "snapshot_date")
        .agg(F.sum("row_count").alias("row_count"))
    )
    row_count = col("row_count")
    baseline = col("baseline_count")
    status = (
        when(row_count == 0, "empty")
        .when(100 * row_count < MIN_PERCENT_OF_BASELINE * baseline, "shrunk")
        .otherwise("ok")
    )
    with_baselines = files.join(_compute_baselines(files), ["feed", "snapshot_date"])
    return with_baselines.select(
        "file_name", "snapshot_date", row_count, baseline, status.alias("verdict")
    )


def find_identical_files(records: DataFrame) -> DataFrame:
    """Map each file to the first file name (``same_as``) with the same records, ignoring order.

    To avoid pairwise comparison, each record is reduced to a 128-bit hash and each file to a
    128-bit fingerprint of its hashes and their counts. Files are then grouped by fingerprint.
    Fields are hashed individually, so text shifted to an adjacent field changes the hash.
    """
    hash_columns = ("high", "low")
    hashes = (
        xxhash64(lit(column), *FEED_FIELDS).alias(column) for column in hash_columns
    )
    hash_counts = (
        records.na.fill("")
        .groupBy("file_name", *hashes)
        .agg(count("*").alias("copies"))
    )
    fingerprints = hash_counts.groupBy("file_name").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_count"),
        *(bit_xor(xxhash64(column, "copies")).alias(column) for column in hash_columns),
    )
    fingerprint_window = Window.partitionBy(
        *hash_columns, "row_count", "distinct_count"
    )
    return fingerprints.withColumn(
        "same_as", F.min("file_name").over(fingerprint_window)
    ).drop(*hash_columns)


def compute_distribution_drift(
    series: SnapshotSeries, columns: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compute each column's total variation distance between consecutive snapshots."""
    date_columns = ["previous_date", "snapshot_date", "next_date"]
    records = series.rows()
    # One row per snapshot date, so always small enough to broadcast.
    row_counts = broadcast(
        records.groupBy("snapshot_date").agg(count("*").alias("row_count"))
    )
    proportion = col("uses") / col("row_count")
    zero = lit(0.0)
    previous_date, snapshot_date, next_date = map(col, date_columns)
    comparison_rows = explode_rows(
        {
            "snapshot_date": snapshot_date,
            "previous_date": previous_date,
            "old": zero,
            "new": proportion,
        },
        {
            "snapshot_date": next_date,
            "previous_date": snapshot_date,
            "old": proportion,
            "new": zero,
        },
    )
    group_keys = ["snapshot_date", "column_name", "previous_date"]
    proportions = (
        count_values(records, date_columns, columns)
        .join(row_counts, "snapshot_date")
        .select("column_name", "value", comparison_rows)
        .dropna(subset=["snapshot_date", "previous_date"])
        .groupBy(*group_keys, "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    return proportions.groupBy(*group_keys).agg(
        least(F.sum(F.abs(col("new") - col("old"))) / 2, lit(1.0)).alias("distance"),
        count_if(col("old") == 0).alias("new_values"),
        count_if(col("new") == 0).alias("lost_values"),
    )


def _compute_baselines(files: DataFrame) -> DataFrame:
    """Compute ``baseline_count`` per feed and date, using a window over one row per date."""
    feed_window = Window.partitionBy("feed")
    baseline_window = feed_window.orderBy("snapshot_date").rowsBetween(
        -BASELINE_DATES, -1
    )
    max_row_counts = files.groupBy("feed", "snapshot_date").agg(
        F.max("row_count").alias("longest")
    )
    return max_row_counts.withColumn(
        "baseline_count", F.max("longest").over(baseline_window)
    )

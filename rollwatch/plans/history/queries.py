"""History jobs that run on a data directory. Outputs go to new paths in the shared directory."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollwatch.feed import LISTING_FIELDS
from rollwatch.plans.history import change_files, changes, durations, versions
from rollwatch.plans.snapshots import load_series
from rollwatch.sources.workspace import scratch_path, create_scratch_table

AUDIT_DAYS = (
    date(2023, 12, 31),
    date(2024, 5, 13),
    date(2024, 6, 30),
    date(2024, 8, 31),
    date(2024, 9, 30),
    date(2025, 2, 9),
    date(2025, 3, 1),
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusions added, removed or changed by the latest refresh."""
    return changes.get_latest_changes(load_series(spark, data_dir))


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned, changed, unchanged and removed exclusions per snapshot."""
    return changes.count_churn(load_series(spark, data_dir))


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of every value the publisher changed on an existing exclusion."""
    return changes.get_field_changes(load_series(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from earlier snapshots, apply the latest, and return all versions."""
    series = load_series(spark, data_dir)
    history = create_scratch_table(spark, "history")
    versions.update_history(series.before_newest(), history)
    versions.update_history(series, history)
    return history.read().select(
        "record_id", *LISTING_FIELDS, "npi", "address", *versions.VERSION_COLUMNS
    )


def list_as_of_day(
    spark: SparkSession, data_dir: str, days: Iterable[date] = AUDIT_DAYS
) -> DataFrame:
    """Build the history table and reconstruct the full list as of each day from that table only."""
    history = create_scratch_table(spark, "history")
    versions.update_history(load_series(spark, data_dir), history)
    return versions.get_lists_as_of(history.read(), days)


def export_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one change file per snapshot and read the files back as a subscriber would."""
    output_dir = scratch_path(spark, "changes")
    change_files.export_changes(load_series(spark, data_dir), output_dir)
    return change_files.read_changes(spark, output_dir)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long exclusions are in effect before the feed publishes them for screening."""
    return durations.compute_publication_lag(load_series(spark, data_dir))


def inferred_reinstatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individuals and businesses that no longer have any listing."""
    return durations.find_removed_parties(load_series(spark, data_dir))


def exclusion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NPI's continuous exclusion periods, for look-back audits."""
    return durations.build_npi_periods(load_series(spark, data_dir))


def removal_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exclusion removal rate by legal basis and years served."""
    return durations.build_life_table(load_series(spark, data_dir))

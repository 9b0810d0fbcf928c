"""Run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.authorities import load_authorities
from rollwatch.plans.quality import addresses, files, headers, records, values
from rollwatch.plans.snapshots import load_latest_list, load_series
from rollwatch.sources.datasets import load, load_downloads


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw column names to normalized names, flagging any that are empty or collide."""
    return headers.validate_header_columns(load(spark, data_dir, "downloads"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's added, dropped and moved columns, with the number of values affected."""
    return headers.detect_schema_changes(*load_downloads(spark, data_dir))


def date_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient date parsing accepts or coerces to null, by reason."""
    return values.audit_dates(load(spark, data_dir, "feed_records"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column of every landed file."""
    return values.profile_columns(load(spark, data_dir, "feed_records"))


def unmatched_authority_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusion codes missing from the authority lookup and suggest the likely intended key."""
    lookup = load_authorities(spark, data_dir)
    return values.find_unmatched_codes(load(spark, data_dir, "feed_records"), lookup)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusions duplicated within a file, as exact copies or conflicting versions."""
    return records.find_duplicate_listings(load(spark, data_dir, "feed_records"))


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing names, invalid NPIs and inconsistent dates in the latest list."""
    return records.find_rule_violations(load_latest_list(spark, data_dir))


def npi_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs that the feed has assigned to more than one person or business."""
    return records.find_shared_npis(load_series(spark, data_dir))


def snapshot_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each national snapshot can safely replace the list or is empty or truncated."""
    file_listing = load(spark, data_dir, "landing_files")
    return files.validate_snapshot_sizes(
        file_listing, load(spark, data_dir, "feed_records")
    )


def identical_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files with identical records, so that a refresh can be skipped."""
    return files.find_identical_files(load(spark, data_dir, "feed_records"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the code, category, specialty and state distributions between snapshots."""
    return files.compute_distribution_drift(load_series(spark, data_dir))


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest list's addresses into standardized house number, street, unit and ZIP code."""
    return addresses.build_mailing_addresses(load_latest_list(spark, data_dir))

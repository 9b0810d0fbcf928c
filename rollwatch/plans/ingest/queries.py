"""Ingestion jobs for a data directory. Outputs are written to new paths in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.feed import NATIONAL_PREFIX, TRUE_DATE_FIELDS
from rollwatch.plans.authorities import build_authority_lookup, load_authorities
from rollwatch.plans.ingest import (
    archive,
    catalog,
    downloads,
    feed_archive,
    quarantine,
    regional,
)
from rollwatch.plans.ingest.records import land_records
from rollwatch.plans.ingest.refresh import (
    clean_records,
    reenrich,
    refresh,
    filter_waived_exclusions,
)
from rollwatch.plans.ingest.register import merge_into_register
from rollwatch.plans.ingest.retention import evaluate_retention
from rollwatch.plans.snapshots import load_latest_list, load_series
from rollwatch.sources.datasets import load, load_downloads
from rollwatch.sources.files import make_unique_name
from rollwatch.sources.publishing import publish_table
from rollwatch.sources.workspace import scratch_path, create_scratch_table


def refresh_exclusion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the national files as CSV and publish the latest snapshot as the exclusion list."""
    landing = scratch_path(spark, "landing")
    lookup = load_authorities(spark, data_dir)
    land_records(load(spark, data_dir, "feed_records"), landing)
    table, location = _generate_table_name_and_path(spark)
    return refresh(
        spark, landing, NATIONAL_PREFIX, lookup, table=table, location=location
    )


def refresh_keeping_waiver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the list with the waiver state as a string, and return the waived exclusions."""
    exclusions = load_latest_list(spark, data_dir)
    lookup = load_authorities(spark, data_dir)
    table, location = _generate_table_name_and_path(spark)
    publish_table(
        clean_records(exclusions, lookup, TRUE_DATE_FIELDS), table, location=location
    )
    return filter_waived_exclusions(spark.table(table))


def build_authority_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current legal authority lookup, with the feed's code for each citation."""
    return load_authorities(spark, data_dir)


def reenrich_after_lookup_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the previous lookup, re-enrich with the current one, and return changed rows."""
    authority_texts = load(spark, data_dir, "authority_texts")
    previous_lookup = build_authority_lookup(authority_texts, age=1, unique_keys=True)
    table, location = _generate_table_name_and_path(spark)
    publish_table(
        clean_records(load_latest_list(spark, data_dir), previous_lookup),
        table,
        location=location,
    )
    changes = reenrich(
        build_authority_lookup(authority_texts, unique_keys=True), table, location
    )
    return changes.select(
        "record_id", "excltype", "change_kind", "old_description", "new_description"
    )


def land_dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the successful downloads as dated CSV snapshots, and return a summary of each."""
    landing = scratch_path(spark, "landing")
    return downloads.land_downloads(*load_downloads(spark, data_dir), landing)


def read_csv_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each downloaded line with valid quoting into fields, preserving their exact text."""
    return downloads.parse_lines(load(spark, data_dir, "download_lines"))


def validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict refresh would accept each download, with any rejection reason."""
    return downloads.download_verdicts(*load_downloads(spark, data_dir))


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of all successful downloads, and return the quarantined lines."""
    loaded_path = scratch_path(spark, "loaded")
    quarantine_table = create_scratch_table(spark, "quarantine")
    quarantine.load_lines(
        *load_downloads(spark, data_dir), loaded_path, quarantine_table
    )
    return quarantine_table.read()


def recover_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load strictly, recover short or misquoted records, and return each bad line's outcome."""
    attempts, lines = load_downloads(spark, data_dir)
    loaded_path = scratch_path(spark, "loaded")
    quarantine_table = create_scratch_table(spark, "quarantine")
    quarantine.load_lines(attempts, lines, loaded_path, quarantine_table)
    return quarantine.recover_records(attempts, loaded_path, quarantine_table)


def land_and_refresh_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and publish each regional feed to its own table, and return the union of their rows."""
    outcomes = regional.refresh_feeds(
        *load_downloads(spark, data_dir),
        lookup=load_authorities(spark, data_dir),
        landing=scratch_path(spark, "landing"),
        table_prefix=make_unique_name("exclusions"),
        location=scratch_path(spark, "exclusions"),
    )
    return regional.read_refreshed_rows(spark, outcomes)


def consolidate_regional_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest regional lists, and flag whether each NPI is on the national list."""
    table = create_scratch_table(spark, "regional_lists")
    regional.consolidate_lists(*load_downloads(spark, data_dir), table)
    return regional.compare_with_national_list(
        table.read(), load_latest_list(spark, data_dir)
    )


def backfill_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot into the archive, and return the archive's control totals."""
    path = scratch_path(spark, "archive")
    archive.backfill_archive(
        load_series(spark, data_dir), load_authorities(spark, data_dir), path
    )
    archived = archive.get_archive_table(spark, path).read(archive.SUMMARY_INPUT_SCHEMA)
    return archive.summarize_archive(archived)


def archive_changing_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid regional snapshots in one table with schema evolution; return its records."""
    landing = scratch_path(spark, "landing")
    path = scratch_path(spark, "feed_archive")
    feed_archive.archive_downloads(*load_downloads(spark, data_dir), landing, path)
    return feed_archive.to_named_values(feed_archive.read_archived_records(spark, path))


def merge_snapshots_into_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the register from earlier snapshots, upsert the latest, and return the register."""
    series = load_series(spark, data_dir)
    register = create_scratch_table(spark, "register")
    merge_into_register(series.before_newest(), register)
    merge_into_register(series, register)
    return register.read()


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file or subdirectory in the landing directory, with the date from its name."""
    return catalog.build_catalog_entries(load(spark, data_dir, "landing_files"))


def newest_snapshot_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that each feed's next refresh would read, and whether it would fail."""
    return catalog.get_latest_entries(snapshot_catalog(spark, data_dir))


def late_and_missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's date gaps and the snapshots that arrived too late to be published."""
    return catalog.compute_arrival_gaps(snapshot_catalog(spark, data_dir))


def expire_landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entries are retained as their feed's newest, recent or monthly, and which expire."""
    return evaluate_retention(load(spark, data_dir, "landing_files"))


def _generate_table_name_and_path(spark: SparkSession) -> tuple[str, str]:
    return make_unique_name("exclusions"), scratch_path(spark, "exclusions")

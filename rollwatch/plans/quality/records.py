"""Record-level checks for duplicates, rule violations and NPIs shared by multiple parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    xxhash64,
)

from rollwatch.feed import (
    DETAIL_FIELDS,
    FEED_FIELDS,
    LISTING_FIELDS,
    PARTY_FIELDS,
    TRUE_DATE_FIELDS,
)
from rollwatch.functions.npi import TEN_DIGITS, fails_check_digit, is_usable_npi
from rollwatch.functions.rows import true_condition_names
from rollwatch.functions.text import blank_as_null
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.joins import lookup_join
from rollwatch.plans.snapshots import SnapshotSeries, has_party_name, get_party_rows
from rollwatch.sources.workspace import materialize


def find_duplicate_listings(records: DataFrame) -> DataFrame:
    """Find listings duplicated within a file, and the fields on which they differ.

    Duplicates are rare, so hashes are counted first and only rows with a duplicate hash are
    shuffled in full. Those rows are then grouped by their exact values.
    """
    hashed = records.na.fill("").withColumn(
        "hash", xxhash64("file_name", *LISTING_FIELDS)
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    versions = (
        lookup_join(hashed, duplicate_hashes, ["hash"], "left_semi")
        .groupBy("file_name", *FEED_FIELDS)
        .agg(F.max("record_id").alias("record_id"), count("*").alias("copies"))
    )
    differing_fields = true_condition_names(
        {field: F.min(field) != F.max(field) for field in DETAIL_FIELDS}
    )
    listings = versions.groupBy(*LISTING_FIELDS, "file_name").agg(
        F.max("record_id").alias("kept_record_id"),
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        differing_fields.alias("differing_fields"),
    )
    return listings.filter(col("row_count") > 1).select(
        "kept_record_id", "file_name", "row_count", "version_count", "differing_fields"
    )


def find_rule_violations(exclusions: DataFrame) -> DataFrame:
    """Return one row per record and violated rule. Null dates never violate a date ordering rule."""
    npi, excldate = col("npi"), col("excldate")
    rules = {
        "no_name": ~has_party_name(),
        "no_excldate": excldate.isNull(),
        "born_after_exclusion": col("dob") > excldate,
        "reinstated_before_exclusion": col("reindate") < excldate,
        "waived_before_exclusion": col("waiverdate") < excldate,
        "npi_format": (npi != "") & ~npi.rlike(TEN_DIGITS),
        "npi_check_digit": fails_check_digit(npi),
    }
    checked = coerce_dates(exclusions, TRUE_DATE_FIELDS).withColumns(rules)
    rule_results = checked.unpivot("record_id", list(rules), "rule_name", "is_broken")
    return rule_results.filter("is_broken").drop("is_broken")


def find_shared_npis(series: SnapshotSeries) -> DataFrame:
    """Find NPIs associated with more than one party across the snapshots.

    ``first_conflict`` is the date of the first snapshot in which two parties share the NPI.
    It is null if one party simply replaced another, for example after a name correction.
    """
    parties = materialize(
        get_party_rows(series.rows())
        .filter(is_usable_npi("npi"))
        .groupBy("npi", *PARTY_FIELDS)
        .agg(count("*").alias("row_count"), collect_set("snapshot_date").alias("dates"))
        .select("npi", "dob", "row_count", "dates"),
        "parties",
    ).frame
    totals = parties.groupBy("npi").agg(
        count("*").alias("party_count"),
        F.sum("row_count").alias("row_count"),
        count_distinct(blank_as_null("dob")).alias("birth_date_count"),
    )
    conflicts = (
        parties.select("npi", explode("dates").alias("snapshot_date"))
        .groupBy("npi", "snapshot_date")
        .count()
        .filter(col("count") > 1)
        .groupBy("npi")
        .agg(F.min("snapshot_date").alias("first_conflict"))
    )
    return totals.filter(col("party_count") > 1).join(conflicts, "npi", "left")

"""Carry review verdicts on screening alerts forward to a newer exclusion list.

A verdict references a record ID, but IDs change with every file, so the listing is the stable key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct, when

from rollwatch.feed import DETAIL_FIELDS, LISTING_FIELDS
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize


def get_effective_verdicts(
    reviews: DataFrame, records: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return the effective verdict and current ``status`` for each provider and reviewed listing.

    The latest decided review is used, falling back to the latest review. The status is the first
    that applies: 'delisted', 'undecided', 'disputed' (conflicting verdicts), 'recheck' (the record
    changed since the review), 'confirmed' or 'cleared'. Reviews of unknown records are dropped.
    """
    reviewed_ids = reviews.select("record_id").distinct()
    reviewed_records = lookup_join(
        _extract_listing_details(records), reviewed_ids, ["record_id"], "left_semi"
    )
    reviewed_records = materialize(reviewed_records, "reviewed_records")
    precedence = struct(isnotnull("is_match"), "raised_at", "review_id")
    effective_reviews = (
        lookup_join(
            reviews,
            reviewed_records.frame,
            ["record_id"],
            byte_size=reviewed_records.byte_size,
        )
        .groupBy("provider_id", "listing")
        .agg(
            max_by(struct("review_id", "is_match", "details"), precedence).alias(
                "review"
            ),
            count("*").alias("review_count"),
            (F.min("is_match") != F.max("is_match")).alias("is_disputed"),
        )
    )
    reviewed_listings = reviewed_records.frame.select("listing").distinct()
    current_records = (
        lookup_join(
            _extract_listing_details(exclusions),
            reviewed_listings,
            ["listing"],
            "left_semi",
        )
        .groupBy("listing")
        .agg(F.max(struct("record_id", "details")).alias("current"))
    )
    status = (
        when(isnull("current"), "delisted")
        .when(isnull("review.is_match"), "undecided")
        .when(col("is_disputed"), "disputed")
        .when(col("review.details") != col("current.details"), "recheck")
        .when(col("review.is_match"), "confirmed")
        .otherwise("cleared")
    )
    return lookup_join(effective_reviews, current_records, ["listing"], "left").select(
        "review.review_id",
        "provider_id",
        "review.is_match",
        "review_count",
        col("current.record_id").alias("current_record_id"),
        status.alias("status"),
    )


def _extract_listing_details(records: DataFrame) -> DataFrame:
    listing = struct(*LISTING_FIELDS)
    details = struct(*DETAIL_FIELDS)
    filled_records = records.na.fill("")
    return filled_records.select(
        "record_id", listing.alias("listing"), details.alias("details")
    )

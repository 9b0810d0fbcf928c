"""Exclusion timing metrics: publication lag, exclusion periods and removals."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    struct,
    unix_date,
    when,
)

from rollwatch.feed import LISTING_FIELDS, PARTY_FIELDS
from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.ranking import compute_quantiles_from_counts
from rollwatch.operators.spans import merge_spans
from rollwatch.plans.snapshots import SnapshotSeries, get_party_rows

_LAG_QUANTILES = {
    "median_days": Fraction(1, 2),
    "p90_days": Fraction(9, 10),
    "max_days": Fraction(1),
}
_DAYS_PER_YEAR = 365


def compute_publication_lag(series: SnapshotSeries) -> DataFrame:
    """Summarize the days from exclusion date to first snapshot, per exclusion code.

    Listings in the oldest snapshot are omitted, as they may have been published before it.
    """
    listings = (
        series.rows()
        .groupBy(*LISTING_FIELDS)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            bool_or(isnull("previous_date")).alias("in_oldest"),
        )
    )
    lags = listings.filter(~col("in_oldest")).select(
        "excltype", datediff("first_seen", parse_feed_date("excldate")).alias("lag")
    )
    summary = compute_quantiles_from_counts(
        lags.dropna(), ["excltype"], "lag", _LAG_QUANTILES
    )
    return summary.withColumnsRenamed({"count": "listing_count", "mean": "mean_days"})


def find_removed_parties(series: SnapshotSeries) -> DataFrame:
    """Return parties absent from the latest snapshot, with values from their last appearance."""
    rows = coerce_dates(get_party_rows(series.rows()), ["excldate", "reindate"])
    # snapshot_date is the first struct field, so each max selects from the party's last snapshot.
    negated_excldate = -unix_date("excldate")
    parties = rows.groupBy(*PARTY_FIELDS).agg(
        F.max(struct("snapshot_date", "next_date", "reindate")).alias("last"),
        F.max(struct("snapshot_date", negated_excldate, "excldate")).alias("earliest"),
    )
    return parties.filter(isnotnull("last.next_date")).select(
        *PARTY_FIELDS,
        col("last.snapshot_date").alias("last_seen"),
        col("last.next_date").alias("removed_on"),
        col("earliest.excldate").alias("first_excldate"),
        col("last.reindate").alias("stated_reindate"),
        datediff("last.next_date", "earliest.excldate").alias("days_excluded"),
    )


def build_npi_periods(series: SnapshotSeries) -> DataFrame:
    """Build the continuous exclusion periods for each NPI across all snapshots.

    A listing without a reinstatement date ends at the first snapshot after its last appearance.
    """
    last_record = F.max(
        struct("snapshot_date", "record_id", "npi", "reindate", "next_date")
    )
    listings = series.rows().groupBy(*LISTING_FIELDS).agg(last_record.alias("last"))
    spans = listings.filter(is_usable_npi("last.npi")).select(
        "last.npi",
        parse_feed_date("excldate").alias("span_start"),
        coalesce(parse_feed_date("last.reindate"), "last.next_date").alias("span_end"),
    )
    return merge_spans(spans, ["npi"]).toDF(
        "npi", "period_start", "period_end", "listing_count"
    )


def build_life_table(series: SnapshotSeries) -> DataFrame:
    """Compute the removal rate by exclusion code and full years served.

    A listing's last observation counts as a removal. Observations in the latest snapshot are
    omitted, since their outcome is not yet known (right-censored).
    """
    listings = (
        series.rows()
        .groupBy(*LISTING_FIELDS)
        .agg(
            collect_set(when(isnotnull("next_date"), col("snapshot_date"))).alias(
                "dates"
            ),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    days_served = datediff("seen_on", "excldate")
    return (
        coerce_dates(listings, ["excldate"])
        .withColumn("seen_on", explode("dates"))
        .filter(days_served >= 0)
        .groupBy(
            "excltype", (days_served / _DAYS_PER_YEAR).cast("int").alias("years_served")
        )
        .agg(
            count("*").alias("observation_count"),
            count_if(col("seen_on") == col("last_seen")).alias("removal_count"),
        )
        .withColumn("removal_rate", col("removal_count") / col("observation_count"))
    )

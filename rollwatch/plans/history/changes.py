"""Listing-level change detection between snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from rollwatch.feed import DETAIL_FIELDS, LISTING_FIELDS
from rollwatch.functions.rows import true_condition_names, explode_rows
from rollwatch.plans.snapshots import SnapshotSeries

CHURN_KINDS = ("new", "returned", "changed", "unchanged", "removed")
# Listings with more rows than this across all snapshots are pre-aggregated to avoid task skew.
_MANY_REPEATS = 10_000
_MAX_HOT_LISTINGS = 1000


def get_listing_observations(
    series: SnapshotSeries,
    pack: Callable[..., Column] = struct,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the last ``record_id`` and its ``details`` for each listing and snapshot.

    ``pack`` combines the detail fields into one column. Duplicates within a snapshot are rare, so
    deduplication does not justify a separate shuffle. Rows are partitioned by listing and sorted
    by date, which downstream per-listing windows need anyway. Observations from ``earlier``
    snapshots are unioned in first, so they share the same shuffle and sort.
    """
    # A record without an id has no position in its file, so its details are ignored.
    details = when(isnotnull("record_id"), pack(*DETAIL_FIELDS)).alias("details")
    keys = [*LISTING_FIELDS, "previous_date", "snapshot_date", "next_date"]
    records = _deduplicate_hot_listings(
        series.rows().select(*keys, "record_id", details), keys
    )
    if earlier is not None:
        records = records.unionByName(earlier, allowMissingColumns=True)
    listing_window = Window.partitionBy(*LISTING_FIELDS).orderBy(
        "snapshot_date", "record_id"
    )
    is_superseded = (
        lead("snapshot_date").over(listing_window).eqNullSafe(col("snapshot_date"))
    )
    return (
        records.withColumn("is_last", ~is_superseded).filter("is_last").drop("is_last")
    )


def _deduplicate_hot_listings(records: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate the few hot listing keys with map-side aggregation to reduce skew.

    Hot keys are detected with an approximate sketch, which affects the plan but never the result.
    """
    listing_hash = f"xxhash64({', '.join(LISTING_FIELDS)})"
    k = _MAX_HOT_LISTINGS
    (top_hashes,) = records.agg(expr(f"approx_top_k({listing_hash}, {k}, {k})")).first()
    hot_hashes = [item for item, count in top_hashes if count > _MANY_REPEATS]
    if not hot_hashes:
        return records
    is_hot = expr(listing_hash).isin(hot_hashes)
    aggs = F.max("record_id").alias("record_id"), max_by("details", "record_id").alias(
        "details"
    )
    deduplicated = records.filter(is_hot).groupBy(*keys).agg(*aggs)
    return records.filter(~is_hot).unionByName(deduplicated)


def get_latest_changes(series: SnapshotSeries) -> DataFrame:
    """Return the listings added, removed or changed in the latest snapshot.

    Reads only the last two snapshots and uses a single aggregation instead of a join.
    """
    is_latest = isnull("next_date")
    record = struct("record_id", struct(*DETAIL_FIELDS).alias("details"))
    record_pairs = (
        series.last(2)
        .rows()
        .groupBy(*LISTING_FIELDS)
        .agg(
            F.max(when(~is_latest, record)).alias("old"),
            F.max(when(is_latest, record)).alias("new"),
        )
    )
    old = col("old.details")
    new = col("new.details")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = true_condition_names(
        {field: old[field] != new[field] for field in DETAIL_FIELDS}
    )
    return record_pairs.filter(~old.eqNullSafe(new)).select(
        *LISTING_FIELDS,
        change_kind.alias("change_kind"),
        col("old.record_id").alias("old_record_id"),
        col("new.record_id").alias("new_record_id"),
        changed_fields.alias("changed_fields"),
    )


def count_churn(series: SnapshotSeries) -> DataFrame:
    """Count listings per snapshot, in total and for each of the ``CHURN_KINDS``."""
    listing_window = Window.partitionBy(*LISTING_FIELDS).orderBy("snapshot_date")
    previous_seen_date = lag("snapshot_date").over(listing_window)
    churn_kind = (
        when(previous_seen_date.isNull(), "new")
        .when(previous_seen_date != col("previous_date"), "returned")
        .when(lag("details").over(listing_window) != col("details"), "changed")
        .otherwise("unchanged")
    )
    in_next_snapshot = (
        lead("snapshot_date").over(listing_window).eqNullSafe(col("next_date"))
    )
    # Shuffle only a hash of the details, which is enough to detect a change.
    classified = get_listing_observations(series, pack=xxhash64).withColumns(
        {"arrival": churn_kind, "removed_on": when(~in_next_snapshot, col("next_date"))}
    )
    events = classified.select(
        explode_rows(
            {"snapshot_date": col("snapshot_date"), "kind": col("arrival")},
            {"snapshot_date": col("removed_on"), "kind": lit("removed")},
        )
    ).dropna()
    return events.groupBy("snapshot_date").agg(
        count_if(col("kind") != "removed").alias("listing_count"),
        *(count_if(col("kind") == kind).alias(f"{kind}_count") for kind in CHURN_KINDS),
    )


def get_field_changes(series: SnapshotSeries) -> DataFrame:
    """Return one row per field changed since a listing's previous observation, even across gaps."""
    listing_window = Window.partitionBy(*LISTING_FIELDS).orderBy("snapshot_date")
    previous = lag(struct("snapshot_date", "record_id", "details")).over(listing_window)
    old = col("earlier.details")
    new = col("details")
    fields = [
        {"field_name": lit(field), "old_value": old[field], "new_value": new[field]}
        for field in DETAIL_FIELDS
    ]
    changed = (
        get_listing_observations(series)
        .withColumn("earlier", previous)
        .filter(old != new)
    )
    return (
        changed.select("*", explode_rows(*fields))
        .filter(col("old_value") != col("new_value"))
        .select(
            "record_id",
            "field_name",
            col("snapshot_date").alias("changed_on"),
            col("earlier.snapshot_date").alias("previous_date"),
            col("earlier.record_id").alias("previous_record_id"),
            "old_value",
            "new_value",
        )
    )

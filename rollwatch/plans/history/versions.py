"""SCD Type 2 history: one row per run of consecutive snapshots in which a listing is unchanged."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from rollwatch.feed import DETAIL_FIELDS, FEED_FIELDS, LISTING_FIELDS
from rollwatch.functions.dates import date_literal
from rollwatch.plans.history.changes import get_listing_observations
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.sources.tables import StoredTable

VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "ended_by")


def update_history(series: SnapshotSeries, history: StoredTable) -> None:
    """Update the history table from ``series``, with the same result as a full rebuild.

    Newer snapshots are applied incrementally, without rereading the older ones. An out-of-order
    snapshot can split a stored version whose later record ids were not retained, so it triggers
    a full rebuild, for which ``series`` must be complete.
    """
    loaded = history.notes
    pending = series.not_yet_in(loaded)
    if history.exists and not pending.snapshots:
        return
    if loaded and min(pending.names_by_date) > max(loaded):
        effective_valid_to = coalesce("valid_to", date_literal(pending.dates[0]))
        # Treat each stored version as a single observation spanning its validity period.
        earlier = history.read().select(
            "record_id",
            *LISTING_FIELDS,
            struct(*DETAIL_FIELDS).alias("details"),
            col("valid_from").alias("snapshot_date"),
            effective_valid_to.alias("next_date"),
        )
        spans = _build_validity_spans(pending, earlier)
    else:
        spans = _build_validity_spans(series.covering(loaded))
    history.replace(
        _merge_adjacent_spans(spans), notes={**loaded, **pending.names_by_date}
    )


def get_list_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the listing versions that were valid on ``day``."""
    return history.filter(_is_valid_between(date_literal(day), date_literal(day)))


def get_lists_as_of(history: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the list as of each distinct day (``as_of_day``) in a single scan of the history.

    Each row has the listing's feed fields and ``valid_from``, the start date of that version.
    Results are point-in-time correct: a day's rows contain nothing published after that day.
    """
    as_of_days = array(*map(date_literal, sorted(set(days)))).cast("array<date>")
    valid_days = F.filter(as_of_days, lambda day: _is_valid_between(day, day))
    candidates = history.filter(
        _is_valid_between(array_min(as_of_days), array_max(as_of_days))
    )
    return candidates.select(
        explode(valid_days).alias("as_of_day"), *FEED_FIELDS, "valid_from"
    )


def _is_valid_between(start: Column, end: Column) -> Column:
    return (col("valid_from") <= end) & (isnull("valid_to") | (col("valid_to") > start))


def _build_validity_spans(
    series: SnapshotSeries, earlier: DataFrame | None = None
) -> DataFrame:
    return get_listing_observations(series, earlier=earlier).select(
        "record_id",
        *LISTING_FIELDS,
        "details.*",
        col("snapshot_date").alias("valid_from"),
        col("next_date").alias("valid_to"),
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each listing's adjacent spans with equal details, keeping the first span's record."""
    window = Window.partitionBy(*LISTING_FIELDS).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    details = struct(*DETAIL_FIELDS)
    previous_end = lag("valid_to").over(window)
    is_adjacent = previous_end.eqNullSafe(col("valid_from"))
    version_starts = spans.withColumns(
        {
            "continues": is_adjacent & lag(details).over(window).eqNullSafe(details),
            "previous_end": previous_end,
            "final_end": last("valid_to").over(unbounded_window),
        }
    ).filter(~col("continues"))
    valid_to = coalesce(lead("previous_end").over(window), "final_end")
    ended_by = when(lead("valid_from").over(window) == valid_to, "changed").when(
        valid_to.isNotNull(), "removed"
    )
    versions = version_starts.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_to": valid_to,
            "ended_by": ended_by,
        }
    )
    return versions.select("record_id", *FEED_FIELDS, *VERSION_COLUMNS)

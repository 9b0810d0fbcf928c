"""Publish the latest landed snapshot as a cleaned, enriched table."""

from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, struct, when

from rollwatch.errors import SnapshotError
from rollwatch.feed import (
    AUTHORITY_FIELDS,
    AUTHORITY_KEY,
    DATE_FIELDS,
    FEED_FIELDS,
    SNAPSHOT_DATE_COLUMN,
)
from rollwatch.operators.columns import (
    coerce_dates,
    normalize_columns,
    require_columns,
    stamp_snapshot,
)
from rollwatch.operators.joins import enrich
from rollwatch.plans.authorities import authority_table
from rollwatch.sources.landing import read_latest
from rollwatch.sources.publishing import open_table, publish_table
from rollwatch.sources.table_names import TableName
from rollwatch.sources.text_csv import is_malformed_csv
from rollwatch.sources.workspace import materialize


def clean_snapshot(
    raw_df: DataFrame,
    snapshot_date: date | Column,
    lookup: DataFrame,
    key: str = AUTHORITY_KEY,
    date_columns: Sequence[str] = DATE_FIELDS,
) -> DataFrame:
    """Normalize column names, parse dates, and add the legal authority and snapshot date.

    Expects feed columns as strings. No rows are dropped, and there is no shuffle as long as
    the lookup is small enough to broadcast.
    """
    return (
        raw_df.transform(normalize_columns)
        .transform(require_columns, [key])
        .transform(coerce_dates, date_columns)
        .transform(enrich, lookup, key)
        .transform(stamp_snapshot, snapshot_date)
    )


def clean_records(
    records: DataFrame,
    lookup: DataFrame,
    date_columns: Sequence[str] = DATE_FIELDS,
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Apply ``clean_snapshot`` to the records of a ``SnapshotSeries``.

    Preserves ``record_id`` and any additional columns named in ``keeping``.
    """
    raw_df = records.select(
        "record_id", *FEED_FIELDS, *dict.fromkeys(["snapshot_date", *keeping])
    )
    cleaned_df = clean_snapshot(
        raw_df, col("snapshot_date"), lookup, date_columns=date_columns
    )
    return (
        cleaned_df if "snapshot_date" in keeping else cleaned_df.drop("snapshot_date")
    )


def refresh(
    spark: SparkSession,
    landing: str,
    prefix: str,
    lookup: DataFrame | None = None,
    *,
    key: str = AUTHORITY_KEY,
    date_columns: Sequence[str] = DATE_FIELDS,
    exact: bool = False,
    table: str | None = None,
    location: str | None = None,
    format: str | None = None,
    min_percent: int = 0,
) -> DataFrame:
    """Clean the latest snapshot under ``prefix`` and, if ``table`` is given, publish it there.

    Returns the published table, or the unpublished rows if there is no ``table``. The
    lookup defaults to the statutory authorities. ``exact`` is passed to ``read_latest``;
    ``location`` and ``format`` are passed to ``publish_table``.

    Raises ``SnapshotError`` if no snapshot exists, a file name under the prefix has no date,
    or the latest snapshot is empty, has a malformed record, has invalid column names or is
    missing the join key or a date column. It is also raised if the new row count is below
    ``min_percent`` of the published count, since a download truncated at a record boundary
    would otherwise look complete. The table is left unchanged on any error.
    """
    raw_df, snapshot_date = read_latest(spark, landing, prefix, exact)
    lookup = authority_table(spark) if lookup is None else lookup
    snapshot_label = f"The {prefix} snapshot of {snapshot_date}"
    try:
        cleaned_df = clean_snapshot(raw_df, snapshot_date, lookup, key, date_columns)
        if table is None:
            return cleaned_df
        audit = (
            _make_size_audit(snapshot_label, min_percent, table, location)
            if min_percent
            else None
        )
        publish_table(cleaned_df, table, format, location, audit)
    except (Py4JJavaError, PySparkException) as error:
        if is_malformed_csv(error):
            raise SnapshotError(f"{snapshot_label} has a malformed record") from error
        raise
    return spark.table(TableName(spark, table).identifier)


def _make_size_audit(
    snapshot_label: str, min_percent: int, table: str, location: str | None
) -> Callable[[DataFrame], None]:
    def check_row_count(df: DataFrame) -> None:
        try:
            published_count = open_table(df.sparkSession, table, location).count()
        except FileNotFoundError:
            return
        if 100 * (new_count := df.count()) < min_percent * published_count:
            raise SnapshotError(
                f"{snapshot_label} has only {new_count} rows, and the table {published_count}"
            )

    return check_row_count


def filter_waived_exclusions(published: DataFrame) -> DataFrame:
    """Return records with a waiver date or state. ``wvrstate`` must be published as a string."""
    return published.filter(
        col("waiverdate").isNotNull() | (col("wvrstate") != "")
    ).select(
        "lastname",
        "firstname",
        "busname",
        "npi",
        "excltype",
        "ssa_num",
        "excldate",
        "waiverdate",
        "wvrstate",
        datediff("waiverdate", "excldate").alias("days_to_waiver"),
        SNAPSHOT_DATE_COLUMN,
    )


def reenrich(
    lookup: DataFrame,
    table: str,
    location: str | None = None,
    format: str | None = None,
) -> DataFrame:
    """Re-enrich a published list with a new lookup without rereading its snapshot.

    Both lookups must have unique keys. Feed columns and the snapshot date are preserved, as is the
    format unless another is given. Returns the old rows whose legal authority was 'gained', 'lost'
    or 'reworded' (``change_kind``), with ``old_description`` and ``new_description``.
    """
    published = open_table(lookup.sparkSession, table, location)
    old_authority = when(col("ssa_num").isNotNull(), struct(*AUTHORITY_FIELDS))
    enriched_df = enrich(
        published.withColumn("_old", old_authority).drop(*AUTHORITY_FIELDS),
        lookup,
        AUTHORITY_KEY,
    )
    had_authority = col("_old").isNotNull()
    has_authority = col("ssa_num").isNotNull()
    change_kind = (
        when(has_authority & ~had_authority, "gained")
        .when(had_authority & ~has_authority, "lost")
        .when(col("_old") != struct(*AUTHORITY_FIELDS), "reworded")
    )
    changes = enriched_df.select(
        *(name for name in published.columns if name not in AUTHORITY_FIELDS),
        change_kind.alias("change_kind"),
        col("_old.excl_description").alias("old_description"),
        col("excl_description").alias("new_description"),
    )
    # Materialize before publishing: existing DataFrames on a transactional table see its new rows.
    changes = materialize(
        changes.filter(col("change_kind").isNotNull()), "changes"
    ).frame
    publish_table(enriched_df.select(*published.columns), table, format, location)
    return changes

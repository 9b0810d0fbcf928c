"""Alerts on claims that were received before the exclusion covering them was published.

Feed records and claims arrive in any order, and a late-arriving older file can retract an alert. A
stream-stream join handles neither case, so both sides are stored, sorted by NPI. Each batch looks
up only its own NPIs and writes only the periods and alerts that changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    struct,
    to_date,
    zeroifnull,
)

from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.spans import SpanIndex, merge_spans
from rollwatch.plans.screening.claims import explode_claim_roles
from rollwatch.plans.screening.periods import build_exclusion_spans
from rollwatch.plans.snapshots import get_dated_records
from rollwatch.sources.workspace import materialize, short_lived_tables
from rollwatch.streaming.sink import BATCH_ID, MicroBatch, BatchTable, get_latest_rows

_ALERT_KEYS = ["claim_id", "claim_role"]
_SPAN_COLUMNS = ("npi", "span_start", "span_end")
_MOST_NUMBERS_IN_A_FILTER = 5000
_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class AlertTables:
    """State tables for published exclusion periods, claim roles and the alert changelog."""

    periods: BatchTable
    roles: BatchTable
    alerts: BatchTable


def union_streams(records: DataFrame, claims: DataFrame) -> DataFrame:
    """Union the feed record and claim streams so they share one checkpoint and writer."""
    return records.unionByName(claims, allowMissingColumns=True)


def get_active_alerts(changelog_df: DataFrame) -> DataFrame:
    """Return the latest row for each alert, excluding retractions (``days_unknown <= 0``)."""
    return get_latest_rows(changelog_df, _ALERT_KEYS).filter(col("days_unknown") > 0)


def update_alerts(batch: MicroBatch, tables: AlertTables) -> None:
    """Update the state tables from a micro-batch of ``union_streams``.

    New claims are screened against the exclusion periods of their NPIs. Earlier claims are
    rescreened only for NPIs whose periods changed in this batch.
    """
    with short_lived_tables(batch.rows.sparkSession):
        roles_df = _extract_claim_roles(batch)
        periods_df = _extract_periods(batch)
        new_roles_df = _write_sorted(batch, roles_df, tables.roles, "claim_id")
        npi_filter = NpiFilter(
            new_roles_df.select("npi").union(periods_df.select("npi"))
        )
        known_periods_df = npi_filter.apply(
            tables.periods.before(batch, periods_df.schema)
        )
        period_updates_df = _find_newly_published_periods(
            batch, periods_df, known_periods_df
        )
        new_periods_df = _write_sorted(
            batch, period_updates_df, tables.periods, "span_start"
        )

        affected_roles_df = NpiFilter(new_periods_df).apply(
            tables.roles.before(batch, roles_df.schema)
        )
        index = SpanIndex(
            known_periods_df.union(new_periods_df).drop(BATCH_ID), ["npi"]
        )
        screened_df = _compute_verdicts(new_roles_df.union(affected_roles_df), index)
        active_alerts_df = get_active_alerts(
            npi_filter.apply(tables.alerts.before(batch, screened_df.schema))
        )
        tables.alerts.write(
            batch,
            _compute_alert_changes(screened_df, active_alerts_df).sortWithinPartitions(
                "npi"
            ),
        )


class NpiFilter:
    """Filters DataFrames to the NPIs in ``rows``, which must all be usable.

    Up to a few thousand NPIs are pushed down as an IN predicate, so the scan can skip row groups.
    Larger sets would match nearly every row group anyway, so they use a semi join.
    """

    def __init__(self, rows: DataFrame):
        self._numbers = materialize(rows.select("npi").distinct(), "batch_numbers")
        self._first = self._numbers.frame.take(_MOST_NUMBERS_IN_A_FILTER + 1)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with a matching NPI."""
        if len(self._first) <= _MOST_NUMBERS_IN_A_FILTER:
            in_list = ", ".join(f"'{npi}'" for (npi,) in self._first)
            return df.filter(f"npi IN ({in_list})" if in_list else "false")
        npis_df = self._numbers.frame
        byte_size = self._numbers.byte_size
        return lookup_join(df, npis_df, ["npi"], "left_semi", byte_size=byte_size)


def _extract_claim_roles(batch: MicroBatch) -> DataFrame:
    received_day = to_date("received_at").alias("received_day")
    dated_claims_df = batch.rows.filter(isnotnull("service_date"))
    return explode_claim_roles(dated_claims_df, "service_date", received_day).filter(
        is_usable_npi("npi")
    )


def _extract_periods(batch: MicroBatch) -> DataFrame:
    spans_df = build_exclusion_spans(
        get_dated_records(batch.rows), col("snapshot_date").alias("published_on")
    )
    merged_df = merge_spans(spans_df, ["npi", "published_on"])
    periods_df = merged_df.groupBy(*_SPAN_COLUMNS).agg(
        F.min("published_on").alias("published_on")
    )
    return materialize(periods_df, "batch_periods").frame


def _find_newly_published_periods(
    batch: MicroBatch, periods: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Return periods that are new or have an earlier publication date than the stored one."""
    combined_df = known_df.unionByName(periods.withColumn(BATCH_ID, lit(batch.number)))
    earliest_df = combined_df.groupBy(*_SPAN_COLUMNS).agg(
        F.min(struct("published_on", BATCH_ID)).alias("first")
    )
    is_current_batch = col("first")[BATCH_ID] == batch.number
    return earliest_df.filter(is_current_batch).select(
        *_SPAN_COLUMNS, "first.published_on"
    )


def _write_sorted(
    batch: MicroBatch, rows: DataFrame, table: BatchTable, secondary_key: str
) -> DataFrame:
    """Write ``rows`` sorted by NPI and read them back.

    Sorting by ``secondary_key`` as well lets the rows of a skewed NPI spread across several tasks.
    """
    writer = rows.orderBy("npi", secondary_key).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    table.write_partition(writer, batch.number)
    return table.written_by(batch, rows.schema)


def _compute_verdicts(roles_df: DataFrame, index: SpanIndex) -> DataFrame:
    """Return each excluded role's earliest publication date, whether before or after receipt."""
    return (
        index.lookup(roles_df, "service_date")
        .groupBy(*_ALERT_KEYS, "npi", "received_day")
        .agg(F.min("published_on").alias("published_on"))
        .withColumn("days_unknown", datediff("published_on", "received_day"))
        .drop("received_day")
    )


def _compute_alert_changes(
    screened_df: DataFrame, active_alerts_df: DataFrame
) -> DataFrame:
    """Return the screening results that create, update or retract an alert."""
    previous_df = active_alerts_df.select(
        *_ALERT_KEYS, col("days_unknown").alias("days_before")
    )
    has_changed = greatest("days_unknown", lit(0)) != zeroifnull("days_before")
    return (
        screened_df.join(previous_df, _ALERT_KEYS, "left")
        .filter(has_changed)
        .drop("days_before")
    )

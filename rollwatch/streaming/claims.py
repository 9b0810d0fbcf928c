"""Screen streaming claims against a static exclusion list.

A claim can be redelivered at any time, but always with the same ``received_at``. Each batch is
therefore deduplicated only against stored claims in its own received months and claim ID range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, month, sort_array, to_date, year

from rollwatch.operators.spans import SpanIndex
from rollwatch.plans.screening.claims import (
    find_excluded_roles,
    exposure_aggregates,
    flag_claims,
)
from rollwatch.sources.workspace import materialize
from rollwatch.streaming.sink import MicroBatch, BatchTable

ALERT_COLUMNS = ("claim_id", "claim_roles", "received_at", "paid_amount")
_MONTH_COLUMN = "received_month"


def raise_alerts(batch: MicroBatch, periods: SpanIndex, alerts: BatchTable) -> None:
    """Write one alert for each claim in the batch with an excluded role and no existing alert."""
    matches_df = (
        find_excluded_roles(batch.rows, periods, "received_at", "paid_amount")
        .groupBy("claim_id", "received_at", "paid_amount")
        .agg(sort_array(collect_set("claim_role")).alias("claim_roles"))
        .select(*ALERT_COLUMNS, _received_month())
    )
    alerts.write(
        batch,
        _drop_seen_claims(alerts, matches_df, batch).sortWithinPartitions(
            _MONTH_COLUMN, "claim_id"
        ),
    )


def add_daily_exposure(
    batch: MicroBatch, periods: SpanIndex, counted: BatchTable, totals: BatchTable
) -> None:
    """Add the batch's new claims to the daily ``totals`` and record their IDs in ``counted``."""
    flagged_df = flag_claims(batch.rows, periods, ["received_at", "paid_amount"])
    new_claims = materialize(
        _drop_seen_claims(counted, flagged_df, batch), "new_claims"
    )
    by_day = new_claims.frame.groupBy(to_date("received_at").alias("received_day"))
    daily_df = by_day.agg(*exposure_aggregates())
    aggregates = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in daily_df.dtypes[1:]
    ]
    totals.accumulate(batch, daily_df, ["received_day"], aggregates)
    claim_ids_df = new_claims.frame.select("claim_id", _received_month())
    counted.write_partition(claim_ids_df.write.partitionBy(_MONTH_COLUMN), batch.number)
    new_claims.discard()


def _received_month() -> Column:
    return (year("received_at") * 100 + month("received_at")).alias(_MONTH_COLUMN)


def _drop_seen_claims(
    table: BatchTable, claims_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    if batch.number == 0:
        return claims_df
    incoming_df = batch.rows.select("claim_id", _received_month())
    bounds_df = incoming_df.agg(
        collect_set(_MONTH_COLUMN), F.min("claim_id"), F.max("claim_id")
    )
    months, min_id, max_id = bounds_df.first()
    is_candidate = col(_MONTH_COLUMN).isin(months) & col("claim_id").between(
        min_id, max_id
    )
    seen_df = table.before(batch, incoming_df.schema).filter(is_candidate)
    return claims_df.join(seen_df, "claim_id", "left_anti")

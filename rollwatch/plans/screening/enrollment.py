"""Find enrollments that overlap an exclusion or start suspiciously soon after one.

Many providers and many records can share an NPI or address. To avoid a many-to-many join, both
jobs aggregate the exclusion list into a timeline per key and run point-in-time lookups against it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from rollwatch.functions.identity import ADDRESS_KEY_COLUMNS
from rollwatch.functions.rows import explode_rows
from rollwatch.functions.text import folded
from rollwatch.functions.windows import preceding_sum
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.spans import SpanIndex, merge_spans
from rollwatch.plans.screening.periods import build_exclusion_spans
from rollwatch.plans.snapshots import get_rows_with_address

_PLACE_AND_NAME_COLUMNS = (*ADDRESS_KEY_COLUMNS, "name")


def count_days_enrolled_while_excluded(
    exclusions: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count the days each provider was both enrolled and excluded, through the snapshot date.

    The count is the NPI's cumulative excluded days through the last day of enrollment, minus
    those before the first.
    """
    timeline = SpanIndex(_compute_cumulative_excluded_days(exclusions), ["npi"])
    final_day = coalesce("left_on", lit("9999-12-31").cast("date")).alias("final_day")
    enrollments = providers.select("provider_id", "npi", "enrolled_on", final_day)

    def count_excluded_days_before(day: Column) -> Column:
        days_into_period = datediff(least(day, "period_end"), "period_start")
        return col("earlier_days") + greatest(days_into_period, lit(0))

    enrolled_on = col("enrolled_on")
    first_day = when(
        enrolled_on < col("period_end"), greatest(enrolled_on, "period_start")
    )
    enrollment_baselines = timeline.lookup(enrollments, "enrolled_on").select(
        *enrollments.columns,
        first_day.otherwise(col("span_end")).alias("first_day"),
        count_excluded_days_before(enrolled_on).alias("days_outside"),
    )
    overlaps = timeline.lookup(enrollment_baselines, "final_day").select(
        "provider_id",
        "npi",
        "first_day",
        least("final_day", date_sub("period_end", 1)).alias("last_day"),
        (
            count_excluded_days_before(date_add("final_day", 1)) - col("days_outside")
        ).alias("day_count"),
    )
    return overlaps.filter(col("day_count") > 0)


def find_successor_businesses(
    exclusions: DataFrame, providers: DataFrame, within_days: int = 365
) -> DataFrame:
    """Find businesses that enrolled at the address of a recently excluded business with another name.

    Enrollment must be at most ``within_days`` days after the exclusion. Each result includes the
    latest such exclusion and the number of distinct predecessor names.
    """
    excluded_businesses = coerce_dates(
        _select_businesses(exclusions, "record_id", "excldate"), ["excldate"]
    )
    recency_spans = excluded_businesses.withColumns(
        {
            "span_start": col("excldate"),
            "span_end": date_add("excldate", within_days + 1),
        }
    )
    name_index = SpanIndex(
        merge_spans(recency_spans, _PLACE_AND_NAME_COLUMNS), _PLACE_AND_NAME_COLUMNS
    )
    address_index = SpanIndex(
        _build_address_timeline(excluded_businesses, name_index.spans),
        ADDRESS_KEY_COLUMNS,
    )

    enrolled_businesses = _select_businesses(providers, "provider_id", "enrolled_on")
    is_same_name = col("latest.name") == col("name")
    predecessor = when(is_same_name, col("latest_other")).otherwise(col("latest"))
    candidates = address_index.lookup(enrolled_businesses, "enrolled_on").select(
        *enrolled_businesses.columns,
        "name_count",
        predecessor["record_id"].alias("record_id"),
        datediff("enrolled_on", predecessor["excldate"]).alias("days_after"),
    )
    successors = candidates.filter(col("days_after") <= within_days)
    predecessor_count = col("name_count") - isnotnull("span_start").cast("int")
    return name_index.lookup(successors, "enrolled_on", "left").select(
        "provider_id",
        "record_id",
        "days_after",
        predecessor_count.alias("predecessor_count"),
    )


def _compute_cumulative_excluded_days(exclusions: DataFrame) -> DataFrame:
    """Return each period with the total excluded days before it and a span up to the next period."""
    spans = build_exclusion_spans(exclusions, "snapshot_date").withColumn(
        "span_end", least("span_end", date_add("snapshot_date", 1))
    )
    start = col("span_start")
    end = col("span_end")
    npi_window = Window.partitionBy("npi").orderBy(start)
    return merge_spans(spans, ["npi"]).select(
        "npi",
        start.alias("period_start"),
        end.alias("period_end"),
        preceding_sum(datediff(end, start), npi_window).alias("earlier_days"),
        when(row_number().over(npi_window) > 1, start).alias("span_start"),
        lead(start).over(npi_window).alias("span_end"),
    )


def _select_businesses(df: DataFrame, *columns: str) -> DataFrame:
    businesses = get_rows_with_address(df.filter(trim("busname") != ""))
    return businesses.select(
        *ADDRESS_KEY_COLUMNS, folded("busname").alias("name"), *columns
    )


def _build_address_timeline(
    excluded_businesses: DataFrame, name_spans: DataFrame
) -> DataFrame:
    """Build date spans per address with the count of recently excluded names and the latest exclusions.

    ``latest`` is the most recent exclusion, and ``latest_other`` the most recent under another name.
    The window input has at most three rows per address and day: a name count delta and two exclusions.
    """
    boundary_events = explode_rows(
        {"day": col("span_start"), "change": lit(1)},
        {"day": col("span_end"), "change": lit(-1)},
    )
    name_count_deltas = (
        name_spans.select(*ADDRESS_KEY_COLUMNS, boundary_events)
        .groupBy(*ADDRESS_KEY_COLUMNS, "day")
        .agg(F.sum("change").alias("change"))
    )
    daily_window = Window.partitionBy(*ADDRESS_KEY_COLUMNS, "excldate").orderBy(
        "record_id"
    )
    exclusion = struct("record_id", "excldate", "name").alias("exclusion")
    candidates = (
        excluded_businesses.filter(isnotnull("excldate"))
        .groupBy(*_PLACE_AND_NAME_COLUMNS, "excldate")
        .agg(F.min("record_id").alias("record_id"))
        .withColumn("place_in_day", row_number().over(daily_window))
        .filter(col("place_in_day") <= 2)
        .select(*ADDRESS_KEY_COLUMNS, col("excldate").alias("day"), exclusion)
    )
    address_window = Window.partitionBy(*ADDRESS_KEY_COLUMNS).orderBy(
        "day", desc("exclusion")
    )
    cumulative_window = address_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_latest = lag("latest").over(address_window)
    return (
        name_count_deltas.unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "latest", last("exclusion", ignorenulls=True).over(cumulative_window)
        )
        .withColumn(
            "displaced",
            when(previous_latest["name"] != col("latest.name"), previous_latest),
        )
        .select(
            *ADDRESS_KEY_COLUMNS,
            "latest",
            last("displaced", ignorenulls=True)
            .over(cumulative_window)
            .alias("latest_other"),
            F.sum("change").over(cumulative_window).alias("name_count"),
            col("day").alias("span_start"),
            lead("day").over(address_window).alias("span_end"),
        )
        .filter((col("name_count") > 0) & (col("span_start") < col("span_end")))
    )

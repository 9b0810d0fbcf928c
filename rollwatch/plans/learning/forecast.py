"""Forecast new exclusions per provider category as level * growth * seasonality.

Months are indexed relative to the snapshot month, which is 0. A forecast covers the twelve
months starting at its *origin*, and uses only data from earlier months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    broadcast,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    months_between,
    pmod,
    posexplode,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from rollwatch.functions.dates import parse_feed_date
from rollwatch.sources.workspace import materialize

_MONTHS_PER_YEAR = 12
_FORECAST_ORIGINS = [-_MONTHS_PER_YEAR, 0]

# Exponential decay per model component: the weight of a year relative to the following year.
_LEVEL_DECAY = 0.5
_GROWTH_DECAY = 0.8
_SEASON_DECAY = 0.9
# Prior weights, in exclusions: category estimates shrink toward the pooled estimate, and the
# pooled estimate shrinks toward a neutral prior with no growth or seasonality.
_POOLED_WEIGHT = 1000.0
_NEUTRAL_WEIGHT = 24.0


def forecast_monthly_counts(exclusions: DataFrame) -> DataFrame:
    """Forecast the next twelve months and backtest the previous twelve for each category.

    Backtest rows include ``actual_count``, so that forecast accuracy can be evaluated.
    Categories with no exclusion older than a year are omitted.
    """
    month_offset = months_between(
        trunc(parse_feed_date("excldate"), "month"), "list_month"
    ).cast("int")
    counts = materialize(
        exclusions.withColumn("list_month", trunc("snapshot_date", "month"))
        .groupBy("category", "list_month", month_offset.alias("month"))
        .count()
        .withColumn("first_month", F.min("month").over(Window.partitionBy("category")))
        .filter(isnotnull("month") & (col("first_month") < min(_FORECAST_ORIGINS))),
        "monthly_counts",
    ).frame
    actuals = counts.select("category", "month", "count")
    return (
        _compute_forecasts(_aggregate_history(counts))
        .join(actuals, ["category", "month"], "left")
        .select(
            "category",
            add_months("list_month", "month").alias("month_start"),
            when(col("month") < 0, zeroifnull("count")).alias("actual_count"),
            "forecast_count",
        )
    )


def _aggregate_history(counts: DataFrame) -> DataFrame:
    """Compute the exponentially weighted sums used to fit the model, per origin and category."""
    years_back = floor((col("origin") - 1 - col("month")) / _MONTHS_PER_YEAR)
    full_years = floor((col("origin") - col("first_month")) / _MONTHS_PER_YEAR)

    def sum_with_decay(decay: float, age: Column, condition: Column) -> Column:
        return F.sum(when(condition, col("count") * F.pow(decay, age)).otherwise(0.0))

    # A partial first year would inflate growth, so use it only if there is no other history.
    is_usable = years_back < greatest(full_years, lit(1))
    seasonal_sums = [
        sum_with_decay(
            _SEASON_DECAY,
            years_back,
            is_usable & (pmod("month", _MONTHS_PER_YEAR) == month_index),
        )
        for month_index in range(_MONTHS_PER_YEAR)
    ]
    return (
        counts.withColumn("origin", explode(lit(_FORECAST_ORIGINS)))
        .filter(col("month") < col("origin"))
        .groupBy("origin", "category", "list_month")
        .agg(
            greatest(F.max(full_years), lit(1)).alias("years"),
            sum_with_decay(_LEVEL_DECAY, years_back, is_usable).alias("level"),
            sum_with_decay(
                _GROWTH_DECAY, years_back, years_back < full_years - 1
            ).alias("later"),
            sum_with_decay(
                _GROWTH_DECAY, years_back - 1, is_usable & (years_back > 0)
            ).alias("earlier"),
            array(*seasonal_sums).alias("seasons"),
            sum_with_decay(_SEASON_DECAY, years_back, is_usable).alias("all_seasons"),
        )
    )


def _compute_forecasts(history_stats: DataFrame) -> DataFrame:
    def smooth_ratio(
        numerator: Column, denominator: Column, prior: Column | float, weight: float
    ) -> Column:
        return (numerator + prior * weight) / (denominator + weight)

    pooled_seasonality = [
        smooth_ratio(
            F.sum(get("seasons", month_index)),
            F.sum("all_seasons"),
            1 / _MONTHS_PER_YEAR,
            _NEUTRAL_WEIGHT,
        )
        for month_index in range(_MONTHS_PER_YEAR)
    ]
    pooled_estimates = history_stats.groupBy("origin").agg(
        smooth_ratio(F.sum("later"), F.sum("earlier"), 1.0, _NEUTRAL_WEIGHT).alias(
            "pooled_growth"
        ),
        array(*pooled_seasonality).alias("pooled_seasons"),
    )
    growth = smooth_ratio(
        col("later"), col("earlier"), col("pooled_growth"), _POOLED_WEIGHT
    )
    # The weighted sum of a series with this constant growth rate whose latest year equals 1.
    level_normalizer = aggregate(
        sequence(lit(0), col("years") - 1),
        lit(0.0),
        lambda acc, age: acc + F.pow(_LEVEL_DECAY / growth, age),
    )
    seasonality = smooth_ratio(
        get("seasons", "slot"), col("all_seasons"), col("pooled"), _POOLED_WEIGHT
    )
    return (
        history_stats.join(broadcast(pooled_estimates), "origin")
        .withColumn("coming_year", col("level") / level_normalizer * growth)
        .select("*", posexplode("pooled_seasons").alias("slot", "pooled"))
        .select(
            "category",
            "list_month",
            (col("origin") + col("slot")).alias("month"),
            (col("coming_year") * seasonality).alias("forecast_count"),
        )
    )

"""Exact ranks and quantiles computed from value counts, avoiding a single-task sort of all rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2, signum, when

from rollwatch.functions.windows import preceding_sum
from rollwatch.operators.joins import lookup_join

_BANDS_PER_DOUBLING = 256


def with_overall_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``value_col``.

    Values must be non-null. Distinct values are ranked within logarithmic bands about 0.25% wide,
    then offset by the row count of all higher bands. Only the band totals go through a single
    task, and even 38-digit values produce at most 65,000 bands. ``df`` is read more than once.
    """
    band = floor(signum(value_col) * log2(1 + F.abs(value_col)) * _BANDS_PER_DOUBLING)
    value_counts = (
        df.groupBy(value_col).agg(count("*").alias("ties")).withColumn("band", band)
    )
    band_counts = value_counts.groupBy("band").agg(F.sum("ties").alias("ties"))
    band_offsets = band_counts.select(
        "band", preceding_sum("ties", Window.orderBy(desc("band"))).alias("above")
    )
    offset_in_band = preceding_sum(
        "ties", Window.partitionBy("band").orderBy(desc(value_col))
    )
    ranks = value_counts.join(broadcast(band_offsets), "band").select(
        value_col, (col("above") + offset_in_band + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, [value_col])


def compute_quantiles_from_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named ``quantiles`` per key.

    Quantile q is the value at position ceil(q * count). Intended for low-cardinality values,
    such as day counts, because the window processes one row per distinct value.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("ties"))
    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "position": F.sum("ties").over(window.orderBy(value_col)),
            "total": F.sum("ties").over(window),
        }
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_quantile = col("position") * q.denominator >= col("total") * q.numerator
        return F.min(when(reaches_quantile, col(value_col)))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("ties").alias("count"),
        (F.sum(col(value_col) * col("ties")) / F.sum("ties")).alias("mean"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
    )

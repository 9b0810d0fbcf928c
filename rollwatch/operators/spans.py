"""Interval merging and point-in-time lookups for keyed date spans.

A span is the half-open interval [``span_start``, ``span_end``); a null end means open-ended.
Spans are aggregated to one row per key and day before windowing, so even for a skewed key with
a third of all rows, the window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from rollwatch.functions.windows import preceding_max
from rollwatch.operators.bloom import (
    get_bloom_filter_bytes,
    write_bloom_filter,
    with_might_contain,
)
from rollwatch.operators.joins import fits_broadcast, lookup_join
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.workspace import materialize, create_scratch_table

_OPEN_END_DAY = 2**31 - 1
_MAX_SPANS_TO_SCAN = 32


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key; ``span_count`` is the number merged into each.

    Empty spans and spans with a null start are dropped.
    """
    spans_by_start = (
        _with_end_day(spans)
        .groupBy(*keys, "span_start")
        .agg(F.max("end_day").alias("end_day"), count("*").alias("span_count"))
    )
    window = Window.partitionBy(*keys).orderBy("span_start")
    continues_previous = unix_date("span_start") <= preceding_max("end_day", window)
    island_start = when(continues_previous, None).otherwise(col("span_start"))
    return (
        spans_by_start.withColumn("opening", island_start)
        .withColumn("span_start", F.max("opening").over(window))
        .groupBy(*keys, "span_start")
        .agg(_to_span_end(F.max("end_day")), F.sum("span_count").alias("span_count"))
    )


def resolve_span_overlaps(
    spans: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Trim overlapping spans per key so that each day belongs to the span that started first.

    Ties on start date are broken by the smallest ``value_cols``. Returns non-overlapping spans
    with the keys, the ``value_cols`` and the original start date as ``since``.
    """
    remaining = (
        _with_end_day(spans)
        .groupBy(*keys, col("span_start").alias("since"), "end_day")
        .agg(F.min(struct(*value_cols)).alias("winner"))
        .withColumn("start_day", unix_date("since"))
    )
    # Resolve overlaps within each start date first, so few spans reach the per-key window.
    for partition_cols in ([*keys, "since"], keys):
        precedence_window = Window.partitionBy(*partition_cols).orderBy(
            "since", "winner"
        )
        previous_max_end = preceding_max("end_day", precedence_window)
        remaining = remaining.withColumn(
            "start_day", greatest("start_day", previous_max_end)
        )
        remaining = remaining.filter(col("start_day") < col("end_day"))
    span_start = date_from_unix_date("start_day").alias("span_start")
    return remaining.select(
        *keys, "winner.*", "since", span_start, _to_span_end(col("end_day"))
    )


class SpanIndex:
    """Spans materialized once for point-in-time joins against many rows.

    A null start means no lower bound. If every key has only a few spans, each row is compared
    with all spans for its key. Otherwise the spans are bucketed by calendar year, and each row
    is compared only with those in its year: at most 366 if they do not overlap.

    When the spans are too large to broadcast, a Bloom filter of their keys usually still fits.
    It drops rows that cannot match before the shuffle.
    """

    def __init__(self, spans: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        spans_with_counts = spans.withColumn(
            "_spans", count("*").over(Window.partitionBy(*keys))
        )
        self._filed = materialize(spans_with_counts, "spans")
        self._years = None
        self.spans = self._filed.frame.drop("_spans")
        if not self._filed.frame.filter(col("_spans") > _MAX_SPANS_TO_SCAN).isEmpty():
            self._file_by_year()

    @property
    def fits_broadcast(self) -> bool:
        """Whether the index is small enough to broadcast, so lookups avoid a shuffle."""
        return fits_broadcast(self.spans.sparkSession, self._filed.byte_size)

    def lookup(self, df: DataFrame, date_col: str, how: str = "inner") -> DataFrame:
        """Join ``df`` by key to the spans that contain the date in ``date_col``."""
        has_started = isnull("span_start") | (col("span_start") <= col(date_col))
        has_not_ended = isnull("span_end") | (col(date_col) < col("span_end"))
        contains_date = isnotnull(date_col) & has_started & has_not_ended
        join_keys = self._keys
        spans = self._filed
        year_bounds = self._years
        if how == "inner" and not self.fits_broadcast:
            df = self._without_strangers(df)
        if year_bounds:
            df = lookup_join(
                df, year_bounds.frame, join_keys, how, byte_size=year_bounds.byte_size
            )
            clamped_year = least(greatest(year(date_col), "_first_year"), "_last_year")
            df = df.withColumn("_year", clamped_year).drop("_first_year", "_last_year")
            join_keys = [*join_keys, "_year"]
        joined = lookup_join(
            df,
            spans.frame,
            join_keys,
            how,
            condition=contains_date,
            byte_size=spans.byte_size,
        )
        return joined.drop("_spans", "_year")

    def _without_strangers(self, df: DataFrame) -> DataFrame:
        if not fits_broadcast(
            df.sparkSession, get_bloom_filter_bytes(self._key_filter)
        ):
            return df
        hashed = df.withColumn("_key", xxhash64(*self._keys))
        flagged = with_might_contain(hashed, "_key", self._key_filter, "_may_match")
        return flagged.filter("_may_match").drop("_key", "_may_match")

    @cached_property
    def _key_filter(self) -> StoredTable:
        table = create_scratch_table(self.spans.sparkSession, "span_keys")
        write_bloom_filter(
            self.spans.select(xxhash64(*self._keys).alias("_key")), "_key", table
        )
        return table

    def _file_by_year(self) -> None:
        # Unbounded spans are bucketed only between their key's earliest and latest dates.
        # Lookups outside that range are clamped to the first or last year.
        start_year = year("span_start")
        end_year = year("span_end")
        year_bounds = self.spans.groupBy(*self._keys).agg(
            F.min(coalesce(start_year, end_year)).alias("_first_year"),
            F.max(coalesce(end_year, start_year)).alias("_last_year"),
        )
        self._years = materialize(
            year_bounds.na.fill(0, ["_first_year", "_last_year"]), "span_years"
        )
        covered_years = sequence(
            coalesce(start_year, "_first_year"), coalesce(end_year, "_last_year")
        )
        spans_with_bounds = self.spans.join(self._years.frame, self._keys)
        spans_by_year = spans_with_bounds.withColumn("_year", explode(covered_years))
        self._filed = materialize(
            spans_by_year.drop("_first_year", "_last_year"), "spans_by_year"
        )


def _with_end_day(spans: DataFrame) -> DataFrame:
    spans_with_end = spans.withColumn(
        "end_day", coalesce(unix_date("span_end"), lit(_OPEN_END_DAY))
    )
    return spans_with_end.filter(unix_date("span_start") < col("end_day"))


def _to_span_end(end_day: Column) -> Column:
    return date_from_unix_date(nullif(end_day, lit(_OPEN_END_DAY))).alias("span_end")

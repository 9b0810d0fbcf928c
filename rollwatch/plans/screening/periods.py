"""Derive exclusion periods per NPI from an exclusion list."""

from pyspark.sql import Column, DataFrame

from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.rows import explode_rows
from rollwatch.operators.spans import SpanIndex, merge_spans


def exclusion_span() -> Column:
    """Parse a record's exclusion and reinstatement dates into ``span_start`` and ``span_end``."""
    # Emit the dates from a generator so they are parsed once, regardless of downstream filters.
    return explode_rows(
        {
            "span_start": parse_feed_date("excldate"),
            "span_end": parse_feed_date("reindate"),
        }
    )


def build_exclusion_spans(exclusions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return a span from exclusion to reinstatement for each record with a usable NPI.

    Waivers do not shorten a span because they apply to only one state or program.
    """
    return exclusions.filter(is_usable_npi("npi")).select(
        "npi", *columns, exclusion_span()
    )


def build_exclusion_index(exclusions: DataFrame) -> SpanIndex:
    """Build an index that maps an NPI and date to one exclusion period, or none if not excluded."""
    return SpanIndex(
        merge_spans(build_exclusion_spans(exclusions), ["npi"]).drop("span_count"),
        ["npi"],
    )

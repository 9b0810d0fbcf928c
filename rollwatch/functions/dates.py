"""Parsing of ``yyyyMMdd`` dates in feed values and file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, substring, when

from rollwatch.functions.text import as_column

EIGHT_DIGITS = r"\A[0-9]{8}\z"

# Inclusive bounds for feed dates, matching the range of a 64-bit nanosecond
# timestamp. Placeholders such as 00000000 and 99991231 are out of range.
MIN_FEED_DATE = "16770922"
MAX_FEED_DATE = "22620411"


def parse_feed_date(text: Column | str) -> Column:
    """Parse a feed date; return null if it is blank, malformed, invalid or out of range."""
    return _parse_date_in_range(as_column(text), MIN_FEED_DATE, MAX_FEED_DATE)


def parse_filename_date(filename: Column | str) -> Column:
    """Parse the date from a ``yyyyMMdd.csv`` suffix; return null if it is missing or invalid."""
    digits = substring(filename, -len("yyyyMMdd.csv"), len("yyyyMMdd"))
    return when(
        as_column(filename).endswith(".csv"),
        _parse_date_in_range(digits, "00010101", "99991231"),
    )


def date_literal(day: date | None) -> Column:
    """Return a date literal, avoiding the time zone and Julian calendar conversions of ``lit``."""
    return lit(day and day.isoformat()).cast("date")


def _parse_date_in_range(text: Column, min_date: str, max_date: str) -> Column:
    # Casting an ISO string is faster than parsing by pattern and is independent of the time zone.
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        text.between(min_date, max_date) & text.rlike(EIGHT_DIGITS),
        iso_date.try_cast("date"),
    )

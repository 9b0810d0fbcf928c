"""Aggregates over the preceding rows of an ordered window."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull


def preceding_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of ``value`` over all preceding rows, or 0 for the first row."""
    return zeroifnull(F.sum(value).over(_preceding_rows_window(window)))


def preceding_max(value: Column | str, window: WindowSpec) -> Column:
    """Return the maximum ``value`` over all preceding rows, or null for the first row."""
    return F.max(value).over(_preceding_rows_window(window))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

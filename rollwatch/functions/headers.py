"""Normalization of raw header names into column names.

Names are lowercased, spaces are replaced with underscores, and all characters except Unicode
letters, Unicode numbers and underscores are removed. Nothing is trimmed or collapsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lower,
    regexp_replace,
    transform,
    translate,
    when,
)


def clean_name(raw_name: str) -> str:
    """Normalize a single column name from a DataFrame's schema."""
    valid_chars = (char for char in raw_name.lower() if char.isalnum() or char in " _")
    return "".join(valid_chars).replace(" ", "_")


def clean_names(raw_names: Column | str) -> Column:
    """Normalize each header name in an array column."""
    return transform(
        raw_names,
        lambda name: regexp_replace(
            translate(lower(name), " ", "_"), r"[^\p{L}\p{N}_]+", ""
        ),
    )


def disambiguate_names(names: Column | str, reserved: Sequence[str] = ()) -> Column:
    """Make normalized names unique, for tables that must preserve every column.

    Empty, duplicate and ``reserved`` names get a ``-<position>`` suffix, which cannot occur
    in a normalized name.
    """

    def make_unique(name: Column, index: Column) -> Column:
        position = index + 1
        is_usable = (array_position(names, name) == position) & ~name.isin(
            "", *reserved
        )
        return when(is_usable, name).otherwise(concat_ws("-", name, position))

    return transform(names, make_unique)

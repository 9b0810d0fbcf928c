"""String normalization helpers for comparing names and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    trim,
    upper,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def folded(text: Column | str) -> Column:
    """Trim and uppercase the text, preserving accents and punctuation."""
    return upper(trim(text))


def keep_alphanumeric(text: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, preserving case."""
    return regexp_replace(text, "[^A-Za-z0-9]+", "")


def normalize_text(text: Column | str) -> Column:
    """Uppercase the text and remove everything except ASCII letters and digits."""
    return keep_alphanumeric(upper(text))


def blank_as_null(text: Column | str) -> Column:
    """Replace empty strings with null so that two blanks never compare as equal."""
    return nullif(text, lit(""))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))

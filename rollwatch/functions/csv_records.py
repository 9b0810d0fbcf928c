"""Strict (RFC 4180) and lenient parsing of a column with one CSV record per row.

``from_csv`` requires a fixed schema and silently repairs malformed quoting. Validating raw
lines requires accepting any number of fields and explicitly rejecting malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from rollwatch.functions.text import as_column, count_occurrences

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_LENIENT_FIELD = r'(?:"([^"]*+(?:""[^"]*+)*+)"|(?!"))([^,]*+)'
_LENIENT_RECORD = rf"\A{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+\z"


def is_well_quoted(record: Column) -> Column:
    """Check that each field has no quotes or newlines, or is quoted with inner quotes doubled."""
    return record.rlike(_RECORD)


def field_count(record: Column | str) -> Column:
    """Return the number of fields in a record, or null if its quoting is malformed."""
    record = as_column(record)
    outside_quotes = regexp_replace(record, '"[^"]*+"', "")
    delimiter_count = when(
        _has_no_quotes_or_newlines(record), count_occurrences(record, ",")
    )
    return (
        delimiter_count.when(
            is_well_quoted(record), count_occurrences(outside_quotes, ",")
        )
        + 1
    )


def split_record(record: Column | str) -> Column:
    """Split a record into its exact string values; return null if its quoting is malformed."""
    record = as_column(record)
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    values = when(_has_no_quotes_or_newlines(record), split(record, ","))
    return values.when(is_well_quoted(record), transform(fields, _unquote))


def split_record_lenient(record: Column | str) -> Column:
    """Split a record, tolerating unescaped quotes; return null only for an unterminated quote.

    Only a field's first character can open a quoted section, and any text after that section is
    appended to it. Other quotes and newlines are literal, so ``"A "B" C"`` parses to ``A B" C"``.
    """
    record = as_column(record)
    quoted_parts, suffixes = (
        regexp_extract_all(concat(lit(","), record), lit(f",{_LENIENT_FIELD}"), group)
        for group in (1, 2)
    )
    values = zip_with(
        quoted_parts,
        suffixes,
        lambda part, suffix: concat(_unescape_quotes(part), suffix),
    )
    return when(record.rlike(_LENIENT_RECORD), values)


def _has_no_quotes_or_newlines(record: Column) -> Column:
    return ~(record.contains('"') | record.contains("\r") | record.contains("\n"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), _unescape_quotes(inner)).otherwise(field)


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))

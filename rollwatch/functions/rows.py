"""Row-level expressions over multiple columns."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    when,
)


def concat_length_prefixed(columns: Sequence[str]) -> Column:
    """Concatenate string columns into a collision-free composite key; null if any is null.

    Each value is length-prefixed, so shifting text into an adjacent field changes the key.
    """
    colon = lit(":")
    parts = ((octet_length(name).cast("string"), colon, col(name)) for name in columns)
    return concat(*chain.from_iterable(parts))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an alphabetically sorted array of the names whose condition is true."""
    names = (when(conditions[name], name) for name in sorted(conditions))
    return array_compact(array(*names))


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into one row per mapping. All mappings must have the same columns."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline it.

    Spark inlines a computed column's expression into every filter that references it, and the
    number of inferred constraints doubles with each column the expression reads.
    """
    return explode(array(value))

"""In-memory row size estimates, used to decide whether a table can be broadcast."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from rollwatch.functions.text import quoted

# Each value occupies one word in its row; variable-length values add up to one word of padding.
_WORD_BYTES = 8
_HASH_TABLE_ENTRY_BYTES = 4 * _WORD_BYTES


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of each row in a join's hash table."""
    size_exprs = (
        _value_bytes_sql(quoted(field.name), field.dataType) for field in schema
    )
    return F.expr(" + ".join([f"{_HASH_TABLE_ENTRY_BYTES}L", *size_exprs]))


def estimate_fixed_row_bytes(schema: StructType) -> int:
    """Return a bound on ``estimate_row_bytes`` without scanning the data.

    Only valid for schemas made up of numeric and struct types.
    """
    dtypes = (field.dataType for field in schema)
    sizes = (
        (
            estimate_fixed_row_bytes(dtype)
            if isinstance(dtype, StructType)
            else _WORD_BYTES
        )
        for dtype in dtypes
    )
    return _HASH_TABLE_ENTRY_BYTES + sum(sizes)


def _value_bytes_sql(expr: str, dtype: DataType) -> str:
    match dtype:
        case StringType() | BinaryType():
            terms = [f"zeroifnull(octet_length({expr}))"]
        case StructType():
            terms = [
                _value_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in dtype
            ]
        case ArrayType():
            item_size_sql = _value_bytes_sql("item", dtype.elementType)
            terms = [
                f"zeroifnull(aggregate({expr}, 0L, (total, item) -> total + {item_size_sql}))"
            ]
        case MapType():
            element_types = {"map_keys": dtype.keyType, "map_values": dtype.valueType}
            terms = [
                _value_bytes_sql(f"{func}({expr})", ArrayType(element_types[func]))
                for func in element_types
            ]
        case DecimalType() if dtype.precision > 18:
            terms = [str(_WORD_BYTES)]
        case _:
            return str(_WORD_BYTES)
    return " + ".join([str(2 * _WORD_BYTES), *terms])

"""Parse small lookup tables that are maintained as blocks of delimited text."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, posexplode, split


def split_text_blocks(
    df: DataFrame, text_column: str, columns: Sequence[str], sep: str = "\t"
) -> DataFrame:
    """Explode ``text_column`` into one row per line, replacing it with ``line_no`` and ``columns``.

    There is no header handling, quoting or trimming. Missing fields are null, extra fields are
    ignored, and line numbers start at 0.
    """
    lines_df = df.select(
        "*", posexplode(split(text_column, "\n")).alias("line_no", "_line")
    )
    fields = split("_line", re.escape(sep))
    field_columns = [
        get(fields, position).alias(name) for position, name in enumerate(columns)
    ]
    return lines_df.drop(text_column).select("*", *field_columns).drop("_line")


def lookup_from_text(
    spark: SparkSession, text: str, columns: Sequence[str], sep: str = "\t"
) -> DataFrame:
    """Parse a block of delimited text into a DataFrame with the given column names."""
    text_df = spark.range(1, numPartitions=1).select(lit(text).alias("_block"))
    return split_text_blocks(text_df, "_block", columns, sep).drop("line_no")

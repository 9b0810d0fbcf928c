"""Projections that convert a raw snapshot to a typed table without filtering or shuffling rows."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollwatch.errors import SnapshotError
from rollwatch.feed import SNAPSHOT_DATE_COLUMN
from rollwatch.functions.dates import date_literal, parse_feed_date
from rollwatch.functions.headers import clean_name
from rollwatch.functions.text import keep_alphanumeric, quoted


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names; raise ``SnapshotError`` if any result is empty or duplicated."""
    names = [clean_name(raw) for raw in df.columns]
    name_counts = Counter(names)
    invalid_names = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid_names:
        raise SnapshotError(
            f"Column names that are empty or collide once cleaned: {invalid_names}"
        )
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged; raise ``SnapshotError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SnapshotError(f"Missing columns: {missing}")
    return df


def coerce_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``yyyyMMdd`` string columns with parsed dates; invalid values become null."""
    dates = {name: parse_feed_date(quoted(name)) for name in columns}
    return require_columns(df, columns).withColumns(dates)


def derive_key(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add the feed's alphanumeric key for a citation: ``1128(a)(1)`` becomes ``1128a1``."""
    return df.withColumn(output_column, keep_alphanumeric(quoted(input_column)))


def stamp_snapshot(df: DataFrame, snapshot_date: date | Column) -> DataFrame:
    """Add the snapshot date as a midnight ``timestamp_ntz``, so time zones cannot shift it."""
    date_expr = (
        date_literal(snapshot_date)
        if isinstance(snapshot_date, date)
        else snapshot_date
    )
    return df.withColumn(SNAPSHOT_DATE_COLUMN, date_expr.cast("timestamp_ntz"))


def union_by_name(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: Mapping[str, str]
) -> DataFrame:
    """Union ``dfs`` by name on the columns in ``schema``, filling missing columns with null."""
    union_df = spark.range(0).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    )
    for df in dfs:
        projected_df = df.select(
            *(quoted(name) for name in df.columns if name in schema)
        )
        union_df = union_df.unionByName(projected_df, allowMissingColumns=True)
    return union_df

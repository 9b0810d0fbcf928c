"""Loader and shared column expressions for the documents table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rollwatch.sources.files import literal_path

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a data folder, with whatever columns it has."""
    return spark.read.parquet(f"{literal_path(data_dir)}/documents.parquet")


def text_or_empty() -> Column:
    """Return ``text`` as a string, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``. Invalid UTF-8 becomes U+FFFD so Python can decode it."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    return documents.select(col("doc_id").cast("long"), text, *extra_cols)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def text_hash() -> Column:
    """Return a 64-bit hash of the text, aliased as ``text_hash``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def row_key(*extra_cols: Column) -> Column:
    """Build a join key ``key`` that matches a document even if its id is null or duplicated.

    Unlike plain columns, struct fields are compared with null-safe equality.
    """
    return struct("doc_id", text_hash(), *extra_cols).alias("key")


def first_row_per_group(
    df: DataFrame, group_col: str, *order_cols: Column | str
) -> DataFrame:
    """Return the first row of each group. Each task drops its other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)

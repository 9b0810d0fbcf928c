"""Value-level audits of feed records. Each pre-aggregates to check a distinct value only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lower,
    struct,
    when,
    zeroifnull,
)

from rollwatch.feed import DATE_FIELDS, FEED_FIELDS
from rollwatch.functions.dates import (
    EIGHT_DIGITS,
    MIN_FEED_DATE,
    MAX_FEED_DATE,
    parse_feed_date,
)
from rollwatch.functions.text import keep_alphanumeric


def count_values(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences (``uses``) of each ``value`` of each ``column_name`` per group."""
    unpivoted = df.unpivot(list(group_keys), list(columns), "column_name", "value")
    return unpivoted.groupBy(*group_keys, "column_name", "value").agg(
        count("*").alias("uses")
    )


def audit_dates(records: DataFrame) -> DataFrame:
    """Count parsed dates and parse failures by reason, per file and date column."""
    value = col("value")
    outcome = (
        when(value == "", "blank")
        .when(value == "00000000", "zeros")
        .when(~value.rlike(EIGHT_DIGITS), "bad_format")
        .when(~value.between(MIN_FEED_DATE, MAX_FEED_DATE), "out_of_range")
        .when(parse_feed_date(value).isNull(), "impossible")
        .otherwise("ok")
    )
    counts = count_values(records.na.fill(""), ["file_name"], DATE_FIELDS)
    return counts.groupBy("file_name", "column_name", outcome.alias("outcome")).agg(
        F.sum("uses").alias("value_count"),
        count("*").alias("distinct_count"),
        F.min(value).alias("least_value"),
        F.max(value).alias("greatest_value"),
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile missing values, padding, cardinality, maximum length and mode per file and field."""
    value = col("value")
    is_non_empty = value != ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    most_frequent = F.min(
        when(is_non_empty, struct((-col("uses")).alias("rarity"), value))
    )
    counts = count_values(records, ["file_name"], FEED_FIELDS)
    return counts.groupBy("file_name", "column_name").agg(
        F.sum("uses").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("blank_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        count_if(is_non_empty).alias("distinct_count"),
        zeroifnull(F.max(length(value))).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def find_unmatched_codes(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find exclusion codes missing from the lookup, with any key that matches once normalized."""
    code_counts = (
        records.na.fill("")
        .groupBy("excltype")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
    normalized_code = lower(keep_alphanumeric("excltype"))
    suggested_keys = lookup.groupBy(normalized_code.alias("spelling")).agg(
        F.min("excltype").alias("near_key")
    )
    unmatched = code_counts.join(lookup, "excltype", "left_anti").withColumn(
        "spelling", normalized_code
    )
    return unmatched.join(suggested_keys, "spelling", "left").drop("spelling")

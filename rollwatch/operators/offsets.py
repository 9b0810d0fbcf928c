"""Running totals over groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollwatch.functions.windows import preceding_sum


def with_start_offset(
    df: DataFrame,
    size_col: str,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over the preceding rows of each group.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Each bucket is summed separately,
    so the group-level window processes only one row per bucket.
    """
    bucket_totals = df.groupBy(*group_cols, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offset = preceding_sum(
        size_col, Window.partitionBy(*group_cols).orderBy(bucket_col)
    )
    bucket_starts = bucket_totals.select(
        *group_cols, bucket_col, bucket_offset.alias("start")
    )
    offset_in_bucket = preceding_sum(
        size_col, Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols)
    )
    return df.join(bucket_starts, [*group_cols, bucket_col]).withColumn(
        "start", col("start") + offset_in_bucket
    )

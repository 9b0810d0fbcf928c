"""Contiguous ids for a vocabulary too large to fit in a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from rollwatch.sources.workspace import materialize

# monotonically_increasing_id puts the row offset in these low bits and the partition id above them.
ROW_OFFSET_BITS = 33


def materialize_with_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and add a 0-based index in row order; return it and the row count."""
    materialized = materialize(
        df.withColumn(index_col, monotonically_increasing_id()), "numbered"
    ).frame
    partition, row_offset = partition_and_offset(index_col)
    sizes = dict(materialized.groupBy(partition).count().collect())
    partition_starts = np.cumsum(
        [0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
    )
    row_index = get(lit(partition_starts), partition.cast("int")) + row_offset
    return materialized.withColumn(index_col, row_index), int(partition_starts[-1])


def partition_and_offset(id_col: str) -> tuple[Column, Column]:
    """Split a ``monotonically_increasing_id`` value into its partition id and row offset."""
    return shiftright(id_col, ROW_OFFSET_BITS), col(id_col) % 2**ROW_OFFSET_BITS

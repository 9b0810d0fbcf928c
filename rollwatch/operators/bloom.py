"""A Bloom filter stored as a table of equal-sized shards, so it need not fit on one machine.

All bits of a value fall in one shard, so a membership test is an ordinary join on the shard.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from rollwatch.operators.joins import fits_broadcast, lookup_join
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.workspace import materialize, create_scratch_table

# 24 bits per value and 12 hashes give a false positive rate of about 1 in 70,000.
_BITS_PER_VALUE = 24
_HASH_COUNT = 12
_SHARD_WORDS = 256
_SHARD_BITS = 64 * _SHARD_WORDS
_SHARD_ROW_BYTES = 8 * _SHARD_WORDS + 64
_SHARDS_PER_FILE = 16_384


def write_bloom_filter(df: DataFrame, column: str, table: StoredTable) -> None:
    """Overwrite ``table`` with a Bloom filter of the distinct non-null values of ``column``."""
    values_df = materialize(
        df.select(column).dropna().distinct(), "filter_values"
    ).frame
    shard_count = max(1, math.ceil(values_df.count() * _BITS_PER_VALUE / _SHARD_BITS))
    positions_df = values_df.select(
        _shard_index(column, shard_count).alias("shard"),
        explode(array(*_bit_positions(column))).alias("at"),
    )
    set_bits_df = positions_df.select(
        "shard",
        shiftright("at", 6).alias("word"),
        expr("shiftleft(1L, at % 64)").alias("bits"),
    )
    zero_words_df = df.sparkSession.range(shard_count).select(
        col("id").alias("shard"),
        explode(sequence(lit(0), lit(_SHARD_WORDS - 1))).alias("word"),
        lit(0).alias("bits"),
    )
    shards_df = (
        set_bits_df.unionByName(zero_words_df)
        .groupBy("shard", "word")
        .agg(bit_or("bits").alias("bits"))
        .repartition(math.ceil(shard_count / _SHARDS_PER_FILE), "shard")
        .groupBy("shard")
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
    )
    table.replace(shards_df, notes={"shard_count": shard_count})


def get_bloom_filter_bytes(table: StoredTable) -> int:
    """Return the in-memory size of the stored filter in bytes."""
    return table.notes["shard_count"] * _SHARD_ROW_BYTES


def with_might_contain(
    df: DataFrame, column: str, table: StoredTable, output_column: str
) -> DataFrame:
    """Add ``output_column``: false if ``column`` is null or definitely not in the stored filter."""
    sharded_df = df.withColumn(
        "shard", _shard_index(column, table.notes["shard_count"])
    )
    joined_df = lookup_join(
        sharded_df, table.read(), ["shard"], byte_size=get_bloom_filter_bytes(table)
    )
    bit_checks = [
        getbit(get("words", shiftright(pos, 6)), pos % 64) == 1
        for pos in _bit_positions(column)
    ]
    return joined_df.select(
        *df.columns, reduce(and_, bit_checks, isnotnull(column)).alias(output_column)
    )


def split_by_bloom_filter(
    df: DataFrame, members_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be in ``members_df`` and all other rows.

    ``df`` is read twice but not shuffled. If the filter is too large to broadcast, all rows
    are returned as possible matches.
    """
    table = create_scratch_table(df.sparkSession, "members")
    write_bloom_filter(members_df, column, table)
    if not fits_broadcast(df.sparkSession, get_bloom_filter_bytes(table)):
        return df, df.limit(0)
    flagged_df = with_might_contain(df, column, table, "_may_be")
    may_match = col("_may_be")
    return flagged_df.filter(may_match).drop(may_match), flagged_df.filter(
        ~may_match
    ).drop(may_match)


def _shard_index(column: str, shard_count: int) -> Column:
    return pmod(xxhash64(column), shard_count)


def _bit_positions(column: str) -> list[Column]:
    hashes = (xxhash64(lit(seed), column) for seed in range(_HASH_COUNT))
    return [value.bitwiseAND(_SHARD_BITS - 1).cast("int") for value in hashes]

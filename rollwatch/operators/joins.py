"""Fact-to-dimension joins that handle skewed join keys."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from rollwatch.functions.rows import optimizer_barrier
from rollwatch.functions.text import quoted
from rollwatch.session import (
    get_conf_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)
from rollwatch.sources.workspace import materialize, estimate_memory_bytes

# Keys above this share of the fact rows are salted; there are at most 1 / share of them.
_HOT_KEY_SHARE = 0.005
_HOT_KEY_SAMPLE_FRACTION = 0.02
_SALTS_PER_TASK = 4
_MAX_SALTS = 1024
_SALT_COLUMN = "join-salt"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def enrich(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup`` on an exact match of ``key``, appending its columns.

    Unmatched rows are kept with nulls, and duplicate lookup keys multiply rows. The key column
    keeps its position; other columns present on both sides get the suffixes ``_x`` and ``_y``.

    If ``lookup`` has no broadcast hint, its size is estimated. If it is too large to broadcast,
    hot keys are salted to spread their rows across tasks.
    """
    shared_columns = (set(df.columns) & set(lookup.columns)) - {key}
    left_df = df.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
    right_df = lookup.withColumnsRenamed({name: f"{name}_y" for name in shared_columns})
    if not _is_marked_for_broadcast(lookup):
        return lookup_join(
            left_df, right_df, [key], "left", byte_size=estimate_memory_bytes(lookup)
        )
    column_order = left_df.columns + [name for name in right_df.columns if name != key]
    return left_df.join(right_df, key, "left").select(*map(quoted, column_order))


def fits_broadcast(spark: SparkSession, byte_size: int) -> bool:
    """Return whether ``byte_size`` is within the session's broadcast join threshold."""
    return byte_size <= get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def broadcast_if_small(df: DataFrame, byte_size: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``byte_size`` is within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df.sparkSession, byte_size) else df


def _is_marked_for_broadcast(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition before a fan-out, where size-based partitioning would give too few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


class FactTable:
    """A large table that is joined, possibly repeatedly, to dimensions with few rows per key.

    Spark cannot estimate the size of a dimension derived from a large table, and would
    shuffle the facts before finding out. The dimension is therefore materialized and measured
    first. If it is small enough, it is broadcast and the facts are not shuffled. Otherwise both
    sides are shuffled: fact rows with hot keys are salted, and the matching dimension rows are
    replicated for each salt.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._frame = df
        self._keys = list(keys)

    def join(
        self,
        dimension_df: DataFrame,
        how: str = "inner",
        *,
        condition: Column | None = None,
        byte_size: int | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the keys and an optional ``condition``.

        Pass an upper bound on the dimension's ``byte_size`` to skip materializing and measuring it.
        """
        facts_df, keys = self._frame, self._keys
        if byte_size is None:
            stored = materialize(dimension_df, "dimension")
            dimension_df = stored.frame
            byte_size = stored.byte_size
        if fits_broadcast(facts_df.sparkSession, byte_size):
            dimension_df = broadcast(dimension_df)
        else:
            facts_df, keys = self._salted(), [*keys, _SALT_COLUMN]
            dimension_df = dimension_df.withColumn(_SALT_COLUMN, self._every_salt)
        aliases = {key: f"_dimension_{key}" for key in keys}
        conditions = [
            col(quoted(key)) == col(quoted(alias)) for key, alias in aliases.items()
        ]
        if condition is not None:
            conditions.append(condition)
        joined_df = facts_df.join(
            dimension_df.withColumnsRenamed(aliases), conditions, how
        )
        return joined_df.drop(_SALT_COLUMN, *aliases.values())

    @contextmanager
    def pinned(self, order: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Shuffle the facts once and yield an inner join function that shuffles only the dimension.

        The facts stay cached until the context exits, sorted by ``order`` within each partition,
        so any derived results should be written before then.
        """
        keys = [*self._keys, _SALT_COLUMN]
        # A single partition does not count as hash-partitioned, so every join would reshuffle it.
        num_partitions = max(
            2,
            estimate_task_count(
                self._frame.sparkSession, estimate_memory_bytes(self._frame)
            ),
        )
        facts_df = (
            self._salted()
            .repartition(num_partitions, *map(quoted, keys))
            .sortWithinPartitions(order)
        )

        def join(dimension_df: DataFrame) -> DataFrame:
            salted_df = dimension_df.withColumn(_SALT_COLUMN, self._every_salt)
            return facts_df.join(salted_df.hint("shuffle_hash"), keys)

        try:
            # Spark only uses a cache's partitioning once the cache is materialized.
            facts_df.persist().count()
            yield join
        finally:
            facts_df.unpersist()

    def _salted(self) -> DataFrame:
        # Unlike a random salt, this hash is deterministic across task retries. Including
        # the partition id also spreads out exact duplicate rows.
        hashable_columns = [
            name
            for name, dtype in self._frame.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.hash(spark_partition_id(), *map(quoted, hashable_columns))
        return self._frame.withColumn(
            _SALT_COLUMN, optimizer_barrier(pmod(row_hash, self._salt_count))
        )

    @cached_property
    def _every_salt(self) -> Column:
        return explode(sequence(lit(0), self._salt_count - 1))

    @cached_property
    def _salt_count(self) -> Column:
        if self._frame.isStreaming:
            return lit(1)
        # Sampling only decides which keys are salted; it does not affect the join result.
        key_hash = f"xxhash64({', '.join(map(quoted, self._keys))})"
        sample_df = self._frame.selectExpr(f"{key_hash} AS key_hash").sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        (hot_hashes,) = sample_df.freqItems(["key_hash"], _HOT_KEY_SHARE).first()
        if not hot_hashes:
            return lit(1)
        is_hot = expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        )
        num_salts = _SALTS_PER_TASK * get_shuffle_partitions(self._frame.sparkSession)
        return when(is_hot, min(num_salts, _MAX_SALTS)).otherwise(1)


def lookup_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    byte_size: int | None = None,
) -> DataFrame:
    """Perform a one-off ``FactTable.join`` of ``facts_df`` to ``dimension_df``."""
    return FactTable(facts_df, keys).join(
        dimension_df, how, condition=condition, byte_size=byte_size
    )

"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

If a string is split into ``max_edits + 1`` segments, every match contains one of them unchanged
at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). A large block can
therefore be partitioned by segment. Removing the shared segment leaves two matching strings
just as close, so a group that is still large, such as all Johns born on one day, can be split
again. If it remains large, the strings differ only in a short remainder and are joined on its
deletion variants (Bocek, Hunt and Stiller, "Fast similarity search", 2007).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    transform,
    xxhash64,
)

from rollwatch.operators.joins import lookup_join, repartition_for_fanout
from rollwatch.sources.workspace import materialize

# Each split multiplies the row count, and after three only 30% of a string is left to split on.
_MAX_SPLIT_DEPTH = 3


def find_edit_distance_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    block_keys: Sequence[str],
    max_edits: int,
    group_size: int = 200,
) -> DataFrame:
    """Find all distinct ``text`` pairs with equal ``block_keys`` and at most ``max_edits`` edits.

    Returns the blocking keys, ``left_text``, ``right_text`` and ``edit_distance``. Groups with more
    than ``group_size`` right texts are split before comparison, which does not affect the result.
    """
    keys = [*block_keys, "group"]
    probe_df, index_df = _init_candidate_groups(
        left_df, block_keys, "left_text"
    ), _init_candidate_groups(right_df, block_keys, "right_text")
    candidate_dfs = []
    for depth in range(_MAX_SPLIT_DEPTH + 1):
        stored = materialize(index_df, "entries")
        index_df, index_bytes = stored.frame, stored.byte_size
        is_last = depth == _MAX_SPLIT_DEPTH
        # Deletion variants only pay off when a string has fewer variants than candidate matches.
        variant_count = (
            _count_deletion_variants(F.max(F.length("rest")), max_edits)
            if is_last
            else lit(0)
        )
        is_large = count("*") > greatest(lit(group_size), variant_count)
        large_groups_df = (
            index_df.groupBy(*keys)
            .agg(is_large.alias("large"))
            .filter("large")
            .select(*keys)
        )
        texts_df = index_df.drop("rest")
        if large_groups_df.isEmpty():
            candidate_dfs.append(
                lookup_join(probe_df, texts_df, keys, byte_size=index_bytes)
            )
            break
        stored = materialize(large_groups_df, "large_groups")
        large_groups_df = stored.frame
        group_bytes = stored.byte_size
        small_groups_df = lookup_join(
            texts_df, large_groups_df, keys, "left_anti", byte_size=group_bytes
        )
        candidate_dfs.append(
            lookup_join(probe_df, small_groups_df, keys, byte_size=index_bytes)
        )
        probe_df = materialize(
            lookup_join(probe_df, large_groups_df, keys, byte_size=group_bytes),
            "probes",
        ).frame
        index_df = lookup_join(index_df, large_groups_df, keys, byte_size=group_bytes)
        if is_last:
            probe_df, index_df = (
                _explode_deletion_variants(df, max_edits) for df in (probe_df, index_df)
            )
            candidate_dfs.append(lookup_join(probe_df, index_df, keys))
        else:
            probe_df = _cut(probe_df, _get_segment_alignments(max_edits), max_edits)
            index_df = _cut(
                index_df,
                [(0, segment, 0) for segment in range(max_edits + 1)],
                max_edits,
            )
    pair_dfs = (
        df.select(*block_keys, "left_text", "right_text") for df in candidate_dfs
    )
    return (
        reduce(DataFrame.union, pair_dfs)
        .withColumn("edit_distance", levenshtein("left_text", "right_text", max_edits))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def _init_candidate_groups(
    df: DataFrame, block_keys: Sequence[str], text_alias: str
) -> DataFrame:
    distinct_df = df.select(*block_keys, col("text").alias(text_alias)).distinct()
    return distinct_df.withColumns(
        {"rest": col(text_alias), "group": xxhash64(*block_keys)}
    )


def _get_segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length difference, segment index, shift) at which a segment can match unchanged.

    At least one segment is preceded by no more edits than segments, and likewise followed.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _cut(
    df: DataFrame, alignments: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode by alignment, removing each segment from ``rest`` and hashing it into ``group``."""
    alignment = inline(expr(f"array({', '.join(map(str, alignments))})"))
    length = F.length("rest") - col("growth")

    def get_segment_start(index: Column) -> Column:
        return (length * index / (max_edits + 1)).cast("int") + col("shift")

    start = get_segment_start(col("piece"))
    end = get_segment_start(col("piece") + 1)
    segment = substring("rest", start + 1, end - start)
    updated_columns = {
        "group": xxhash64("group", length, "piece", segment),
        "rest": concat(left("rest", start), substr("rest", end + 1)),
    }
    aligned_df = df.select("*", alignment.alias("growth", "piece", "shift"))
    return aligned_df.withColumns(updated_columns).select(*df.columns)


def _count_deletion_variants(length: Column, max_edits: int) -> Column:
    """Count the ways to delete at most ``max_edits`` out of ``length`` code points."""
    combinations = total = lit(1.0)
    for deleted in range(max_edits):
        combinations = combinations * (length - deleted) / (deleted + 1)
        total = total + combinations
    return total


def _explode_deletion_variants(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into the variants of its ``rest`` with at most ``max_edits`` deletions.

    Each variant is hashed into ``group``. Matching strings always share a variant: the one
    with the edited positions deleted from both.
    """

    def delete_one_char(text: Column) -> Column:
        # The position past the end deletes nothing, which keeps the original string as a variant.
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda pos: concat(left(text, pos), substr(text, pos + 2))
        )

    variants = array("rest")
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    variants_df = repartition_for_fanout(df, "group", "rest").withColumn(
        "rest", explode(variants)
    )
    return variants_df.withColumn("group", xxhash64("group", "rest")).drop("rest")

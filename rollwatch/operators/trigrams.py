"""An exact trigram similarity join that uses prefix filtering to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_repeat,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollwatch.operators.joins import lookup_join, repartition_for_fanout
from rollwatch.sources.workspace import materialize

# The number of trigram-pair keys is quadratic in text length, so longer texts use single trigrams.
_MAX_TRIGRAMS_FOR_PAIRS = 128


def find_trigram_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all distinct ``text`` pairs whose trigram Jaccard similarity is at least ``threshold``.

    Returns ``left_text``, ``right_text`` and ``similarity``; ``threshold`` must exceed 1/2.
    With trigrams sorted by ascending frequency, similar texts share at least two in their
    prefixes (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), so common
    words such as INC generate no candidates.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 1/2 and at most 1, not {threshold}"
        )
    texts = _sort_trigrams_by_frequency(left, right)
    # The shorter text of a pair allows fewer mismatches, so it needs only a shorter prefix.
    # Joining short-prefix keys to all keys, and the rest to short-prefix keys, handles either
    # side being shorter and avoids an all-pairs join among a chain's numbered branches.
    in_short_prefix = _can_reach_threshold(col("reach"), 2 * col("size"), threshold)
    left_keys = _build_prefix_keys(texts.filter("is_left"), threshold).withColumn(
        "lane", in_short_prefix
    )
    prefix_flags = when(in_short_prefix, lit([True, False])).otherwise(lit([True]))
    right_keys = _build_prefix_keys(texts.filter("is_right"), threshold).withColumn(
        "lane", explode(prefix_flags)
    )
    join_inputs = [
        df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("text", "size", "reach")}
        )
        for side, df in (("left", left_keys), ("right", right_keys))
    ]
    total_size = col("left_size") + col("right_size")
    is_candidate = _can_reach_threshold(
        least("left_reach", "right_reach"), total_size, threshold
    )
    overlap = F.size(
        array_intersect(_extract_trigrams("left_text"), _extract_trigrams("right_text"))
    )
    return (
        lookup_join(*join_inputs, ["key", "lane"], condition=is_candidate)
        .groupBy("left_text", "right_text")
        .agg(F.max(total_size).alias("sizes"))
        .filter(_can_reach_threshold(overlap, col("sizes"), threshold))
        .select(
            "left_text",
            "right_text",
            (overlap / (col("sizes") - overlap)).alias("similarity"),
        )
    )


def _extract_trigrams(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(text_col, lit("(?s)(?=(...))."), 1))


def _can_reach_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this ``overlap`` and summed size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _sort_trigrams_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct text with its side flags and ``trigrams`` sorted by global frequency."""
    tagged_left = left.select("text", lit(True).alias("is_left"))
    combined = tagged_left.union(right.select("text", lit(False)))
    texts = combined.groupBy("text").agg(
        bool_or("is_left").alias("is_left"), bool_or(~col("is_left")).alias("is_right")
    )
    tokenized = materialize(
        repartition_for_fanout(texts, "text").withColumn(
            "trigrams", _extract_trigrams("text")
        ),
        "texts",
    )
    occurrences = tokenized.frame.select(
        *texts.columns, explode("trigrams").alias("trigram")
    )
    with_frequencies = lookup_join(
        occurrences, occurrences.groupBy("trigram").count(), ["trigram"]
    )
    sorted_trigrams = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    trigrams_by_text = (
        repartition_for_fanout(with_frequencies, "text")
        .groupBy(*texts.columns)
        .agg(sorted_trigrams.alias("trigrams"))
    )
    return materialize(trigrams_by_text, "ordered_texts").frame


def _build_prefix_keys(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a join ``key`` from each pair of prefix trigrams, or single trigrams for long texts.

    ``reach`` is the upper bound on the overlap with another text if this is their first shared key.
    """
    size, position = col("size"), col("position")
    max_mismatches = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    prefix = F.slice("trigrams", 1, max_mismatches.cast("int") + 2)
    can_match_long_text = size > int(_MAX_TRIGRAMS_FOR_PAIRS * threshold)
    paired_trigrams = concat(
        F.slice(
            "trigrams", 1, when(size <= _MAX_TRIGRAMS_FOR_PAIRS, position).otherwise(0)
        ),
        array_repeat(lit(""), (can_match_long_text | (size == 1)).cast("int")),
    )
    return (
        texts.withColumn("size", F.size("trigrams"))
        .select("*", posexplode(prefix).alias("position", "trigram"))
        .withColumn("partner", explode(paired_trigrams))
        .select(
            "text",
            "size",
            (size - position + (col("partner") != "").cast("int")).alias("reach"),
            xxhash64("partner", "trigram").alias("key"),
        )
    )

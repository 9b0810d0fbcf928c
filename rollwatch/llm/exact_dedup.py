"""Skew-aware exact deduplication that avoids shuffling the most frequently duplicated texts.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group retains
the text with the most code points, breaking ties by lowest ``doc_id`` (nulls last).

A Misra-Gries summary finds candidate hot digests, which an exact count then verifies. The winner
of each hot group is broadcast, so its duplicates are resolved map-side. Only the remaining
digests are shuffled, and none of them accounts for more than ``hot_share`` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    xxhash64,
)

from rollwatch.llm.documents import (
    WHITE_SPACE,
    first_row_per_group,
    text_hash,
    row_struct,
    text_or_empty,
)
from rollwatch.operators.bloom import split_by_bloom_filter
from rollwatch.session import get_shuffle_partitions
from rollwatch.sources.workspace import materialize

HOT_KEY_FRACTION = 0.0002


def exact_duplicates(
    documents: DataFrame, hot_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null, empty and blank texts form one group. Exactly one row per group is ``kept``, even if
    the top-ranked row is duplicated. ``hot_share`` (at least 0.0001) does not affect the result.
    Long texts are hashed in full, empty input yields no rows, and other columns are ignored
    regardless of name.
    """
    # The generated id breaks ties between identical rows and is stable once materialized.
    rank = _dedup_rank().withField("serial", monotonically_increasing_id())
    digests = materialize(
        documents.select(_digest(), rank.alias("rank")), "digests"
    ).frame
    hot_groups = broadcast(_find_hot_groups(digests, hot_share))
    cold_digests = digests.join(hot_groups, "digest", "left_anti")
    annotated = digests.join(hot_groups, "digest").unionByName(
        cold_digests.join(_group_by_digest(cold_digests), "digest")
    )
    return annotated.select(
        "rank.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("winner")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, hot_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return one row per duplicate group, with all original columns unchanged.

    Groups are defined as in ``exact_duplicates``. A text hash breaks ties between rows with the
    same length and id, and identical rows are kept once. Empty input yields no rows, and other
    columns may have any name. Unique texts skip the shuffle if a Bloom filter of the duplicated
    texts is small enough to broadcast.
    """
    rows = documents.select(
        row_struct(), _digest(), _dedup_rank().alias("rank"), text_hash()
    )
    digests = materialize(rows.drop("row"), "digests")
    hot_groups = broadcast(_find_hot_groups(digests.frame, hot_share))
    group_size = count("*").over(Window.partitionBy("digest"))
    cold_digests = digests.frame.join(hot_groups, "digest", "left_anti").withColumn(
        "copies", group_size
    )
    duplicates = cold_digests.filter("copies > 1").drop("copies")
    duplicates = duplicates.unionByName(
        digests.frame.join(hot_groups, "digest", "left_semi")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, duplicates, "text_hash"
    )
    digests.discard()
    candidates = possible_duplicates.join(hot_groups, "digest", "left").filter(
        col("winner").isNull() | (col("rank") == col("winner"))
    )
    deduplicated = first_row_per_group(
        candidates, "digest", "rank", xxhash64("row.text")
    )
    return deduplicated.select("row").union(unique_rows.select("row")).select("row.*")


def _digest() -> Column:
    text = text_or_empty()
    for char in WHITE_SPACE:
        text = replace(text, lit(char))
    return sha2(text, 256).alias("digest")


def _dedup_rank() -> Column:
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("rank").alias("winner"), count("*").alias("group_size")
    )


def _find_hot_groups(digests: DataFrame, hot_share: float) -> DataFrame:
    """Return duplicate groups exceeding ``hot_share`` of the rows (fewer than 1 / ``hot_share``)."""
    # freqItems keeps 1 / hot_share Misra-Gries counters per task and merges those summaries.
    n_partitions = get_shuffle_partitions(digests.sparkSession)
    summary = digests.coalesce(n_partitions).freqItems(["digest"], hot_share)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    candidate_groups = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    hot_groups = candidate_groups.filter(
        col("group_size") > max(1, hot_share * digests.count())
    )
    return materialize(hot_groups, "hot_digests").frame

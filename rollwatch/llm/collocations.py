"""Collocation extraction: find phrases in each language whose parts rarely occur separately.

A phrase's score is the minimum over its splits. Splitting it into a prefix and a suffix gives the
Dice coefficient 2a / (l + r), where a, l and r are the phrase, prefix and suffix counts. Every
subphrase of a frequent phrase is also frequent, so all counts come from ``count_phrases``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollwatch.llm.phrase_counts import PhraseCounts, ShardingConfig, count_phrases
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize

_SCORE_SCALE = 1_000_000
# Hash buckets per language. Only the top phrases of each bucket enter the final ranking.
_TOP_K_BUCKETS = 256


@dataclass(frozen=True)
class PhraseRules:
    """Candidate criteria: 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if it is contained in a longer candidate with at least
    ``absorbed_percent`` of its count, even if the longer candidate is itself dropped.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80

    def __post_init__(self):
        if self.max_words < 2:
            raise ValueError("A phrase has at least two words")


def find_collocations(
    documents: DataFrame,
    rules: PhraseRules = PhraseRules(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` per retained candidate.

    ``score`` is the minimum Dice coefficient over all splits, in millionths, floored with exact
    arithmetic. Ties go to the earliest split. ``l`` and ``r`` are the counts for that split, and
    ``n`` is the language's total word count.

    Text is tokenized and segmented as in ``count_phrases``. A null ``lang`` becomes ``und``. Null
    or blank texts contribute nothing, long texts are not truncated, and duplicate rows are each
    counted. Empty input yields no phrases. ``doc_id`` may be null, and other columns are ignored
    regardless of name.
    """
    counts = count_phrases(documents, rules.min_count, rules.max_words, sharding)
    candidates = materialize(
        _drop_subsumed_phrases(counts.phrases, rules), "candidates"
    ).frame

    def score_split(left_count: Column, index: Column) -> Column:
        right_count = get("rights", index)
        numerator = col("a").cast("decimal(20)") * (2 * _SCORE_SCALE)
        score = call_function(
            "div", numerator, left_count.cast("decimal(20)") + right_count
        )
        return struct(
            score.alias("score"), index, left_count.alias("l"), right_count.alias("r")
        )

    scored = _with_split_counts(candidates, counts, rules.max_words).select(
        "lang",
        "phrase",
        "a",
        array_min(transform("lefts", score_split)).alias("weakest"),
    )
    with_totals = lookup_join(
        materialize(scored, "collocations").frame,
        counts.totals.toDF("lang", "n"),
        ["lang"],
    )
    return with_totals.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_k_per_language(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows per language with a 1-based ``rank``.

    Rows are ordered by ``score`` descending, then ``a`` descending, then ``phrase`` in byte order.
    """

    def top_k_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= count
        )

    ranked = top_k_per_group(
        top_k_per_group(collocations, "lang", pmod(F.hash("phrase"), _TOP_K_BUCKETS)),
        "lang",
    )
    return ranked.select(
        "lang", col("rank").cast("long"), *collocations.drop("lang").columns
    )


def _parts(phrases: DataFrame, max_words: int) -> DataFrame:
    """Explode phrases into proper subphrases, with 1-based ``start``, ``length`` and ``part``."""
    spans = (
        struct(lit(start).alias("start"), lit(length).alias("length"))
        for length in range(1, max_words)
        for start in range(1, max_words - length + 2)
    )
    return (
        phrases.select("*", inline(array(*spans)))
        .filter((col("length") < size("ids")) & (_count_words_after() >= 0))
        .withColumn("part", F.slice("ids", col("start"), col("length")))
    )


def _count_words_after() -> Column:
    return size("ids") + 1 - col("start") - col("length")


def _drop_subsumed_phrases(phrases: DataFrame, rules: PhraseRules) -> DataFrame:
    subphrases = _parts(phrases, rules.max_words).filter(col("length") > 1)
    superphrase_counts = subphrases.groupBy(col("part").alias("ids")).agg(
        F.max("count").alias("longer")
    )
    is_retained = isnull("longer") | (
        100 * col("longer") < rules.absorbed_percent * col("count")
    )
    return (
        phrases.join(superphrase_counts, "ids", "left")
        .filter(is_retained)
        .select("ids", col("count").alias("a"))
    )


def _with_split_counts(
    candidates: DataFrame, counts: PhraseCounts, max_words: int
) -> DataFrame:
    """Add each candidate's language, phrase text, and prefix and suffix counts in split order."""
    is_word = col("length") == 1
    is_prefix = col("start") == 1
    is_suffix = _count_words_after() == 0
    words = counts.words.select(array("id").alias("part"), "count", "lang", "word")
    phrases = counts.phrases.filter(size("ids") < max_words).toDF("part", "count")
    ngram_counts = words.unionByName(phrases, allowMissingColumns=True)
    # Common words appear in a large fraction of phrases, so the join may need salting for skew.
    subphrases = _parts(candidates, max_words).filter(is_word | is_prefix | is_suffix)

    def collect_ordered(condition: Column, value_col: str) -> Column:
        entry = when(condition, struct("start", "length", value_col))
        return sort_array(collect_list(entry))[value_col]

    return (
        lookup_join(subphrases, ngram_counts, ["part"])
        .groupBy("ids", "a")
        .agg(
            F.max("lang").alias("lang"),
            array_join(collect_ordered(is_word, "word"), " ").alias("phrase"),
            collect_ordered(is_prefix, "count").alias("lefts"),
            collect_ordered(is_suffix, "count").alias("rights"),
        )
    )

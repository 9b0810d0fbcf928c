"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Lines are normalized by lowercasing, collapsing whitespace and replacing every number with 0. A
line shared by too many distinct documents on a host is removed from them as boilerplate, and
documents with too little content left are rejected. Copies of a text count as one document, so
a text is not dropped just for being duplicated; that is left to deduplication.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from rollwatch.functions.text import count_occurrences
from rollwatch.llm.documents import WORD_PATTERN, row_key, row_struct, text_or_empty
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_OTHER_WHITESPACE = "\t\v\f\r"
_POSITION_BITS = 31
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``host`` is the column to group documents by.

    By default, a line may occur in up to ``line_floor`` documents per host, regardless of host size.
    A positive ``line_share`` also allows that fraction of its documents, up to ``line_ceiling``.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50
    line_share: float = 0.0
    line_floor: int = 4
    line_ceiling: int = 10_000


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and pass/fail flags.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``kept``: passes the base checks, and boilerplate removal leaves enough of the text;
    - ``n_removed_lines``, ``n_removed_words``: the amount of boilerplate removed.

    A null or blank text has no words and fails. Rows with a null host form one group, and duplicate
    rows get the same result. Long texts are evaluated in full, and a value exactly at its threshold
    passes. Empty input gives empty output; other columns are ignored regardless of name.
    """
    n_removed_lines = size("removed").cast("long").alias("n_removed_lines")
    return _evaluate_rules(documents, rules).select(
        "key.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with boilerplate lines removed.

    All other lines, including blank ones, are preserved, as are all other columns regardless of
    name. Duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    affected = _evaluate_rules(documents, rules).filter(
        ~col("kept") | (size("removed") > 0)
    )
    changes = affected.select("key", "kept", "removed").distinct()
    rows = documents.select(row_struct(), _join_key(rules))
    passing_rows = lookup_join(rows, changes, ["key"], "left").filter(
        coalesce("kept", lit(True))
    )
    with_lines = passing_rows.select(
        "row", "removed", split("row.text", "\n").alias("lines")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    text = when(isnull("removed"), col("row.text")).otherwise(cleaned)
    return with_lines.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _join_key(rules: QualityRules) -> Column:
    return row_key(struct(rules.host).alias("host"))


def _evaluate_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(_compute_metrics(documents, rules), "text_measures").frame
    lines = metrics.select("serial", "key.host", "content", inline("lines"))
    boilerplate = _find_boilerplate_lines(
        lines, metrics.select("key.host", "content"), rules
    )
    removals = (
        lookup_join(lines, boilerplate, ["host", "line_hash"], "left_semi")
        .groupBy("serial")
        .agg(
            sort_array(collect_list("line_number")).alias("removed"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    boilerplate_failed = (n_words - n_removed_words < rules.min_words) | (
        100 * n_removed_words > rules.max_removed_percent * n_words
    )
    return metrics.join(removals, "serial", "left").select(
        "key",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~boilerplate_failed).alias("kept"),
        coalesce("removed", array().cast("array<int>")).alias("removed"),
        n_removed_words.alias("n_removed_words"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, content_hashes: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of every boilerplate line.

    A distinct count first shuffles on the counted values too, reducing skew from hot hosts and lines.
    """
    n_documents = count_distinct("content")
    counts = lines.groupBy("host", "line_hash").agg(n_documents.alias("documents"))
    frequent = counts.filter(col("documents") > rules.line_floor)
    if rules.line_share:
        limit = least(n_documents * rules.line_share, lit(rules.line_ceiling))
        host_limits = content_hashes.groupBy("host").agg(limit.alias("limit"))
        exceeds_limit = col("documents") > col("limit")
        frequent = lookup_join(
            materialize(frequent, "lines").frame,
            host_limits,
            ["host"],
            condition=exceeds_limit,
        )
    return frequent.select("host", "line_hash")


def _compute_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute all rule inputs in one pass, so the text is read once and never shuffled."""
    text = text_or_empty()
    features = documents.select(
        _join_key(rules),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "worded"
        ),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        _hash_lines(text).alias("lines"),
    )
    # Give each array its own column; otherwise a lambda would recompute it for every element.
    features = features.withColumn("hashes", _window_hashes(col("words")))
    features = features.withColumn(
        "windows", _candidate_repeat_windows(col("words"), col("hashes"))
    )
    metrics = (
        size("words"),
        length(array_join("words", "")),
        col("n_symbols"),
        size("worded") - size(array_distinct("worded")),
        _count_words_in_repeats(col("windows")),
    )
    return features.select(
        "key",
        monotonically_increasing_id().alias("serial"),
        xxhash64("lines.line_hash").alias("content"),
        "lines",
        *(
            metric.cast("long").alias(name)
            for name, metric in zip(_METRIC_COLUMNS, metrics)
        ),
    )


def _hash_lines(text: Column) -> Column:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_struct = struct(
            xxhash64(line).alias("line_hash"),
            line_number.alias("line_number"),
            (count_occurrences(line, " ") + 1).alias("line_words"),
        )
        return when(line != "", line_struct)

    normalized = lower(text)
    for char in _OTHER_WHITESPACE:
        normalized = replace(normalized, lit(char), lit(" "))
    normalized = regexp_replace(regexp_replace(normalized, "  +", " "), "[0-9]+", "0")
    lines = transform(split(normalized, "\n"), lambda line: trim(line))
    return array_compact(transform(lines, build_line_struct))


def _window_hashes(words: Column) -> Column:
    """Return one long per trigram, sorted, with its hash in the high bits and position in the low."""

    def pack_hash_and_position(first_word: Column, position: Column) -> Column:
        trigram_hash = xxhash64(
            first_word, get(words, position + 1), get(words, position + 2)
        )
        return shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(position)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack_hash_and_position))


def _candidate_repeat_windows(words: Column, hashes: Column) -> Column:
    """Return the text and position of trigrams sharing a hash, sorted so duplicates are adjacent."""

    def build_window_struct(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = array_join(F.slice(words, position + 1, 3), " ")
        return struct(trigram.alias("spelt"), position.alias("place"))

    candidates = _filter_adjacent_duplicates(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return sort_array(transform(candidates, build_window_struct))


def _count_words_in_repeats(windows: Column) -> Column:
    repeated = _filter_adjacent_duplicates(windows, lambda window: window.spelt)
    covered_positions = transform(
        repeated, lambda window: sequence(window.place, window.place + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return key(item).isin(key(get(items, index - 1)), key(get(items, index + 1)))

    return F.filter(items, has_adjacent_duplicate)

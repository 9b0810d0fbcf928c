"""Test join, span, ranking and similarity operators against brute-force results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id, when

from rollwatch.operators.edit_distance import find_edit_distance_pairs
from rollwatch.operators.joins import fits_broadcast, lookup_join
from rollwatch.operators.ranking import with_overall_rank
from rollwatch.operators.spans import SpanIndex, resolve_span_overlaps, merge_spans
from rollwatch.operators.trigrams import find_trigram_pairs
from tests.building import frame
from tests.comparing import assert_rows, get_query_plan

SPAN_SCHEMA = "key int, span_start date, span_end date, span_id int"


def date_from_offset(offset):
    return None if offset is None else date(2020, 1, 1) + timedelta(30 * offset)


def span_covers(span, offset):
    _, start, end, _ = span
    return (start is None or start <= date_from_offset(offset)) and (
        end is None or date_from_offset(offset) < end
    )


def random_spans(count):
    rng = random.Random(count)
    starts = [rng.choice([*range(40), None]) for _ in range(count)]
    ends = [
        rng.choice([None, *range((start or 0) - 1, (start or 0) + 15)])
        for start in starts
    ]
    return [
        (n % 3, date_from_offset(start), date_from_offset(end), n)
        for n, (start, end) in enumerate(zip(starts, ends))
    ]


def test_fits_broadcast_uses_session_threshold(spark):
    session = spark.newSession()
    for limit, max_bytes in [
        ("10485760b", 10 * 2**20),
        ("2KB", 2048),
        ("1g", 2**30),
        ("-1", -1),
    ]:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        assert fits_broadcast(session, max_bytes) and not fits_broadcast(
            session, max_bytes + 1
        )


def test_small_dimension_is_broadcast_without_shuffling_facts(spark):
    plan = get_query_plan(lookup_join(spark.range(10**12), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_spread_across_partitions_without_losing_rows(
    spark, hot_key
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = when(col("id") < 20_000, lit(hot_key)).otherwise(col("id"))
    fact_df = session.range(30_000, numPartitions=60).select(key.alias("key"))
    dimension_df = session.range(25_000).selectExpr("id AS key", "id AS copy")
    joined_df = lookup_join(fact_df, dimension_df, ["key"], "left")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), count_if(expr("copy = key"))
    )
    _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (
        30_000,
        25_000 if hot_key else 5_000,
    )
    assert max(row_counts) < 7_500


def test_merges_overlapping_and_adjacent_spans(spark):
    bounds = [
        (0, 9),
        (1, 2),
        (1, 2),
        (9, 10),
        (11, 12),
        (13, 13),
        (15, 14),
        (None, 30),
        (20, None),
        (25, 26),
    ]
    spans_df = frame(
        spark,
        SPAN_SCHEMA,
        [(1, date_from_offset(start), date_from_offset(end)) for start, end in bounds],
    )
    assert_rows(
        merge_spans(spans_df, ["key"]),
        [
            (1, date_from_offset(0), date_from_offset(10), 4),
            (1, date_from_offset(11), date_from_offset(12), 1),
            (1, date_from_offset(20), None, 2),
        ],
    )


@pytest.mark.parametrize(
    ("span_count", "how"), [(12, "left"), (150, "inner"), (150, "left")]
)
def test_span_index_finds_all_covering_spans(spark, span_count, how):
    spans = [*random_spans(span_count), (3, None, None, -1)]
    probes = list(product([0, 1, 2, 3, 4, None], [None, -3000, *range(-1, 56), 3000]))
    expected = []
    for key, offset in probes:
        hits = [
            s[3]
            for s in spans
            if s[0] == key and offset is not None and span_covers(s, offset)
        ]
        expected += [
            (key, date_from_offset(offset), hit)
            for hit in hits or [None] * (how == "left")
        ]
    probes_df = frame(
        spark,
        "key int, day date",
        [(key, date_from_offset(offset)) for key, offset in probes],
    )
    result_df = SpanIndex(frame(spark, SPAN_SCHEMA, spans), ["key"]).lookup(
        probes_df, "day", how
    )
    assert_rows(result_df.select("key", "day", "span_id"), expected)


def test_overlaps_resolve_to_earliest_starting_span(spark):
    spans = random_spans(60)
    resolved_df = resolve_span_overlaps(
        frame(spark, SPAN_SCHEMA, spans), ["key"], ["span_id"]
    )
    segments = resolved_df.select("key", "span_start", "span_end", "span_id").collect()
    for key, offset in product(range(3), range(-1, 60)):
        candidates = sorted(
            (s[1], s[3])
            for s in spans
            if s[0] == key and s[1] and span_covers(s, offset)
        )
        actual_ids = [
            row.span_id
            for row in segments
            if row.key == key and span_covers(row, offset)
        ]
        assert actual_ids == [span_id for _, span_id in candidates[:1]]


def test_overall_rank_is_one_plus_count_of_greater_values(spark):
    rng = random.Random(1)
    cents = [0] * 50 + [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(12)
        for _ in range(30)
    ]
    values = [
        Decimal(amount).scaleb(-2) for amount in cents + list(range(10**9, 10**9 + 20))
    ]
    ranked_df = with_overall_rank(
        frame(spark, "value decimal(12,2)", zip(values)), "value", "rank"
    )
    assert_rows(
        ranked_df,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(rng, text, alphabet, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_text_pairs(alphabet, lengths, max_edits_fn):
    rng = random.Random(2)
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    return [
        [
            add_typos(rng, text, alphabet, rng.randint(0, max_edits_fn(text)))
            for text in originals * 4
        ]
        for _ in range(2)
    ]


@pytest.mark.parametrize(
    ("max_edits", "group_size"), [(2, 200), (2, 2), (1, 0), (3, 60)]
)
def test_finds_all_pairs_within_edit_distance(spark, max_edits, group_size):
    sides = make_text_pairs("ABÑ\U0001f600", [*range(20)] * 2, lambda text: 3)
    left, right = (
        frame(spark, "block int, text string", product([1], side)) for side in sides
    )
    distances = ((1, a, b, edit_distance(a, b)) for a, b in product(*map(set, sides)))
    expected = [pair for pair in distances if pair[-1] <= max_edits]
    assert_rows(
        find_edit_distance_pairs(left, right, ["block"], max_edits, group_size),
        expected,
    )


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    alphabet = [chr(0x4E00 + i) for i in range(60)]
    suffixes = [
        {"".join(rng.choices(alphabet, k=4)) for _ in range(400)} for _ in range(2)
    ]
    prefix = "THE SAME LONG START "
    left, right = (
        frame(
            spark, "block int, text string", [(1, prefix + suffix) for suffix in side]
        )
        for side in suffixes
    )
    candidate_counts = []

    def counting_join(*args, **kwargs):
        joined_df = lookup_join(*args, **kwargs)
        if {"left_text", "right_text"} <= set(joined_df.columns):
            candidate_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("rollwatch.operators.edit_distance.lookup_join", counting_join)
    distances = (
        (1, prefix + a, prefix + b, edit_distance(a, b)) for a, b in product(*suffixes)
    )
    expected = [pair for pair in distances if pair[-1] <= 2]
    assert_rows(
        find_edit_distance_pairs(left, right, ["block"], 2, group_size=1), expected
    )
    assert (
        0
        < len(expected)
        < sum(candidate_counts)
        < len(suffixes[0]) * len(suffixes[1]) / 4
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(11, 20)])
def test_finds_all_pairs_meeting_trigram_similarity_threshold(spark, threshold):
    lengths = [*range(2, 40), *range(80, 200, 4), 3000]
    sides = make_text_pairs("ABCDEFGHIJKL", lengths, lambda text: 1 + len(text) // 20)
    sides[1] += [text[: len(text) * 3 // 4] for text in sides[0]]
    trigrams = {
        text: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for text in sides[0] + sides[1]
    }
    expected = []
    for a, b in product(*map(set, sides)):
        intersection_size = len(trigrams[a] & trigrams[b])
        union_size = len(trigrams[a]) + len(trigrams[b]) - intersection_size
        if intersection_size and intersection_size >= threshold * union_size:
            expected.append((a, b, intersection_size / union_size))
    left, right = (frame(spark, "text string", zip(side)) for side in sides)
    assert_rows(find_trigram_pairs(left, right, threshold), expected)

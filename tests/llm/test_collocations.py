import random
import re
from collections import Counter
from itertools import groupby, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwatch.llm import collocations
from rollwatch.llm.collocations import (
    PhraseRules,
    top_k_per_language,
    find_collocations,
)
from rollwatch.llm.phrase_counts import PhraseCounts, ShardingConfig
from rollwatch.llm.queries import top_collocations
from rollwatch.llm.quotient_filter import (
    KeyCounts,
    Permutation,
    QuotientFilter,
    count_keys,
    merge_filters,
    split_into_filters,
)
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    load_sample_rows,
    run_equivalent_sql,
)


def iter_ngrams(words: tuple, max_size: int):
    sizes = range(1, max_size + 1)
    return (words[i : i + size] for size in sizes for i in range(len(words) - size + 1))


def brute_force_collocations(
    rows, rules: PhraseRules = PhraseRules(), best: int = 2000
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split("[.,;:!?\n-\r]", lower_ascii(text)):
            words = tuple(re.findall("[^ \t]+", segment))
            totals[lang] += len(words)
            counts.update(
                (lang, ngram) for ngram in iter_ngrams(words, rules.max_words)
            )
    candidates = [
        (*key, freq)
        for key, freq in counts.items()
        if freq >= rules.min_count and key[1][1:]
    ]
    subsumed = {
        (lang, subphrase)
        for lang, words, freq in candidates
        for subphrase in iter_ngrams(words, len(words) - 1)
        if 100 * freq >= rules.absorbed_percent * counts[lang, subphrase]
    }
    scored = []
    for lang, words, freq in candidates:
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [2_000_000 * freq // (left + right) for left, right in splits]
        if (lang, words) not in subsumed:
            weakest_split = splits[scores.index(min(scores))]
            scored.append(
                (lang, " ".join(words), freq, *weakest_split, totals[lang], min(scores))
            )
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    return [
        (lang, rank, *row[1:])
        for lang, lang_rows in groupby(scored, lambda row: row[0])
        for rank, row in enumerate(islice(lang_rows, best), start=1)
    ]


def make_repetitive_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate documents from a small vocabulary so that phrases repeat, overlap and tie."""
    rng = random.Random(seed)
    words = "a A b É é \U0001f600 ～ x\N{NO-BREAK SPACE}y \x00".split(" ") + [
        "new york city"
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]
    return [
        (
            doc_id,
            "".join(
                rng.choice(words) + rng.choice(separators) for _ in range(60)
            ).rstrip(" "),
            rng.choice(["en", "en", "de", "und", None, ""]),
        )
        for doc_id in range(n_rows)
    ]


@settings(deadline=None)
@given(st.integers(2, 4), st.integers(1, 32), st.integers(0, 6), st.data())
def test_merged_filters_preserve_ngrams_and_counts(order, id_bits, range_bits, data):
    ids = st.integers(0, 2**id_bits - 1)
    ngrams = data.draw(st.lists(st.tuples(*[ids] * order), min_size=1, max_size=20))
    shards = data.draw(st.lists(st.lists(st.sampled_from(ngrams)), max_size=3)) + [
        ngrams
    ]
    permutation = Permutation(order, id_bits)
    filters = []
    for shard in shards:
        counts = count_keys(
            *permutation.keys(np.array(shard, np.int64).reshape(-1, order).T)
        )
        filters += split_into_filters(counts, permutation.head_bits - range_bits)
    heads, tails, counts = merge_filters(filters)
    actual = zip(map(tuple, permutation.ngrams(heads, tails).tolist()), counts)
    assert sorted(actual) == sorted(Counter(sum(shards, [])).items())


def test_keys_differing_only_in_tail_are_counted_separately():
    heads, tails = np.random.default_rng(0).integers(0, 5, (2, 500)).astype(np.uint64)
    filters = [
        QuotientFilter.build(count_keys(heads[i::2], tails[i::2]), 32) for i in (0, 1)
    ]
    expected = [
        (*key, count) for key, count in sorted(Counter(zip(heads, tails)).items())
    ]
    assert list(zip(*merge_filters(filters))) == expected


def test_large_counts_do_not_overflow():
    counts = np.array([1, 2, 256, 257, 2**16 + 1, 2**61])
    keys = np.arange(6, dtype=np.uint64)
    qf = QuotientFilter.build(KeyCounts(keys, keys, counts), 3)
    assert merge_filters([qf, qf]).counts.tolist() == (2 * counts).tolist()


def test_filter_is_compact_and_frequent_word_does_not_skew_ranges():
    random_ids = np.random.default_rng(0).integers(0, 2**16, (2, 100_000))
    counts = count_keys(*Permutation(3, 16).keys([*random_ids, np.zeros(100_000)]))
    qf = QuotientFilter.build(counts, 48)
    serialized = qf.occupied + qf.run_ends + qf.lows + qf.tails + b"".join(qf.counters)
    assert 8 * len(serialized) / 100_000 < 35
    sizes = [len(part.entries().heads) for part in split_into_filters(counts, 48 - 5)]
    assert len(sizes) == 32 and max(sizes) < 1.2 * min(sizes)


def test_rejects_phrases_exceeding_key_width():
    with pytest.raises(ValueError, match="do not fit"):
        Permutation(5, 32)


def test_query_matches_brute_force_and_sql(spark, sample_data):
    rows = load_sample_rows(sample_data, "sf0.01")
    expected = brute_force_collocations(rows)
    assert len(expected) > 250
    assert_rows(top_collocations(spark, str(sample_data / "sf0.01")), expected)
    assert sort_rows(run_equivalent_sql(top_collocations, rows)) == sort_rows(expected)


def test_edge_case_rows_match_brute_force_and_sql(spark):
    rows = (
        make_edge_case_rows()
        + make_repetitive_rows(1, 300) * 2
        + [(None, "la " * 100_000, "en"), (7, "...", "xx")]
    )
    expected = brute_force_collocations(rows)
    assert_rows(
        top_k_per_language(find_collocations(make_documents_df(spark, rows)), 2000),
        expected,
    )
    assert sort_rows(run_equivalent_sql(top_collocations, rows)) == sort_rows(expected)
    phrases = {row[2] for row in expected}
    assert {"new york city", "la la la la"} <= phrases and not {
        "new york",
        "la la",
    } & phrases


def test_small_shards_and_multi_pass_merge_match_brute_force(shuffling_spark):
    rows = make_repetitive_rows(2, 40)
    rules = PhraseRules(min_count=2, max_words=5, absorbed_percent=90)
    sharding = ShardingConfig(shard_words=1, merge_words=128, bits_per_pass=2)
    result_df = find_collocations(
        make_documents_df(shuffling_spark, rows).repartition(7), rules, sharding
    )
    assert_rows(
        top_k_per_language(result_df, 150),
        brute_force_collocations(rows, rules, best=150),
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq = 10**16 + 1
    left = 3 * 10**16
    right = 10**16 + 5
    words = f"('en', 'x', {left}, 0L), ('en', 'y', {right}, 1L)"
    counts = PhraseCounts(
        spark.sql(f"VALUES {words} words(lang, word, count, id)"),
        spark.sql(f"SELECT array(0L, 1L) AS ids, {freq} AS count"),
        spark.sql(f"SELECT 'en' AS lang, {left + right} AS count"),
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    expected = [("en", "x y", freq, left, right, left + right, 499_999)]
    assert_rows(find_collocations(make_documents_df(spark, [])), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " .", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert top_k_per_language(
        find_collocations(make_documents_df(spark, rows)), 10
    ).isEmpty()

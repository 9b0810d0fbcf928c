import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from rollwatch.llm import periodic_runs
from rollwatch.llm.batches import lengths_to_offsets
from rollwatch.llm.periodic_runs import (
    RunThresholds,
    find_runs,
    find_runs_in_codes,
    summarize_runs,
)
from rollwatch.llm.queries import periodic_run_report
from rollwatch.llm.recompression import Grammar
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    split_words,
)

short_lists = st.lists(st.integers(0, 2), max_size=6)
repetitive_lists = st.recursive(
    short_lists,
    lambda inner: st.builds(list.__add__, inner, inner)
    | st.builds(
        lambda items, repeats: (items * repeats)[:300], inner, st.integers(2, 7)
    ),
    max_leaves=8,
)


def brute_force_runs(
    words: list, thresholds: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Return each run's (start, length, period) by comparing the text with itself at every shift."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        min_length = max(thresholds.min_words, thresholds.min_repeats * period)
        matches = codes[period:]
        matches, start = matches == codes[:-period], 0
        for is_match, group in groupby(
            matches.tolist() if matches.sum() + period >= min_length else ()
        ):
            size = len(list(group))
            run = words[start : start + size + period] if is_match else []
            if len(run) >= min_length and all(
                run[shift:] != run[:-shift] for shift in range(1, period)
            ):
                runs.append((start, len(run), period))
            start += size
    return sorted(runs, key=lambda run: run[::2])


def brute_force_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    digests = (sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed))
    return doc_id, len(runs), *longest_stats, *digests, len(words), len(dropped_indices)


def expand_symbol(grammar: Grammar, symbol: int) -> list[int]:
    if symbol < grammar.n_letters:
        return [symbol]
    first = expand_symbol(grammar, grammar.first[symbol])
    repeats = grammar.copies[symbol]
    return (
        first * repeats
        if repeats > 1
        else first + expand_symbol(grammar, grammar.last[symbol])
    )


@settings(deadline=None)
@given(repetitive_lists, st.randoms(use_true_random=False))
def test_grammar_round_trips_and_computes_longest_common_extensions(sequence, rng):
    terminals = [3, 0, *sequence, 4]
    grammar = Grammar(np.array(terminals))
    assert expand_symbol(grammar, grammar.root) == terminals
    pairs = [rng.sample(range(1, len(terminals)), 2) for _ in range(40)]
    positions_a, positions_b = np.array(pairs).T
    prefix_lengths = [
        len(commonprefix([terminals[a:], terminals[b:]])) for a, b in pairs
    ]
    suffix_lengths = [
        len(commonprefix([terminals[:a][::-1], terminals[:b][::-1]])) for a, b in pairs
    ]
    assert grammar.agreement_from(positions_a, positions_b).tolist() == prefix_lengths
    assert grammar.agreement_before(positions_a, positions_b).tolist() == suffix_lengths


def test_long_repetition_compresses_to_small_grammar():
    assert Grammar(np.array([0, *[2, 3, 3, 4, 2] * 200_000, 1])).n_symbols < 40


@settings(deadline=None, max_examples=200)
@given(
    st.lists(repetitive_lists, min_size=1, max_size=4),
    st.builds(RunThresholds, st.integers(1, 9), st.integers(2, 4)),
)
def test_nested_and_overlapping_runs_match_brute_force_within_document_boundaries(
    texts, thresholds
):
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, thresholds)
    ]
    assert (
        find_runs_in_codes(
            np.array(sum(texts, []), np.int32), offsets, thresholds
        ).T.tolist()
        == expected
    )


def test_runs_are_independent_of_candidate_batch_size(monkeypatch):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 500:
        previous, fibonacci = fibonacci, fibonacci + previous
    monkeypatch.setattr(periodic_runs, "_CANDIDATES_AT_ONCE", 7)
    result = find_runs_in_codes(
        np.array(fibonacci), np.array([0, len(fibonacci)]), RunThresholds(2, 2)
    )
    runs = [(start, stop - start, period) for start, stop, period in result.T.tolist()]
    assert len(runs) > 400 and runs == brute_force_runs(fibonacci, RunThresholds(2, 2))


def test_query_matches_brute_force_without_shuffle(spark, sample_data):
    report_df = periodic_run_report(spark, str(sample_data / "sf0.001"))
    rows = load_sample_rows(sample_data)
    assert_rows(
        report_df, [brute_force_summary(row[0], split_words(row[1])) for row in rows]
    )
    assert "Exchange" not in get_query_plan(report_df)


def test_handles_edge_cases_ties_and_minimum_lengths(spark):
    rng = random.Random(1)
    texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "A a " * 3,
        "x " * 8 + "y\nz\t" * 4,
    ]
    texts += [
        " ".join(rng.choices("ab", [5, 1], k=300)),
        (make_random_text(5, 700) + " ") * 4,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=200))
    expected = [brute_force_summary(row[0], split_words(row[1])) for row in rows]
    assert_rows(summarize_runs(find_runs(make_documents_df(spark, rows))), expected)
    assert [row[1:5] for row in expected[-8:-2]] == [
        (0, None, None, None),
        (1, 0, 6, 1),
        (0, None, None, None),
        (1, 0, 8, 2),
        (0, None, None, None),
        (2, 0, 8, 1),
    ]


def test_long_run_collapses_to_single_period(spark):
    rows = [(1, "start " + "again and " * 200_000 + "end"), (2, "no " * 300_000)]
    runs_df = find_runs(make_documents_df(spark, rows)).select(
        "doc_id", inline("runs"), "collapsed"
    )
    assert_rows(
        runs_df, [(1, 1, 400_000, 2, "start again and end"), (2, 0, 300_000, 1, "no")]
    )


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunThresholds(min_repeats=1)


def test_empty_input_returns_no_runs(spark):
    assert summarize_runs(find_runs(make_documents_df(spark, []))).isEmpty()

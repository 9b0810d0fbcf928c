import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwatch.llm.queries import repeated_span_removal
from rollwatch.llm.substring_dedup import remove_repeated_spans
from rollwatch.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)


def brute_force_dedup(rows, window: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]

    def iter_ngrams(text):
        return (text[start : start + window] for start in range(len(text) - window + 1))

    counts = Counter(ngram for text in texts for ngram in iter_ngrams(text))
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start, ngram in enumerate(iter_ngrams(text)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduped))
    return results


def brute_force_with_passages(rows, window: int, passage_bytes: int) -> list[tuple]:
    passage_byte_counts = [
        size - len(deduped)
        for _, size, _, deduped in brute_force_dedup(rows, passage_bytes or window)
    ]
    return [
        (*row, n_bytes)
        for row, n_bytes in zip(brute_force_dedup(rows, window), passage_byte_counts)
    ]


def assert_matches_brute_force(
    spark, rows, window: int, passage_bytes: int = 0, **options
) -> None:
    docs_df = make_documents_df(spark, rows)
    actual = remove_repeated_spans(
        docs_df, window, passage_bytes=passage_bytes, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), *rest)
        for doc_id, size, spans, *rest in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_with_passages(rows, window, passage_bytes)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20]), min_size=1),
    st.data(),
)
def test_sort_suffixes_returns_order_and_lcp_lengths(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.integers(1, 70))
    starts = np.arange(len(text))
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 3, depth
    )
    keys = [
        bytes([start % 3]) + text[start : start + depth].ljust(depth, b"\0")
        for start in order
    ]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) - 1 for pair in zip([b"", *keys], keys)
    ]


def test_query_matches_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            n_removed,
            len(spans),
            sha256(deduped).hexdigest(),
            n_repeated > 0,
            n_repeated,
            n_removed / size,
        )
        for doc_id, size, spans, deduped, n_repeated in brute_force_with_passages(
            load_sample_rows(sample_data), 400, 250
        )
        for n_removed in [size - len(deduped)]
    ]
    assert_rows(repeated_span_removal(spark, str(sample_data / "sf0.001")), expected)


def test_edge_case_rows_and_span_boundaries_match_brute_force(spark):
    passage = make_random_text(9, 200).replace("é", "e")
    rows = make_edge_case_rows() + [
        (10, f"<{passage[:400]}>"),
        (11, f"é{passage[:400]}è"),
        (12, f"({passage[500:899]})"),
        (13, f"[{passage[500:899]}]"),
        (14, passage[:200]),
        (15, passage[200:400]),
        (16, "z" * 401),
        (17, "y" * 400),
        (18, make_random_text(4, 60_000)[30_000:70_000]),
    ]
    assert_matches_brute_force(spark, rows, 400, passage_bytes=250)


@pytest.mark.parametrize("passage_bytes", [0, 30])
def test_finds_all_duplicates_in_skewed_buckets(shuffling_spark, passage_bytes):
    passage = make_random_text(7, 9)
    rows = [
        (n, f"{make_random_text(n % 25, 12)} {passage} {make_random_text(100 + n, 12)}")
        for n in range(40)
    ]
    rows += [(100 + n, make_random_text(99, 30)) for n in range(30)] + [
        (200, "ab" * 2000)
    ]
    assert_matches_brute_force(shuffling_spark, rows, 64, passage_bytes, bucket_size=8)


@pytest.mark.parametrize("window", [1, 13])
def test_finds_short_duplicates_with_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    assert_matches_brute_force(
        spark, [*rows, (99, "c")], window, passage_bytes=window * 5 // 6
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()

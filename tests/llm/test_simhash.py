import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from rollwatch.llm import simhash
from rollwatch.llm.queries import near_duplicate_components
from rollwatch.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    split_words,
)


def compute_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - 2, bool(words)))
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array(
        [xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_groups(rows) -> list[tuple]:
    fingerprints = [compute_simhash(text) for _, text, *_ in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    min_doc_ids = {}
    for (doc_id, *_), component in zip(rows, components):
        if doc_id is not None:
            min_doc_ids[component] = min(doc_id, min_doc_ids.get(component, doc_id))
    labeled_rows = zip(rows, fingerprints, components)
    return [
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(component))
        for row, fingerprint, component in labeled_rows
    ]


def test_query_matches_brute_force(spark, sample_data):
    components_df = near_duplicate_components(spark, str(sample_data / "sf0.01"))
    assert_rows(
        components_df,
        brute_force_simhash_groups(load_sample_rows(sample_data, "sf0.01")),
    )


def test_deduplicates_edge_cases_and_transitive_near_duplicates(shuffling_spark):
    words = make_random_text(8, 3000).split()
    rows = make_edge_case_rows() + [
        (500 - n, " ".join(words[3 * n : 2000 + 3 * n])) for n in range(40)
    ]
    docs_df = make_documents_df(shuffling_spark, rows)
    expected = brute_force_simhash_groups(rows)
    assert_rows(find_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    # Two different texts share doc_id 3, so it is the representative ID of two components.
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(3,), *{(representative_id,) for *_, representative_id in expected}],
    )


@pytest.mark.parametrize("bytes_at_once", [1, 7, 100])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, bytes_at_once):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", bytes_at_once)
    short_texts = [
        make_random_text(5, n_words).replace(" ", " " * 150) for n_words in range(6)
    ]
    for text in [*short_texts, *(text or "" for _, text, *_ in make_edge_case_rows())]:
        assert simhash._fingerprint(text.encode(), 3) % 2**64 == compute_simhash(text)


def test_bit_counts_do_not_overflow_with_many_short_words():
    assert simhash._fingerprint(b"a " * 200_000, 3) % 2**64 == compute_simhash("a a a")


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 3), (3, 60)]
)
def test_finds_all_pairs_within_hamming_distance_in_skewed_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, 3)) for _ in range(500))
    fingerprints = sorted(
        {
            (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in bit_flips
        }
    )
    pairs = combinations(fingerprints, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    assert_rows(find_close_pairs(fingerprints_df, distance, bucket_size), expected)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()

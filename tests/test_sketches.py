"""Tests that sketch estimates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col

from rollwatch import StoredTable
from rollwatch.operators.bloom import (
    split_by_bloom_filter,
    write_bloom_filter,
    with_might_contain,
)
from rollwatch.plans.sketches import queries
from rollwatch.plans.sketches.estimates import estimate_file_overlaps
from rollwatch.sources.datasets import load
from rollwatch.plans.sketches.estimates import AGE_QUANTILES
from rollwatch.query_index import discover_queries
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_data):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.1")


def test_distinct_party_estimates_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT upper(trim(statecode, ' ')) AS state, year(snapshot_date) AS in_year, count(*),
               count(DISTINCT party)
           FROM snapshot_rows WHERE party IS NOT NULL GROUP BY CUBE (state, in_year)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in queries.approx_distinct_parties(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT snapshot_date, excltype, list_sort(list(snapshot_date - excldate_day))
           FROM snapshot_rows WHERE excldate_day IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_exclusion_age_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for snapshot_date, exclusion_type, ages in exact:
        row = estimates[snapshot_date, exclusion_type]
        assert row.record_count == len(ages)
        for column, quantile in AGE_QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * len(ages))
            max_rank = math.ceil((quantile + 0.005) * len(ages))
            assert row[column] in ages[max(min_rank - 1, 0) : max_rank + 1]


def test_overlap_approximates_jaccard_similarity_for_every_file_pair(spark, data_dir):
    file_digests = fetch_sql_rows(
        data_dir,
        "SELECT file_name, list(md5((listing || details)::JSON)) FROM records GROUP BY 1",
    )
    digest_sets = {name: set(digests) for name, digests in file_digests}
    exact = {
        (a, b): len(digest_sets[a] & digest_sets[b])
        / len(digest_sets[a] | digest_sets[b])
        for a in digest_sets
        for b in digest_sets
        if a < b
    }
    estimates = queries.approx_snapshot_overlap(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(exact, abs=0.03)
    small_blocks_df = estimate_file_overlaps(
        load(spark, data_dir, "feed_records"), files_per_block=4
    )
    assert sorted(small_blocks_df.collect()) == sorted(estimates)


def test_claim_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    claims = fetch_sql_rows(
        data_dir,
        """SELECT claim_id, bool_or(npi IN (SELECT usable_npi FROM listed)),
               bool_or(regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000')
           FROM claim_roles GROUP BY claim_id""",
    )
    results = queries.claim_prefilter(spark, data_dir).collect()
    assert sorted(row.claim_id for row in results) == sorted(
        claim[0] for claim in claims
    )
    assert {row.maybe_listed for row in results} == {True, False}
    candidate_ids = {row.claim_id for row in results if row.maybe_listed}
    hit_ids = {claim_id for claim_id, is_hit, _ in claims if is_hit}
    assert (
        hit_ids
        <= candidate_ids
        <= {claim_id for claim_id, _, has_npi in claims if has_npi}
    )
    assert len(candidate_ids - hit_ids) <= 0.002 * len(claims)


def test_bloom_filter_splits_off_non_members_only_with_broadcast(
    spark, shuffling_spark
):
    for session, n_candidates in [(spark, 10), (shuffling_spark, 1000)]:
        candidates_df, non_members_df = split_by_bloom_filter(
            session.range(1000), session.range(10), "id"
        )
        assert (candidates_df.count(), non_members_df.count()) == (
            n_candidates,
            1000 - n_candidates,
        )
        assert candidates_df.filter("id < 10").count() == 10


def test_stored_bloom_filter_is_compact_and_works_without_broadcast(
    shuffling_spark, tmp_path
):
    n_members = 100_000
    table = StoredTable(shuffling_spark, str(tmp_path))
    write_bloom_filter(shuffling_spark.range(n_members), "id", table)
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert stored_bytes < 3.3 * n_members
    probed_df = with_might_contain(
        shuffling_spark.range(3 * n_members), "id", table, "maybe"
    )
    positive_counts = dict(
        probed_df.filter("maybe").groupBy(col("id") < n_members).count().collect()
    )
    assert positive_counts[True] == n_members
    assert positive_counts.get(False, 0) < 20


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

"""Verify that every query with equivalent DuckDB SQL returns the same columns and rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollwatch import SnapshotError
from rollwatch.duckdb_sql import get_equivalent_sql
from rollwatch.plans.screening import queries as screening
from rollwatch.plans.snapshots import load_series
from rollwatch.query_index import AREAS, discover_queries
from tests.comparing import assert_matches_sql, get_query_plan

QUERIES = {
    name: query
    for name, query in discover_queries(*AREAS).items()
    if get_equivalent_sql(query)
}
JOIN_HEAVY_QUERIES = [
    *discover_queries(screening),
    "duplicate_records",
    "land_dated_snapshots",
    "validate_downloads",
    "load_with_quarantine",
    "recover_quarantined_records",
    "expire_landed_snapshots",
    "refresh_exclusion_list",
    "backfill_snapshot_archive",
    "reenrich_after_lookup_change",
    "stream_retroactive_alerts",
    "consolidate_regional_lists",
    "schema_drift",
]
CASES = [
    *((name, "odd") for name in QUERIES),
    *((name, "sample") for name in QUERIES),
    *((name, "odd_without_broadcasts") for name in JOIN_HEAVY_QUERIES),
    *((name, "empty") for name in QUERIES if name != "refresh_exclusion_list"),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, odd_dir, empty_dir, sample_data):
    """Run the selected test cases concurrently, since each uses only one core on such a small dataset."""
    scenarios = {
        "odd": (spark, odd_dir),
        "sample": (spark, str(sample_data / "sf0.001")),
        "odd_without_broadcasts": (shuffling_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(name, scenario):
        query, (session, data_dir) = QUERIES[name], scenarios[scenario]
        result_df = query(session, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_query_plan(result_df)
        )
        return assert_matches_sql(result_df, get_equivalent_sql(query), data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_its_statement(comparisons, name, data):
    row_count = comparisons[name, data].result()
    if data != "sample":
        assert (row_count == 0) == (data == "empty")


def test_refresh_raises_when_no_snapshot_exists(spark, empty_dir):
    with pytest.raises(SnapshotError, match="No snapshot"):
        QUERIES["refresh_exclusion_list"](spark, empty_dir)


def test_report_pushes_down_latest_file_filter_and_prunes_columns(spark, sample_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_query_plan(
        QUERIES["exclusions_by_authority"](session, str(sample_data / "sf0.001"))
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(file_name,feed", plan)
    assert (
        "struct<file_name:string,busname:string,excltype:string,excldate:string>"
        in plan
    )


def test_file_filter_is_pushed_down_with_many_snapshots(spark, sample_data):
    series = load_series(spark, str(sample_data / "sf0.001"))
    assert len(series.snapshots) > 12
    assert "PushedFilters: [In(file_name" in get_query_plan(series.rows())


def test_claims_are_prefiltered_before_shuffle_join_with_large_periods_table(
    spark, sample_data
):
    session = spark.newSession()
    data_dir = str(sample_data / "sf0.01")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    flagged_df = screening.screen_claims(session, data_dir)
    plan_above_claims_scan = get_query_plan(flagged_df).split(
        "FileScan parquet [claim_id"
    )[0]
    assert "SortMergeJoin" in plan_above_claims_scan
    assert "getbit" in plan_above_claims_scan.rpartition("Exchange hashpartitioning")[2]
    assert assert_matches_sql(
        flagged_df, get_equivalent_sql(screening.screen_claims), data_dir
    )

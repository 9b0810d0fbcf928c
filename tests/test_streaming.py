"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from rollwatch.duckdb_sql import get_equivalent_sql
from rollwatch.sources.partitions import PartitionedTable
from rollwatch.streaming import queries, retroactive
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    fetch_sql_rows,
    list_table_files,
)
from tests.faults import failing_at
from tests.odd_tables import generate_edge_case_tables, write_tables

STREAMED_TABLES = {
    queries.stream_refresh_newest: ["feed_records"],
    queries.stream_npi_watchlist: ["feed_records"],
    queries.stream_download_quality: ["download_lines"],
    queries.stream_screen_claims: ["claims"],
    queries.stream_daily_exposure: ["claims"],
    queries.stream_retroactive_alerts: ["feed_records", "claims"],
}


def assign_delivery_batch(rng, row) -> int:
    """Pick a random batch, except that the oldest file arrives last and the newest never first."""
    file_name = row["file_name"] if isinstance(row, dict) else ""
    if "20240101" in file_name:
        return 3
    return rng.choice([1, 2] if "20240501" in file_name else [0, 1, 2])


def crash_after_each_write(run_stream) -> int:
    """Inject a failure after each write in turn until a run succeeds; return the failure count."""
    for write_index in count():
        try:
            with failing_at(
                write_index, [(PartitionedTable, "write_partition")], takes_effect=True
            ):
                run_stream()
            return write_index
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_stream_matches_batch_sql_after_each_delivery_and_crash_recovery(
    spark, tmp_path, query
):
    rng = random.Random(6)
    tables = generate_edge_case_tables()
    schedule = {
        name: [(assign_delivery_batch(rng, row), row) for row in tables.pop(name)]
        for name in STREAMED_TABLES[query]
    }
    data_dir = write_tables(tmp_path / "data", tables)
    state_dir = str(tmp_path / "state")
    for delivery in range(4):
        delivered_rows = {
            name: [row for batch, row in rows if batch == delivery]
            for name, rows in schedule.items()
        }
        write_tables(tmp_path / "data", delivered_rows, part=f"delivery-{delivery}")
        if delivery == 2:
            assert crash_after_each_write(lambda: query(spark, data_dir, state_dir)) > 0
        assert_matches_sql(
            query(spark, data_dir, state_dir), get_equivalent_sql(query), data_dir
        )
    if query is queries.stream_download_quality:
        invalid_lines_sql = """SELECT line_id FROM checked_lines WHERE NOT fits
            UNION SELECT line_id FROM download_lines ANTI JOIN downloads USING (download_id)"""
        quarantine_df = spark.read.parquet(f"{state_dir}/quarantine")
        assert_rows(
            quarantine_df.select("line_id"), fetch_sql_rows(data_dir, invalid_lines_sql)
        )


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (queries.stream_npi_watchlist, ["watchlist"]),
        (queries.stream_retroactive_alerts, ["periods", "alerts"]),
    ],
)
def test_large_micro_batch_writes_only_affected_npis(spark, tmp_path, query, names):
    def make_feed_records(file_date: str, npis: list[str]) -> list[dict]:
        common_fields = {"file_name": f"feed_{file_date}.csv", "excldate": "20100101"}
        return [{**common_fields, "record_id": int(npi), "npi": npi} for npi in npis]

    # These NPIs are synthetic.
    npis = [str(9_000_000_000 + offset) for offset in range(3000)]
    late_npis = npis[::3]
    received_times = [datetime(2020, 1, 1), datetime(2023, 1, 1)]
    service_date = date(2019, 1, 1)
    claims = [
        {
            "claim_id": i,
            "billing_npi": npi,
            "service_date": service_date,
            "received_at": received_times[i % 2],
        }
        for i, npi in enumerate(npis)
    ]
    initial_tables = {
        "feed_records": make_feed_records("20240101", npis),
        "claims": claims,
    }
    data_dir = write_tables(tmp_path / "data", initial_tables)
    state_dir = tmp_path / "state"
    query(spark, data_dir, str(state_dir))
    files_before = list_table_files(state_dir)
    write_tables(
        tmp_path / "data",
        {"feed_records": make_feed_records("20220101", late_npis)},
        part="late",
    )
    assert_matches_sql(
        query(spark, data_dir, str(state_dir)), get_equivalent_sql(query), data_dir
    )
    assert files_before < list_table_files(state_dir)
    for name in names:
        batch_df = spark.read.parquet(str(state_dir / name)).filter("batch_id = 1")
        assert_rows(batch_df.select("npi"), zip(late_npis))


def test_npi_filter_uses_pushdown_up_to_limit_and_semi_join_above(
    spark, tmp_path, monkeypatch
):
    spark.range(100).selectExpr("string(id) AS npi").write.parquet(
        str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    target_npis_df = stored_df.filter("npi LIKE '1%'")
    for limit, plan_fragment in [(11, "PushedFilters: [In(npi"), (10, "LeftSemi")]:
        monkeypatch.setattr(retroactive, "_MOST_NUMBERS_IN_A_FILTER", limit)
        filtered_df = retroactive.NpiFilter(target_npis_df).apply(stored_df)
        assert plan_fragment in get_query_plan(filtered_df)
        assert_rows(filtered_df, target_npis_df.collect())


def test_state_tables_reject_stream_with_different_checkpoint(spark, odd_dir, tmp_path):
    (tmp_path / "stream_id").write_text("the id of an earlier stream")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        queries.stream_download_quality(spark, odd_dir, str(tmp_path))
    assert not list_table_files(tmp_path)

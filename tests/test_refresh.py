"""Tests for the refresh from landing files to the published table. All feed rows are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from rollwatch import SnapshotError, StoredTable, authority_table, open_table, refresh
from rollwatch.feed import TRUE_DATE_FIELDS
from rollwatch.plans.ingest.refresh import reenrich
from rollwatch.sources.files import make_unique_name
from tests.comparing import assert_rows, get_query_plan, collect_sorted_rows
from tests.faults import PUBLISHING_STEPS, failing_at

HEADER = "Record ID,Party Name,DOB,EXCLTYPE,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE\n"
FEED_CSV = HEADER + (
    "001,Ada Example,19700315,1128a1,20200229,00000000,00000000,\n"
    '002,"Sample Clinic, Inc.",,1128b8,20190701,00000000,00000000,\n'
    "003,NULL,19851231,1128c3Gi,20210229,00000000,20220110,TX\n"
    "004,NA,19600101,1128c3gi,20180420,20230420,00000000,\n"
    '005,"Lee ""Doc"" Test",15010101,1128b1,20150105,99991231,00000000,\n'
    "006, padded ,1970-03-15,,20110630,,,\n"
    "001,Ada Example,19700315,1128a1,20200229,00000000,00000000,\n"
)
EXPECTED_PUBLISHED_ROWS = [
    "001|Ada Example|1970-03-15|1128a1|2020-02-29|-|-|-|1128(a)(1)|1320a-7(a)(1)",
    "001|Ada Example|1970-03-15|1128a1|2020-02-29|-|-|-|1128(a)(1)|1320a-7(a)(1)",
    "002|Sample Clinic, Inc.|-|1128b8|2019-07-01|-|-|-|1128(b)(8)|1320a-7(b)(8)",
    "003|NULL|1985-12-31|1128c3Gi|-|-|2022-01-10|-|1128(c)(3)(G)(i)|1320a-7(c)(3)(G)(i)",
    "004|NA|1960-01-01|1128c3gi|2018-04-20|2023-04-20|-|-|-|-",
    '005|Lee "Doc" Test|-|1128b1|2015-01-05|-|-|-|-|-',
    "006| padded |-||2011-06-30|-|-|-|-|-",
]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "feed_20240201.csv").write_text(FEED_CSV)
    (landing_dir / "feed_20240101.csv").write_text('older files are "never opened')
    return landing_dir


def test_latest_snapshot_is_cleaned_enriched_and_timestamped(spark, landing):
    published_df = refresh(spark, str(landing), "feed", table=make_unique_name("list"))
    assert ",".join(published_df.columns) == (
        "record_id,party_name,dob,excltype,excldate,reindate,waiverdate,wvrstate,"
        "ssa_num,42_usc_num,excl_description,_input_file_date"
    )
    rows = published_df.collect()
    formatted = [
        "|".join("-" if value is None else str(value) for value in row[:10])
        for row in rows
    ]
    assert sorted(formatted) == EXPECTED_PUBLISHED_ROWS
    assert all((row.excl_description is None) == (row.ssa_num is None) for row in rows)
    assert {row["_input_file_date"] for row in rows} == {datetime(2024, 2, 1)}


def test_refresh_uses_broadcast_join_without_shuffle_or_python_udfs(spark, landing):
    plan = get_query_plan(refresh(spark, str(landing), "feed"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


def test_skewed_join_key_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, landing
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_csv = "".join(f"{record_id},,,1128a1,,,,\n" for record_id in range(6000))
    (landing / "feed_20240301.csv").write_text(FEED_CSV + skewed_csv)
    df = refresh(session, str(landing), "feed")
    assert "Broadcast" not in get_query_plan(df)
    assert_rows(df, refresh(spark, str(landing), "feed").collect())
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    assert len(partition_sizes) > 5 and max(partition_sizes.values()) < 6000 / 3


def test_waiver_state_stays_a_string_when_not_in_date_columns(spark, landing):
    df = refresh(spark, str(landing), "feed", date_columns=TRUE_DATE_FIELDS)
    assert_rows(df.select("wvrstate").distinct(), [("",), ("TX",)])


def test_invalid_snapshots_leave_table_unchanged(spark, landing):
    table = make_unique_name("list")
    rows_before = collect_sorted_rows(refresh(spark, str(landing), "feed", table=table))
    # Each of these files is intentionally invalid.
    for content, expected_error in [
        ("", "is empty"),
        ("\n\n", "is empty"),
        (FEED_CSV + "1,2,3,4,5,6,7,8,9\n", "malformed"),
        (FEED_CSV + "1,2\n", "malformed"),
        (FEED_CSV + '1,"a "b" c",3,4,5,6,7,8\n', "malformed"),
        (FEED_CSV + '1,a"b,3,4,5,6,7,8\n' * 2, "malformed"),
        (FEED_CSV + '1,2,3,4,5,6,7,"open\n1,2,3,4,5,6,7,8\n', "malformed"),
        ('"' + FEED_CSV, "misquoted header"),
        ("DOB," + HEADER, "repeated"),
        ("D.O.B.," + HEADER, "collide"),
        ("%%," + HEADER, "empty or collide"),
        (FEED_CSV.replace("EXCLTYPE", "KIND"), "excltype"),
        (FEED_CSV.replace("WVRSTATE", "STATE"), "wvrstate"),
    ]:
        (landing / "feed_20240301.csv").write_text(content)
        with pytest.raises(SnapshotError, match=expected_error):
            refresh(spark, str(landing), "feed", table=table)
    assert collect_sorted_rows(spark.table(table)) == rows_before


@pytest.mark.parametrize(("extra_column", "n_steps"), [("", 3), (",More", 5)])
def test_catalog_or_commit_failure_does_not_expose_uncommitted_rows(
    spark, landing, tmp_path, extra_column, n_steps
):
    table = make_unique_name("list")
    location = str(tmp_path / "list")
    options = {"table": table, "location": location}
    rows_before = collect_sorted_rows(refresh(spark, str(landing), "feed", **options))
    lines = [HEADER.strip(), "008,New,,1156,,,,"]
    (landing / "feed_20240301.csv").write_text(
        "".join(f"{line}{extra_column}\n" for line in lines)
    )
    for step in range(n_steps):
        with failing_at(step, PUBLISHING_STEPS), pytest.raises(ConnectionError):
            refresh(spark, str(landing), "feed", **options)
        assert collect_sorted_rows(spark.table(table)) == rows_before
        assert (
            collect_sorted_rows(open_table(spark.newSession(), table, location))
            == rows_before
        )
    assert_rows(
        refresh(spark, str(landing), "feed", **options).select("ssa_num"), [("1156",)]
    )


def test_rejects_snapshot_with_row_count_below_min_percent(spark, landing):
    options = {"table": make_unique_name("list"), "min_percent": 80}
    lines = FEED_CSV.splitlines(keepends=True)
    assert refresh(spark, str(landing), "feed", **options).count() == 7
    (landing / "feed_20240301.csv").write_text("".join(lines[:6]))
    with pytest.raises(SnapshotError, match="only 5 rows, and the table 7"):
        refresh(spark, str(landing), "feed", **options)
    assert spark.table(options["table"]).count() == 7
    (landing / "feed_20240301.csv").write_text("".join(lines[:7]))
    assert refresh(spark, str(landing), "feed", **options).count() == 6


@pytest.mark.parametrize("name", ["feed_notes.txt", "feed_20240230.csv"])
def test_refresh_fails_on_prefixed_file_name_without_valid_date(spark, landing, name):
    (landing / name).write_text(FEED_CSV)
    with pytest.raises(SnapshotError, match=name):
        refresh(spark, str(landing), "feed")


def test_refresh_fails_on_missing_landing_directory(spark, tmp_path):
    with pytest.raises(SnapshotError, match="No snapshot"):
        refresh(spark, str(tmp_path / "absent"), "feed")


def test_header_only_snapshot_empties_table(spark, landing, tmp_path):
    options = {
        "table": make_unique_name("list"),
        "location": str(tmp_path / "the list [1]"),
    }
    populated_df = refresh(spark, str(landing), "feed", **options)
    (landing / "feed_20240301.csv").write_text(HEADER)
    empty_df = refresh(spark, str(landing), "feed", **options)
    assert empty_df.dtypes == populated_df.dtypes
    assert empty_df.isEmpty()
    assert StoredTable(spark, options["location"]).read().isEmpty()


def test_reenrich_matches_refresh_with_new_lookup(spark, landing):
    table = make_unique_name("list")
    refresh(spark, str(landing), "feed", table=table)
    lookup = authority_table(
        spark, "1128(a)(1)\tx\tNew wording\n1128(b)(1)\tx\tNew basis"
    )
    assert_rows(
        reenrich(lookup, table).select("record_id", "change_kind").distinct(),
        [("001", "reworded"), ("002", "lost"), ("003", "lost"), ("005", "gained")],
    )
    assert_rows(
        spark.table(table), refresh(spark, str(landing), "feed", lookup).collect()
    )


def test_reenrich_and_refresh_preserve_file_format_unless_overridden(spark, landing):
    def get_file_formats() -> set[str]:
        return {
            file.rpartition(".")[2] for file in open_table(spark, table).inputFiles()
        }

    table = make_unique_name("list")
    lookup = authority_table(spark)
    refresh(spark, str(landing), "feed", table=table, format="orc")
    reenrich(lookup, table)
    assert get_file_formats() == {"orc"}
    spark.sql(f"DROP TABLE {table}")
    refresh(spark, str(landing), "feed", table=table)
    assert get_file_formats() == {"orc"}
    reenrich(lookup, table, format="parquet")
    assert get_file_formats() == {"parquet"}

"""Tests that incremental jobs give the same result regardless of snapshot order or batching."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from rollwatch import SnapshotError, StoredTable, authority_table, session
from rollwatch.feed import FEED_FIELDS, LISTING_FIELDS
from rollwatch.plans.history import change_files
from rollwatch.plans.history.change_files import (
    export_changes,
    read_changes,
    rebuild_list,
    compute_record_changes,
)
from rollwatch.plans.history.changes import get_listing_observations
from rollwatch.plans.history.queries import list_as_of_day
from rollwatch.plans.history.versions import (
    VERSION_COLUMNS,
    get_list_as_of,
    update_history,
)
from rollwatch.plans.ingest.archive import get_archive_table, backfill_archive
from rollwatch.plans.ingest.register import merge_into_register
from rollwatch.plans.sketches.estimates import distinct_parties, update_party_sketches
from rollwatch.plans.snapshots import SnapshotSeries, load_series
from tests.building import frame, make_record_rows
from tests.comparing import (
    assert_rows,
    get_query_plan,
    collect_sorted_rows,
    get_shuffled_columns,
    list_table_files,
)
from tests.faults import RENAME_STEPS, failing_at
from tests.odd_tables import write_tables

NEWEST = "20240501"
LATE = "20240205"
GREATER_NAME = "feed_b_"


@pytest.fixture(scope="module")
def series(spark, odd_dir):
    return load_series(spark, odd_dir)


def without(series, *file_patterns):
    return SnapshotSeries.of(
        series.records.filter(~col("file_name").rlike("|".join(file_patterns)))
    )


def inject_read_failure(series, file_pattern):
    """Return a copy of the series that raises when records from matching files are read."""
    error_expr = when(col("file_name").rlike(file_pattern), raise_error("unreadable"))
    records_df = series.records.withColumn(
        "lastname", error_expr.otherwise(col("lastname"))
    )
    return SnapshotSeries(records_df, series.snapshots)


def archive_job(series, table):
    backfill_archive(series, authority_table(table.spark), table.path)


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (merge_into_register, None),
        (update_history, None),
        (archive_job, None),
        (update_party_sketches, distinct_parties),
    ],
)
def test_late_newer_and_superseding_snapshots_match_full_load(
    spark, series, tmp_path, job, view
):
    def collect_rows(table):
        df = spark.read.parquet(table.path) if job is archive_job else table.read()
        return collect_sorted_rows(view(df) if view else df)

    full_table, incremental_table = (
        StoredTable(spark, str(tmp_path / name)) for name in ("once", "steps")
    )
    job(series, full_table)
    for missing in ([GREATER_NAME, LATE, NEWEST], [LATE, NEWEST], [NEWEST]):
        job(without(series, *missing), incremental_table)
    job(series.last(1), incremental_table)
    files_before = list_table_files(tmp_path / "steps")
    job(series, incremental_table)
    job(without(series, GREATER_NAME), incremental_table)
    assert list_table_files(tmp_path / "steps") == files_before
    assert collect_rows(incremental_table) == collect_rows(full_table)


@pytest.mark.parametrize("job", [merge_into_register, update_history])
def test_failed_or_rejected_update_leaves_table_unchanged(spark, series, tmp_path, job):
    table = StoredTable(spark, str(tmp_path))
    job(without(series, GREATER_NAME, NEWEST), table)
    version_before = table.current
    with pytest.raises(Exception, match="unreadable"):
        job(inject_read_failure(series.last(1), NEWEST), table)
    with pytest.raises(SnapshotError, match="rebuild needs"):
        job(without(series, LATE), table)
    assert table.current == version_before


def test_interrupted_backfill_resumes_with_missing_dates(spark, series, tmp_path):
    path = str(tmp_path)
    authority_df = authority_table(spark)
    with pytest.raises(Exception, match="unreadable"):
        backfill_archive(
            inject_read_failure(series, NEWEST), authority_df, path, dates_per_step=4
        )
    initial_files = list_table_files(path)
    assert backfill_archive(series, authority_df, path) == series.dates[4:]
    assert initial_files and initial_files < list_table_files(path)
    latest_df = (
        get_archive_table(spark, path)
        .read()
        .filter(col("snapshot_date") == series.newest_date())
    )
    assert (
        "(snapshot_date" in get_query_plan(latest_df).partition("PartitionFilters")[2]
    )
    assert latest_df.count() == series.last(1).rows().count()


def test_backfill_recovers_from_crash_during_partition_overwrite(
    spark, series, tmp_path
):
    path = str(tmp_path)
    authority_df = authority_table(spark)
    backfill_archive(without(series, GREATER_NAME), authority_df, path)
    with failing_at(1, RENAME_STEPS, for_good=True), pytest.raises(ConnectionError):
        backfill_archive(series, authority_df, path)
    assert backfill_archive(series, authority_df, path) == [date(2024, 2, 1)]
    expected_df = series.rows().select("snapshot_date", "record_id")
    assert_rows(
        spark.read.parquet(path).select(expected_df.columns), expected_df.collect()
    )


def test_history_supports_point_in_time_queries(spark, series, tmp_path):
    history = StoredTable(spark, str(tmp_path))
    update_history(series, history)
    expected_df = get_listing_observations(series.only(series.snapshots[1:2])).select(
        *LISTING_FIELDS, "details.*"
    )
    for day in (date(2024, 2, 1), date(2024, 2, 4)):
        assert_rows(
            get_list_as_of(history.read(), day).select(expected_df.columns),
            expected_df.collect(),
        )


def test_listing_is_valid_from_last_change_or_relisting(spark, tmp_path):
    roe = {"lastname": "ROE", "city": "ASH"}
    poe = {"lastname": "POE"}
    updated_roe = roe | {"city": "ELM"}
    files = {
        "feed_20240110.csv": [roe, poe],
        "feed_20240210.csv": [roe, updated_roe],
        "feed_20240310.csv": [updated_roe, poe],
        "other_20240220.csv": [poe],
    }
    january, february, march = (date(2024, month, 10) for month in (1, 2, 3))
    leap_day = date(2024, 2, 29)
    as_of_dates = [date(2024, 1, 9), january, leap_day, leap_day, march]
    data_dir = write_tables(tmp_path, {"feed_records": make_record_rows(files)})
    assert_rows(
        list_as_of_day(spark, data_dir, as_of_dates).select(
            "as_of_day", "lastname", "city", "valid_from"
        ),
        [
            (january, "ROE", "ASH", january),
            (january, "POE", "", january),
            (leap_day, "ROE", "ELM", february),
            (march, "ROE", "ELM", february),
            (march, "POE", "", march),
        ],
    )


class PlanRecordingTable(StoredTable):
    """A table that records the last DataFrame written so tests can inspect its query plan."""

    def replace(self, df, notes):
        self.written = df
        super().replace(df, notes)


def test_full_history_build_shuffles_records_once(spark, series, tmp_path):
    update_history(series, history := PlanRecordingTable(spark, str(tmp_path)))
    (shuffled_columns,) = get_shuffled_columns(history.written)
    assert "previous_date" not in shuffled_columns


@pytest.mark.parametrize("n_new", [1, 2])
def test_incremental_history_update_uses_one_shuffle_and_one_sort(
    spark, series, tmp_path, n_new
):
    full_table, incremental_table = (
        PlanRecordingTable(spark, str(tmp_path / name)) for name in ("once", "steps")
    )
    update_history(series, full_table)
    update_history(series.only(series.snapshots[:-n_new]), incremental_table)
    update_history(series, incremental_table)
    assert len(get_shuffled_columns(incremental_table.written)) == 1
    assert get_query_plan(incremental_table.written).count("Sort [") == 1
    assert_rows(incremental_table.read(), full_table.read().collect())


def test_skewed_listing_is_preaggregated_before_shuffle(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("rollwatch.plans.history.changes._MANY_REPEATS", 10)
    series = make_surname_series(spark, "A" * 30 + "BBC", "A" * 20 + "BCD")
    update_history(series, history := PlanRecordingTable(spark, str(tmp_path)))
    assert sorted(
        "max" in columns for columns in get_shuffled_columns(history.written)
    ) == [False, True]
    assert_rows(
        history.read().select(
            "lastname", "record_id", F.month("valid_from"), "valid_to"
        ),
        [
            ("A", 30, 1, None),
            ("B", 32, 1, None),
            ("C", 33, 1, None),
            ("D", 56, 2, None),
        ],
    )


@pytest.mark.parametrize("stepwise", [False, True])
@pytest.mark.parametrize("many_repeats", [0, 3, 100])
def test_history_handles_null_strings_and_null_or_duplicate_ids(
    spark, monkeypatch, tmp_path, many_repeats, stepwise
):
    monkeypatch.setattr("rollwatch.plans.history.changes._MANY_REPEATS", many_repeats)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    records = [
        (2, january, None, None),
        (1, january, "", "ASH"),
        (3, january, "ROE", "ASH"),
        (3, january, "ROE", "ASH"),
        (None, january, "ROE", "ELM"),
        (None, january, "POE", "ELM"),
        (4, february, "", ""),
        (3, february, "ROE", "ELM"),
    ]
    rows = [
        {
            "record_id": record_id,
            "file_name": f"feed_{day:%Y%m%d}.csv",
            "lastname": name,
            "city": city,
        }
        for record_id, day, name, city in records
    ]
    series = SnapshotSeries.of(frame(spark, "feed_records", rows))
    history = StoredTable(spark, str(tmp_path))
    if stepwise:
        update_history(series.before_newest(), history)
    update_history(series, history)
    assert_rows(
        history.read().select("record_id", "lastname", "city", *VERSION_COLUMNS),
        [
            (2, "", "", 1, january, None, None),
            (3, "ROE", "ASH", 1, january, february, "changed"),
            (3, "ROE", "ELM", 2, february, None, None),
            (None, "POE", None, 1, january, february, "removed"),
        ],
    )


@pytest.mark.parametrize("is_empty", ["20240101", "20240201"])
def test_history_update_handles_empty_previous_or_new_snapshot(
    spark, tmp_path, is_empty
):
    full_series = make_surname_series(spark, "AB", "AB")
    series = SnapshotSeries(
        without(full_series, is_empty).records, full_series.snapshots
    )
    history = StoredTable(spark, str(tmp_path))
    update_history(series.before_newest(), history)
    update_history(series, history)
    expected_validity = (2, None, None) if is_empty == "20240101" else (1, 2, "removed")
    assert_rows(
        history.read().select(
            "lastname", F.month("valid_from"), F.month("valid_to"), "ended_by"
        ),
        [("A", *expected_validity), ("B", *expected_validity)],
    )


def test_change_files_rebuild_snapshots_after_rerun(spark, series, tmp_path):
    export_changes(without(series, GREATER_NAME), str(tmp_path))
    export_changes(series, str(tmp_path))
    assert len(list(tmp_path.glob("changes_*.csv"))) == len(series.snapshots)
    (header_only_file,) = tmp_path.glob("changes_20240315.csv/part-*")
    assert len(header_only_file.read_text().splitlines()) == 1
    changes_df = read_changes(spark, str(tmp_path))
    for snapshot in series.snapshots[1::2]:
        expected_df = series.only([snapshot]).rows().groupBy(*FEED_FIELDS).count()
        assert_rows(
            rebuild_list(changes_df, snapshot.snapshot_date), expected_df.collect()
        )


def make_surname_series(spark, old_surnames, new_surnames):
    names = {"feed_20240101.csv": old_surnames, "feed_20240201.csv": new_surnames}
    files = {file: [{"lastname": str(name)} for name in names[file]] for file in names}
    return SnapshotSeries.of(frame(spark, "feed_records", make_record_rows(files)))


@pytest.mark.parametrize("size", [100, 400])
def test_change_detection_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(session, "_MOST_TASK_BYTES", 16_000)
    changes_df = compute_record_changes(
        make_surname_series(spark, range(size), range(1, size + 1))
    )
    partition_sizes = dict(
        changes_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == size + 2 and max(partition_sizes) < 50


def test_heavily_duplicated_record_is_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(change_files, "_MANY_COPIES", 10)
    changes_df = compute_record_changes(
        make_surname_series(spark, "A" * 30 + "BBC", "A" * 20 + "BCD")
    )
    assert sorted("sum" in columns for columns in get_shuffled_columns(changes_df)) == [
        False,
        True,
    ]
    assert_rows(
        changes_df.select(F.month("snapshot_date"), "lastname", "copies_change"),
        [
            (1, "A", 30),
            (1, "B", 2),
            (1, "C", 1),
            (2, "A", -10),
            (2, "B", -1),
            (2, "D", 1),
        ],
    )

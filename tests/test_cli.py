"""Tests for the command-line interface. The feed row and its NPI are synthetic."""

import pytest

from rollwatch import StoredTable
from rollwatch.cli import main
from tests.comparing import assert_rows

FEED_CSV = "NPI,DOB,EXCLTYPE,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE\n1234567893,,9a,20200101,,,TX\n"


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags, *args])


def test_refresh_accepts_lookup_and_date_columns_and_reports_failure(
    spark, tmp_path, caplog
):
    lookup_path = tmp_path / "lookup.tsv"
    lookup_path.write_text("9(a)\tsecond citation\tprose\n")
    (tmp_path / "list_20240101.csv").write_text(FEED_CSV)
    options = {"landing": tmp_path, "prefix": "list", "table": "from_command_line"}
    assert (
        run("refresh", "--date-columns", "dob", authorities=lookup_path, **options) == 0
    )
    (tmp_path / "list_20240201.csv").write_text("")
    assert run("refresh", **options) == 1
    assert "list_20240201.csv is empty" in caplog.text
    assert_rows(
        spark.table("from_command_line").select("wvrstate", "ssa_num"), [("TX", "9(a)")]
    )


def test_reenrich_succeeds_after_refresh_and_catalog_reset(spark, odd_dir, tmp_path):
    (tmp_path / "feed_20240101.csv").write_text(FEED_CSV.replace("9a", "9b"))
    target = {"table": "compliance.exclusions"}
    assert run("refresh", landing=tmp_path, format="orc", **target) == 0
    spark.sql("DROP SCHEMA compliance CASCADE")
    assert run("reenrich", data=odd_dir, **target) == 0
    assert_rows(spark.table("compliance.exclusions").select("ssa_num"), [("9(b)",)])
    assert all(
        file.endswith(".orc") for file in spark.table(target["table"]).inputFiles()
    )


def test_collected_records_can_be_queried_and_streamed(spark, tmp_path):
    (tmp_path / "feed_20240101.csv").write_text(FEED_CSV)
    data_dir, output_dir, state_dir = (
        tmp_path / name for name in ("data", "output", "state")
    )
    assert run("collect-records", landing=tmp_path, data=data_dir) == 0
    assert run("query", "snapshot_diff", data=data_dir, output=output_dir) == 0
    assert_rows(spark.read.parquet(str(output_dir)).select("change_kind"), [("added",)])
    assert run("stream", "stream_npi_watchlist", data=data_dir, state=state_dir) == 0
    assert_rows(
        spark.read.parquet(str(state_dir / "watchlist")).select("npi"),
        [("1234567893",)],
    )
    assert (state_dir / "stream_id").read_text() in (
        state_dir / "checkpoint" / "metadata"
    ).read_text()


def test_expire_removes_old_files_and_inventory_lists_retained_files(spark, tmp_path):
    landing_dir, data_dir, output_dir = (
        tmp_path / name for name in ("landing", "data", "output")
    )
    landing_dir.mkdir()
    for day in ("01", "02", "03"):
        (landing_dir / f"feed_202401{day}.csv").write_text(FEED_CSV)
    assert run("expire", landing=landing_dir, keep_days=1) == 0
    assert run("inventory", landing=landing_dir, data=data_dir) == 0
    assert run("query", "snapshot_catalog", data=data_dir, output=output_dir) == 0
    retained_files = [("feed_20240102.csv",), ("feed_20240103.csv",)]
    assert_rows(
        spark.read.parquet(str(output_dir)).select("entry_name"), retained_files
    )
    assert_rows(
        spark.read.parquet(f"{data_dir}/snapshot_headers.parquet").select("file_name"),
        retained_files,
    )


def test_archive_and_line_commands_write_partitioned_tables(spark, odd_dir, tmp_path):
    assert run("archive", data=odd_dir, path=tmp_path / "archive") == 0
    assert not spark.read.parquet(str(tmp_path / "archive")).isEmpty()
    for command in ("load-lines", "recover-lines"):
        assert (
            run(
                command,
                data=odd_dir,
                path=tmp_path / "good",
                quarantine=tmp_path / "bad",
            )
            == 0
        )
    recovered_flags_df = (
        spark.read.parquet(str(tmp_path / "good")).select("recovered").distinct()
    )
    assert_rows(recovered_flags_df, [(0,), (1,)])


@pytest.mark.parametrize(
    "command", ["register", "history", "consolidate", "party-sketches", "prefilter"]
)
def test_command_populates_stored_table(spark, odd_dir, tmp_path, command):
    assert run(command, data=odd_dir, path=tmp_path) == 0
    assert not StoredTable(spark, str(tmp_path)).read().isEmpty()


def test_as_of_deduplicates_requested_dates(spark, odd_dir, tmp_path):
    history_dir = tmp_path / "history"
    output_dir = tmp_path / "output"
    assert run("history", data=odd_dir, path=history_dir) == 0
    assert (
        run(
            "as-of",
            "2024-01-31",
            "2024-01-31",
            "2020-01-01",
            path=history_dir,
            output=output_dir,
        )
        == 0
    )
    first_versions_df = (
        StoredTable(spark, str(history_dir)).read().filter("valid_from = '2024-01-01'")
    )
    assert spark.read.parquet(str(output_dir)).count() == first_versions_df.count() > 0


def test_land_writes_downloads_to_landing_directory(spark, odd_dir, tmp_path):
    assert run("land", data=odd_dir, landing=tmp_path) == 0
    assert (tmp_path / "north_20240101.csv").is_dir()


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "screen_claims\n    Every role of a claim" in capsys.readouterr().out

"""Streaming queries over a data directory.

Each query stores its tables and checkpoint in ``state_dir``, processes all available files and
returns its result table. Reusing a ``state_dir`` resumes from the checkpoint; the default is a new
path in the scratch directory. Given a trigger ``interval`` such as '5 minutes', the query keeps
running instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.authorities import load_authorities
from rollwatch.plans.screening.periods import build_exclusion_index
from rollwatch.plans.snapshots import load_latest_list
from rollwatch.sources.datasets import load, load_stream
from rollwatch.streaming import claims, downloads, lists, retroactive
from rollwatch.streaming.sink import StreamState, get_latest_rows


def stream_refresh_newest(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh the published list as newer snapshots arrive, ignoring older ones."""
    state = StreamState(spark, state_dir)
    published = state.table("published")
    authorities_df = load_authorities(spark, data_dir)
    process_batch = partial(
        lists.follow_newest_snapshot, lookup=authorities_df, published=published
    )
    state.run(load_stream(spark, data_dir, "feed_records"), process_batch, interval)
    return published.read().select(
        "record_id",
        "lastname",
        "firstname",
        "busname",
        "npi",
        "dob",
        "excltype",
        "excldate",
        "ssa_num",
        "_input_file_date",
    )


def stream_npi_watchlist(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track every NPI ever published, with its first and last seen dates and record count."""
    state = StreamState(spark, state_dir)
    watchlist = state.table("watchlist")
    updates_df = lists.build_npi_watchlist(load_stream(spark, data_dir, "feed_records"))
    state.run(updates_df, lambda batch: watchlist.write(batch, batch.rows), interval)
    return get_latest_rows(watchlist.read(), ["npi"])


def stream_download_quality(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running line counts by download and outcome, and quarantine invalid lines."""
    state = StreamState(spark, state_dir)
    counts = state.table("counts")
    process_batch = partial(
        downloads.track_line_quality,
        downloads=load(spark, data_dir, "downloads"),
        counts=counts,
        quarantine=state.table("quarantine"),
    )
    state.run(load_stream(spark, data_dir, "download_lines"), process_batch, interval)
    return get_latest_rows(counts.read(), downloads.COUNT_KEYS)


def stream_screen_claims(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit one alert per claim with an excluded provider, using the list loaded at startup."""
    state = StreamState(spark, state_dir)
    alerts = state.table("alerts")
    periods = build_exclusion_index(load_latest_list(spark, data_dir))
    process_batch = partial(claims.raise_alerts, periods=periods, alerts=alerts)
    state.run(load_stream(spark, data_dir, "claims"), process_batch, interval)
    return alerts.read().select(*claims.ALERT_COLUMNS)


def stream_daily_exposure(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily claim counts and paid amounts, both overall and for excluded providers."""
    state = StreamState(spark, state_dir)
    totals = state.table("totals")
    process_batch = partial(
        claims.add_daily_exposure,
        periods=build_exclusion_index(load_latest_list(spark, data_dir)),
        counted=state.table("counted"),
        totals=totals,
    )
    state.run(load_stream(spark, data_dir, "claims"), process_batch, interval)
    return get_latest_rows(totals.read(), ["received_day"])


def stream_retroactive_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert on claims received before the exclusion covering them was published."""
    state = StreamState(spark, state_dir)
    tables = retroactive.AlertTables(*map(state.table, ("periods", "roles", "alerts")))
    stream_df = retroactive.union_streams(
        load_stream(spark, data_dir, "feed_records"),
        load_stream(spark, data_dir, "claims"),
    )
    state.run(stream_df, partial(retroactive.update_alerts, tables=tables), interval)
    return retroactive.get_active_alerts(tables.alerts.read())

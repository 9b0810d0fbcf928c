"""Refresh and consolidate the regional lists, each of which has its own schema."""

import hashlib
import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
)

from rollwatch.errors import SnapshotError
from rollwatch.feed import SNAPSHOT_DATE_COLUMN
from rollwatch.functions.csv_records import split_record
from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.headers import disambiguate_names
from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.rows import optimizer_barrier
from rollwatch.operators.columns import union_by_name
from rollwatch.plans.ingest.downloads import (
    download_verdicts,
    join_downloads,
    land_downloads,
    get_latest_downloads,
    filter_successful_downloads,
    with_header_names,
)
from rollwatch.plans.ingest.refresh import refresh
from rollwatch.plans.snapshots import get_listed_npis
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.workspace import materialize

_log = logging.getLogger(__name__)

_COMMON_COLUMNS = {
    "feed_prefix": "string",
    "lastname": "string",
    "firstname": "string",
    "busname": "string",
    "npi": "string",
    "dob": "date",
    "excltype": "string",
    "excldate": "date",
    "reindate": "date",
    "waiverdate": "date",
    "wvrstate": "date",
    "ssa_num": "string",
    SNAPSHOT_DATE_COLUMN: "timestamp_ntz",
}


@dataclass(frozen=True)
class FeedOutcome:
    """The result of refreshing one feed. ``failure`` is None if its ``table`` was replaced."""

    feed_prefix: str
    table: str
    failure: str | None


def get_feed_table_name(table_prefix: str, feed_prefix: str) -> str:
    """Return a feed's table name, hashing ``feed_prefix`` if it is not a simple identifier."""
    if not re.fullmatch("[a-z0-9_]{1,64}", feed_prefix):
        feed_prefix = hashlib.sha256(feed_prefix.encode()).hexdigest()[:24]
    return f"{table_prefix}_{feed_prefix}"


def refresh_feeds(
    downloads: DataFrame,
    lines: DataFrame,
    lookup: DataFrame,
    landing: str,
    table_prefix: str,
    location: str | None = None,
    feeds_at_once: int = 8,
) -> list[FeedOutcome]:
    """Land all successful downloads, then replace one table per feed from its latest snapshot.

    A rejected feed is logged and returned with its failure reason; it keeps its old table and
    does not block other feeds. Each feed's latest download is validated line by line first,
    because two malformed lines can parse as one valid record in the landed file. Cluster and
    storage errors are raised once the other feeds have finished.
    """
    spark = downloads.sparkSession
    land_downloads(downloads, lines, landing)
    validation_results = download_verdicts(
        get_latest_downloads(filter_successful_downloads(downloads), "feed_prefix"),
        lines,
    )
    feeds = (
        downloads.select("feed_prefix")
        .distinct()
        .join(validation_results, "feed_prefix", "left")
    )

    def refresh_feed(feed: Row) -> FeedOutcome:
        prefix = feed.feed_prefix
        table = get_feed_table_name(table_prefix, feed.feed_prefix)
        if feed.verdict != "ok":
            return FeedOutcome(prefix, table, feed.verdict or "no_successful_download")
        table_path = f"{location}/{table}" if location else None
        try:
            refresh(
                spark,
                landing,
                prefix,
                lookup,
                exact=True,
                table=table,
                location=table_path,
            )
        except SnapshotError as error:
            return FeedOutcome(prefix, table, str(error))
        return FeedOutcome(prefix, table, None)

    with ThreadPoolExecutor(feeds_at_once) as pool:
        pending = sorted(feeds.select("feed_prefix", "verdict").collect())
        thread_target = inheritable_thread_target(spark)(refresh_feed)
        futures = [pool.submit(thread_target, feed) for feed in pending]
    outcomes = [future.result() for future in futures]
    for outcome in outcomes:
        if outcome.failure:
            _log.warning(
                "Feed %r was not refreshed: %s", outcome.feed_prefix, outcome.failure
            )
    return outcomes


def read_refreshed_rows(spark: SparkSession, outcomes: list[FeedOutcome]) -> DataFrame:
    """Union the screening columns of all refreshed feeds, with nulls for missing columns."""
    tables = (
        spark.table(outcome.table)
        # The lookup column is suffixed if the feed has a column with the same name.
        .withColumnRenamed("ssa_num_y", "ssa_num").withColumn(
            "feed_prefix", lit(outcome.feed_prefix)
        )
        for outcome in outcomes
        if outcome.failure is None
    )
    return union_by_name(spark, tables, _COMMON_COLUMNS)


def get_latest_headers(downloads: DataFrame) -> DataFrame:
    """Return each feed's latest successful download with its header ``names``, if parseable."""
    latest_downloads = with_header_names(
        get_latest_downloads(filter_successful_downloads(downloads), "feed_prefix")
    )
    return latest_downloads.filter(isnotnull("names"))


def align_records(
    headers: DataFrame, lines: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Combine the well-formed records of the given downloads, aligned by normalized column name.

    The result has ``feed_prefix``, ``line_id``, the given ``columns`` and then every other
    column found in any header. A column is null for feeds that do not have it.
    """
    reserved_columns = ("feed_prefix", "line_id")
    names = disambiguate_names("names", reserved=reserved_columns).alias("names")
    materialized_headers = materialize(
        headers.select("download_id", "feed_prefix", names), "headers"
    ).frame
    name_rows = (
        materialized_headers.select(explode("names").alias("name")).distinct().collect()
    )
    output_columns = [*columns, *sorted({row.name for row in name_rows} - set(columns))]
    positions = transform(
        lit(output_columns), lambda name: array_position("names", name) - 1
    )
    column_mappings = materialized_headers.select(
        "download_id",
        "feed_prefix",
        size("names").alias("header_count"),
        positions.cast("array<int>").alias("positions"),
    )
    records = (
        join_downloads(lines, column_mappings)
        .filter(col("line_text") != "")
        .withColumn("values", optimizer_barrier(split_record("line_text")))
        .filter(size("values") == col("header_count"))
    )
    values = [
        get("values", get("positions", i)).alias(name)
        for i, name in enumerate(output_columns)
    ]
    return records.select(*reserved_columns, *values)


def consolidate_lists(
    downloads: DataFrame, lines: DataFrame, table: StoredTable
) -> None:
    """Overwrite ``table`` with the latest list of every feed with exactly one ``npi`` column."""
    npi_columns = F.filter("names", lambda name: name == "npi")
    headers = get_latest_headers(downloads).filter(size(npi_columns) == 1)
    table.replace(align_records(headers, lines, ("npi", "excldate")))


def compare_with_national_list(
    consolidated: DataFrame, national_list: DataFrame
) -> DataFrame:
    """Return each usable regional NPI with its feeds and whether it is on the national list."""
    regional_npis = (
        consolidated.filter(is_usable_npi("npi"))
        .groupBy("npi")
        .agg(
            sort_array(collect_set("feed_prefix")).alias("feed_prefixes"),
            count("*").alias("record_count"),
            F.min(parse_feed_date("excldate")).alias("first_excldate"),
        )
    )
    national_npis = get_listed_npis(national_list).withColumn(
        "on_national_list", lit(True)
    )
    return regional_npis.join(national_npis, "npi", "left").na.fill(False)

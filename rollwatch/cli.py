"""The command line: one subcommand per job that a scheduler would run."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from rollwatch.errors import SnapshotError
from rollwatch.feed import DATE_FIELDS, NATIONAL_PREFIX
from rollwatch.plans.authorities import authority_table, load_authorities
from rollwatch.plans.history.change_files import export_changes
from rollwatch.plans.history.versions import get_lists_as_of, update_history
from rollwatch.plans.ingest.archive import backfill_archive
from rollwatch.plans.ingest.downloads import land_downloads
from rollwatch.plans.ingest.feed_archive import archive_downloads
from rollwatch.plans.ingest.quarantine import load_lines, recover_records
from rollwatch.plans.ingest.records import read_landed_headers, landed_records
from rollwatch.plans.ingest.refresh import reenrich, refresh
from rollwatch.plans.ingest.regional import consolidate_lists, refresh_feeds
from rollwatch.plans.ingest.register import merge_into_register
from rollwatch.plans.ingest.retention import RETENTION_DAYS, expire_snapshots
from rollwatch.plans.sketches.estimates import update_party_sketches
from rollwatch.plans.sketches.prefilter import publish_prefilter
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.query_index import AREAS, discover_queries
from rollwatch.session import build_session
from rollwatch.sources.datasets import load, load_downloads
from rollwatch.sources.inventory import list_files
from rollwatch.sources.publishing import FORMATS
from rollwatch.sources.tables import StoredTable
from rollwatch.streaming import queries as streams

_log = logging.getLogger(__name__)

_OPTION_HELP = {
    "data": "folder with the input tables, each as <name>.parquet",
    "landing": "folder of dated CSV snapshots",
    "table": "catalog name of the published table",
    "table-prefix": "start of the catalog names; the feed's prefix is appended",
    "path": "folder in which the result is kept",
    "output": "new folder for the result as Parquet",
    "quarantine": "folder in which the bad lines are kept",
    "state": "folder for the stream's tables and checkpoint",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if a snapshot had to be refused."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except SnapshotError as error:
        _log.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish the newest landed snapshot as a table."""
    text = args.authorities and args.authorities.read_text(encoding="utf-8").rstrip(
        "\n"
    )
    refresh(
        spark,
        args.landing,
        args.prefix,
        authority_table(spark, text),
        date_columns=args.date_columns,
        table=args.table,
        location=args.location,
        format=args.format,
        min_percent=args.min_percent,
    )


def _reenrich(spark: SparkSession, args: Namespace) -> None:
    """Bring a published table up to the current edition of the lookup."""
    lookup = load_authorities(spark, args.data, unique_keys=True)
    reenrich(lookup, args.table, args.location, args.format)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land the successful downloads as dated CSV snapshots."""
    land_downloads(*load_downloads(spark, args.data), args.landing)


def _refresh_feeds(spark: SparkSession, args: Namespace) -> None:
    """Land the downloads and publish one table per feed."""
    downloads, lines = load_downloads(spark, args.data)
    lookup = load_authorities(spark, args.data)
    feeds = refresh_feeds(
        downloads, lines, lookup, args.landing, args.table_prefix, args.location
    )
    failed = [feed.feed_prefix for feed in feeds if feed.failure]
    if failed:
        raise SnapshotError(
            f"{len(failed)} of {len(feeds)} feeds kept their old table: {failed}"
        )


def _load_lines(spark: SparkSession, args: Namespace) -> None:
    """Store the good records of the downloads, and set the bad lines aside."""
    load_lines(
        *load_downloads(spark, args.data),
        args.path,
        StoredTable(spark, args.quarantine),
    )


def _recover_lines(spark: SparkSession, args: Namespace) -> None:
    """Move the short and oddly quoted records from the quarantine to the stored ones."""
    downloads = load(spark, args.data, "downloads")
    recover_records(downloads, args.path, StoredTable(spark, args.quarantine))


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move all but each feed's newest, recent and monthly snapshots to the folder _expired."""
    expire_snapshots(spark, args.landing, args.keep_days)


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Write landing_files and snapshot_headers for a landing folder into a data folder."""
    list_files(spark, args.landing).write.parquet(f"{args.data}/landing_files.parquet")
    read_landed_headers(spark, args.landing).write.parquet(
        f"{args.data}/snapshot_headers.parquet"
    )


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Store the newest regional lists as one table."""
    consolidate_lists(*load_downloads(spark, args.data), StoredTable(spark, args.path))


def _archive_feeds(spark: SparkSession, args: Namespace) -> None:
    """Land the downloads and add them to one archive, whatever their columns."""
    refused = archive_downloads(
        *load_downloads(spark, args.data), args.landing, args.path
    )
    if count := refused.count():
        raise SnapshotError(f"{count} snapshots were left out")


def _collect_records(spark: SparkSession, args: Namespace) -> None:
    """Write the records of all landed snapshots as feed_records into a new data folder."""
    records = landed_records(spark, args.landing, args.prefix)
    records.write.parquet(f"{args.data}/feed_records.parquet")


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add the snapshots that the archive lacks."""
    lookup = load_authorities(spark, args.data)
    backfill_archive(_load_snapshot_series(spark, args), lookup, args.path)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Merge new snapshots into the register of all listings."""
    merge_into_register(
        _load_snapshot_series(spark, args), StoredTable(spark, args.path)
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Bring the table of listing versions up to date."""
    update_history(_load_snapshot_series(spark, args), StoredTable(spark, args.path))


def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Write the list as it stood on the given days, from a stored history."""
    get_lists_as_of(StoredTable(spark, args.path).read(), args.days).write.parquet(
        args.output
    )


def _export_changes(spark: SparkSession, args: Namespace) -> None:
    """Write a change file for every snapshot."""
    export_changes(_load_snapshot_series(spark, args), args.path)


def _party_sketches(spark: SparkSession, args: Namespace) -> None:
    """Add the sketches of distinct parties for new snapshots."""
    update_party_sketches(
        _load_snapshot_series(spark, args), StoredTable(spark, args.path)
    )


def _prefilter(spark: SparkSession, args: Namespace) -> None:
    """Publish the compact summary of the listed provider numbers."""
    publish_prefilter(
        _load_snapshot_series(spark, args).last(1).rows(), StoredTable(spark, args.path)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a stream."""
    discover_queries(streams)[args.name](spark, args.data, args.state, args.interval)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query, and write or show its result."""
    result = discover_queries(*AREAS)[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load_snapshot_series(spark: SparkSession, args: Namespace) -> SnapshotSeries:
    return SnapshotSeries.of(load(spark, args.data, "feed_records"), args.prefix)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollwatch", description="Publish and screen exclusion lists."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *required: str, by_prefix: bool = False
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option in required:
            options.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        if by_prefix:
            options.add_argument(
                "--prefix", default=NATIONAL_PREFIX, help="start of the names"
            )
        if "table" in required or "table-prefix" in required:
            options.add_argument(
                "--location", help="folder for the rows; default: the warehouse"
            )
        return options

    publish = command(_refresh, "landing", "table", by_prefix=True)
    publish.add_argument(
        "--authorities", type=Path, help="tab-separated lookup of legal bases"
    )
    publish.add_argument(
        "--date-columns", nargs="*", default=DATE_FIELDS, metavar="COLUMN"
    )
    publish.add_argument(
        "--min-percent",
        type=int,
        default=0,
        help="refuse a list with less of the published rows",
    )
    for options in (publish, command(_reenrich, "data", "table")):
        options.add_argument(
            "--format", choices=FORMATS, help="default: the table's own"
        )
    command(_land, "data", "landing")
    command(_refresh_feeds, "data", "landing", "table-prefix")
    for run in (_load_lines, _recover_lines):
        command(run, "data", "path", "quarantine")
    expire = command(_expire, "landing")
    expire.add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS, help="days before the newest"
    )
    command(_inventory, "landing", "data")
    command(_consolidate, "data", "path")
    command(_archive_feeds, "data", "landing", "path")
    command(_collect_records, "landing", "data", by_prefix=True).set_defaults(prefix="")
    for run in (
        _archive,
        _register,
        _history,
        _export_changes,
        _party_sketches,
        _prefilter,
    ):
        command(run, "data", "path", by_prefix=True)
    as_of = command(_as_of, "path", "output")
    as_of.add_argument(
        "days", nargs="+", type=date.fromisoformat, help="days such as 2024-06-30"
    )
    stream = _add_query_names(
        command(_stream, "data", "state"), discover_queries(streams)
    )
    stream.add_argument(
        "--interval", help="keep running and poll this often, e.g. '5 minutes'"
    )
    query = _add_query_names(command(_query, "data"), discover_queries(*AREAS))
    query.add_argument("--output", help=_OPTION_HELP["output"])
    return parser


def _add_query_names(
    options: ArgumentParser, queries: dict[str, Callable]
) -> ArgumentParser:
    options.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(q)}" for name, q in queries.items()
    )
    return options

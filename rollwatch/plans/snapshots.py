"""Access a table of feed records as a series of dated snapshots.

"Latest" always means the latest file, never the latest row per party: the publisher
removes reinstated parties, and a row from an older file would reintroduce them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    sequence,
    trim,
    trunc,
)

from rollwatch.errors import SnapshotError
from rollwatch.feed import NATIONAL_PREFIX, PARTY_FIELDS
from rollwatch.functions.dates import parse_filename_date, date_literal
from rollwatch.functions.identity import address_keys
from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.rows import optimizer_barrier
from rollwatch.functions.text import folded
from rollwatch.operators.joins import broadcast_if_small
from rollwatch.sources.datasets import load

_CALENDAR_ROW_BYTES = 72


class Snapshot(NamedTuple):
    """A single snapshot file. Snapshots sort by date, then by file name."""

    snapshot_date: date
    file_name: str


@dataclass(frozen=True)
class SnapshotSeries:
    """Feed records and the snapshots selected from them, ordered oldest first."""

    records: DataFrame
    snapshots: tuple[Snapshot, ...]

    @classmethod
    def of(cls, records: DataFrame, prefix: str = NATIONAL_PREFIX) -> "SnapshotSeries":
        """Build a series from ``<prefix>*yyyyMMdd.csv`` files, keeping the greatest name per date.

        Reads only ``file_name`` and collects at most one name per date to the driver.
        """
        files_per_date = (
            _files(records, prefix).groupBy("day").agg(F.max("file_name")).collect()
        )
        return cls(
            records,
            tuple(sorted(Snapshot(day, name) for day, name in files_per_date if day)),
        )

    @classmethod
    def newest_of(
        cls, records: DataFrame, prefix: str = NATIONAL_PREFIX
    ) -> "SnapshotSeries":
        """Return the same series as ``of(records, prefix).last(1)``, collecting only one name."""
        latest = _files(records, prefix).orderBy(desc("day"), desc("file_name")).take(1)
        return cls(records, tuple(Snapshot(day, name) for day, name in latest if day))

    @property
    def dates(self) -> list[date]:
        """The snapshot dates, oldest first."""
        return [snapshot.snapshot_date for snapshot in self.snapshots]

    @property
    def names_by_date(self) -> dict[str, str]:
        """File names by ISO date, the format that stored tables use to track loaded snapshots."""
        return {day.isoformat(): name for day, name in self.snapshots}

    def newest_date(self) -> Column:
        """Return the latest snapshot date as a literal column, or null for an empty series."""
        return date_literal(max(self.dates, default=None))

    def only(self, snapshots: Iterable[Snapshot]) -> "SnapshotSeries":
        """Return a series containing only the given snapshots."""
        return SnapshotSeries(self.records, tuple(snapshots))

    def last(self, count: int) -> "SnapshotSeries":
        """Return the latest ``count`` snapshots."""
        return self.only(self.snapshots[-count:])

    def before_newest(self) -> "SnapshotSeries":
        """Return the series without its latest snapshot."""
        return self.only(self.snapshots[:-1])

    def not_yet_in(self, loaded: Mapping[str, str]) -> "SnapshotSeries":
        """Return the snapshots that are missing from ``loaded`` or supersede one of its files.

        ``loaded`` is a ``names_by_date`` mapping. For a given date, the greater name supersedes.
        """
        return self.only(
            snapshot
            for snapshot in self.snapshots
            if snapshot.file_name > loaded.get(snapshot.snapshot_date.isoformat(), "")
        )

    def covering(self, loaded: Mapping[str, str]) -> "SnapshotSeries":
        """Validate that this series can rebuild a table containing ``loaded``, and return self."""
        available = self.names_by_date
        missing = [
            name for day, name in loaded.items() if available.get(day, "") < name
        ]
        if missing:
            raise SnapshotError(f"A rebuild needs the records of {sorted(missing)}")
        return self

    def calendar(self) -> DataFrame:
        """Return one row per snapshot with the dates of its adjacent snapshots.

        The columns are ``file_name``, ``snapshot_date``, ``previous_date`` and ``next_date``.
        """
        file_names = [snapshot.file_name for snapshot in self.snapshots]
        padded_dates = [None, *self.dates, None]
        table = pa.table(
            {
                "file_name": pa.array(file_names, pa.string()),
                "snapshot_date": pa.array(self.dates, pa.date32()),
                "previous_date": pa.array(padded_dates[:-2], pa.date32()),
                "next_date": pa.array(padded_dates[2:], pa.date32()),
            }
        )
        return self.records.sparkSession.createDataFrame(table)

    def rows(self) -> DataFrame:
        """Return the snapshots' records with the ``calendar`` dates and null strings as ``''``."""
        file_names = [snapshot.file_name for snapshot in self.snapshots]
        # Predicate pushdown lets the scan skip the other files' row groups.
        records = self.records.filter(col("file_name").isin(file_names)).na.fill("")
        if len(file_names) == 1:
            null_date = date_literal(None)
            return records.withColumns(
                {
                    "snapshot_date": self.newest_date(),
                    "previous_date": null_date,
                    "next_date": null_date,
                }
            )
        calendar_bytes = sum(_CALENDAR_ROW_BYTES + len(name) for name in file_names)
        return records.join(
            broadcast_if_small(self.calendar(), calendar_bytes), "file_name"
        )

    def with_snapshot_in_force(self, df: DataFrame, date_column: str) -> DataFrame:
        """As-of join the latest ``snapshot_date`` on or before ``date_column``, or null if none.

        Snapshots are bucketed by the months in which they were current, so each row is compared
        with at most 32. Even 10,000 years is only 120,000 months, so broadcasting is always safe.
        """
        start_date = col("snapshot_date")
        end_date = coalesce("next_date", "snapshot_date")
        months = sequence(
            trunc(start_date, "month"), end_date, expr("INTERVAL 1 MONTH")
        )
        buckets_df = self.calendar().select(
            start_date, "next_date", explode(months).alias("_month")
        )
        join_condition = [
            col("_month") == trunc(least(date_column, self.newest_date()), "month"),
            start_date <= col(date_column),
            isnull("next_date") | (col(date_column) < col("next_date")),
        ]
        return df.join(broadcast(buckets_df), join_condition, "left").select(
            *df.columns, start_date
        )


def get_latest_snapshot(records: DataFrame, prefix: str = NATIONAL_PREFIX) -> DataFrame:
    """Return the latest snapshot's rows in the format of ``SnapshotSeries.rows``."""
    return SnapshotSeries.newest_of(records, prefix).rows()


def get_dated_records(records: DataFrame, prefix: str = NATIONAL_PREFIX) -> DataFrame:
    """Return the rows of a feed's dated files with ``snapshot_date``. Supports streaming input."""
    return (
        records.filter(col("file_name").startswith(prefix))
        .withColumn(
            "snapshot_date", optimizer_barrier(parse_filename_date("file_name"))
        )
        .filter(col("snapshot_date").isNotNull())
        .na.fill("")
    )


def has_party_name() -> Column:
    """Return a predicate matching rows with a non-blank last name or business name."""
    return (trim("lastname") != "") | (trim("busname") != "")


def get_party_rows(df: DataFrame) -> DataFrame:
    """Return the rows that name a person or business, with the party fields normalized."""
    return df.filter(has_party_name()).withColumns(
        {name: folded(name) for name in PARTY_FIELDS}
    )


def get_rows_with_address(df: DataFrame) -> DataFrame:
    """Return the rows that have both an address and a postal code, with their ``address_keys``."""
    keyed_df = df.withColumns(address_keys())
    return keyed_df.filter((col("address_key") != "") & (col("zip5") != ""))


def get_listed_npis(list_df: DataFrame) -> DataFrame:
    """Return the distinct usable NPIs on a list."""
    return list_df.filter(is_usable_npi("npi")).select("npi").distinct()


def load_series(spark: SparkSession, data_dir: str) -> SnapshotSeries:
    """Load the national feed's snapshot series from ``data_dir``."""
    return SnapshotSeries.of(load(spark, data_dir, "feed_records"))


def load_latest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest national list from ``data_dir``."""
    return get_latest_snapshot(load(spark, data_dir, "feed_records"))


def _files(records: DataFrame, prefix: str) -> DataFrame:
    names_df = (
        records.filter(col("file_name").startswith(prefix))
        .select("file_name")
        .distinct()
    )
    return names_df.select(parse_filename_date("file_name").alias("day"), "file_name")

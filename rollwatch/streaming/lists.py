"""Tables maintained incrementally from feed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_date

from rollwatch.feed import SNAPSHOT_DATE_COLUMN
from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.npi import is_usable_npi
from rollwatch.plans.ingest.refresh import clean_records
from rollwatch.plans.snapshots import SnapshotSeries, get_dated_records
from rollwatch.streaming.sink import MicroBatch, BatchTable


def follow_newest_snapshot(
    batch: MicroBatch, lookup: DataFrame, published: BatchTable
) -> None:
    """Keep ``published`` in sync with the cleaned records of the latest snapshot file seen so far.

    A newer file overwrites the table, further records from the same file are appended, and older
    files are ignored. Each row includes its ``file_name``.
    """
    latest = SnapshotSeries.newest_of(batch.rows)
    cleaned_df = clean_records(latest.rows(), lookup, keeping=["file_name"])
    existing_df = published.before(batch, cleaned_df.schema).select(
        to_date(SNAPSHOT_DATE_COLUMN), "file_name"
    )
    incoming = latest.snapshots
    current = tuple(existing_df.take(1))
    if incoming >= current:
        published.write_partition(
            cleaned_df.write, batch.number, alone=incoming > current
        )


def build_npi_watchlist(records_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming records into one row per usable NPI.

    All aggregates are minimums, maximums or counts, so the result is independent of arrival order.
    When streaming, each micro-batch emits updated rows only for the NPIs it contains.
    """
    latest_record = F.max(struct("snapshot_date", "record_id", "excltype"))
    return (
        get_dated_records(records_df)
        .filter(is_usable_npi("npi"))
        .groupBy("npi")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            count("*").alias("row_count"),
            F.min(parse_feed_date("excldate")).alias("first_excldate"),
            latest_record.excltype.alias("latest_excltype"),
        )
    )

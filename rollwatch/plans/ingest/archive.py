"""Date-partitioned archive of all landed snapshots, cleaned the same way as the published list."""

from datetime import date
from itertools import batched
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, url_encode

from rollwatch.feed import SNAPSHOT_DATE_COLUMN
from rollwatch.plans.ingest.refresh import clean_records
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.sources.partitions import PartitionedTable

SUMMARY_INPUT_SCHEMA = f"{SNAPSHOT_DATE_COLUMN} timestamp_ntz, excltype string, ssa_num string, excldate date"


def get_archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the Parquet archive, laid out as ``snapshot_date=<day>/source_file=<encoded name>``."""
    return PartitionedTable(spark, path, "snapshot_date")


def backfill_archive(
    series: SnapshotSeries, lookup: DataFrame, path: str, dates_per_step: int = 16
) -> list[date]:
    """Load the snapshots missing from the archive and return their dates.

    A date partition becomes visible only once complete, and its path includes the source file name.
    The directories alone therefore track load state, and a restart repeats at most one batch. An
    existing partition is overwritten only by a file for the same date whose name sorts later.
    """
    archive = get_archive_table(lookup.sparkSession, path)
    loaded = {
        day: unquote_plus(name) for day, name in archive.partitions("source_file")
    }
    pending = series.not_yet_in(loaded)
    for batch in map(series.only, batched(pending.snapshots, dates_per_step)):
        rows = batch.rows().withColumn("source_file", url_encode("file_name"))
        cleaned = clean_records(rows, lookup, keeping=["snapshot_date", "source_file"])
        archive.write_partitions(cleaned, "source_file")
    return pending.dates


def summarize_archive(archived: DataFrame) -> DataFrame:
    """Compute control totals per snapshot and exclusion code, for source reconciliation."""
    return archived.groupBy(SNAPSHOT_DATE_COLUMN, "excltype").agg(
        count("*").alias("row_count"),
        count("ssa_num").alias("matched_count"),
        count("excldate").alias("dated_count"),
        F.min("excldate").alias("first_excldate"),
        F.max("excldate").alias("last_excldate"),
    )

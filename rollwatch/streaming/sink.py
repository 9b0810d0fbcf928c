"""Exactly-once writes of streaming micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from rollwatch.sources.folders import Folder
from rollwatch.sources.partitions import PartitionedTable
from rollwatch.sources.workspace import scratch_path

BATCH_ID = "batch_id"
_STREAM_ID_FILE = "stream_id"


class MicroBatch(NamedTuple):
    """One micro-batch. After a failure, Spark replays it with the same rows and batch ID."""

    rows: DataFrame
    number: int


class BatchTable(PartitionedTable):
    """A Parquet table partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BATCH_ID)

    def before(self, batch: MicroBatch, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns and ``batch_id`` from all earlier batches."""
        return self._with(schema).filter(col(BATCH_ID) < batch.number)

    def written_by(self, batch: MicroBatch, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns and ``batch_id`` from this batch's partition."""
        return self._with(schema).filter(col(BATCH_ID) == batch.number)

    def write(self, batch: MicroBatch, df: DataFrame) -> None:
        """Write ``df`` to the batch's partition, overwriting any earlier attempt."""
        self.write_partition(df.write, batch.number)

    def accumulate(
        self,
        batch: MicroBatch,
        df: DataFrame,
        keys: Sequence[str],
        totals: Sequence[Column],
    ) -> None:
        """For each key in ``df``, upsert ``totals`` over its new rows and latest stored row."""
        previous_df = get_latest_rows(self.before(batch, df.schema), keys)
        combined_df = df.withColumn("is_new", lit(True)).unionByName(previous_df, True)
        merged_df = combined_df.groupBy(*keys).agg(
            *totals, bool_or("is_new").alias("is_new")
        )
        self.write(batch, merged_df.filter("is_new").drop("is_new"))

    def _with(self, schema: StructType) -> DataFrame:
        return self.read(StructType([*schema, StructField(BATCH_ID, LongType())]))


def get_latest_rows(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve a stream's upserts to the row with the highest ``batch_id`` for each key."""
    values = struct(*changes_df.drop(BATCH_ID, *keys).columns)
    latest_df = changes_df.groupBy(*keys).agg(max_by(values, BATCH_ID).alias("latest"))
    return latest_df.select(*keys, "latest.*")


class StreamState:
    """The folder for a stream's tables and checkpoint; defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, folder or scratch_path(spark, "stream"))

    def table(self, name: str) -> BatchTable:
        """Return the stream's table with the given name."""
        return BatchTable(self._spark, f"{self._folder.path}/{name}")

    def run(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        interval: str | None = None,
    ) -> None:
        """Call ``handler`` on the new or updated rows of every uncommitted micro-batch.

        Returns once all available data is processed, unless a trigger ``interval`` is given,
        in which case it keeps polling for new data.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._claim(
                self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            )
            handler(MicroBatch(batch_df, batch_id))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        checkpoint = f"{self._folder.path}/checkpoint"
        writer.trigger(**trigger).start(
            checkpointLocation=checkpoint
        ).awaitTermination()

    def _claim(self, stream_id: str) -> None:
        """Record this stream as the folder's owner, or raise if another stream owns it.

        A new checkpoint restarts batch IDs at 0 and would overwrite the existing partitions.
        """
        fs = self._folder.files
        owner_path = f"{self._folder.path}/{_STREAM_ID_FILE}"
        if not fs.exists(owner_path):
            with self._folder.staging() as staging_path:
                fs.write_text(staging_path, stream_id)
                fs.move(staging_path, owner_path)
        elif "".join(fs.lines(owner_path)) != stream_id:
            raise RuntimeError(
                f"{self._folder.path} is kept by a stream with another checkpoint"
            )

"""Validate raw CSV lines as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rollwatch.plans.ingest.downloads import validate_lines
from rollwatch.streaming.sink import MicroBatch, BatchTable

COUNT_KEYS = ("download_id", "outcome")


def track_line_quality(
    batch: MicroBatch, downloads: DataFrame, counts: BatchTable, quarantine: BatchTable
) -> None:
    """Add a batch of lines to the running ``counts`` and write invalid lines to ``quarantine``."""
    problem = col("problem")
    outcome = when(problem.endswith("_fields"), "wrong_field_count").otherwise(problem)
    validated_df = validate_lines(batch.rows, downloads).select(
        *batch.rows.columns, coalesce(outcome, lit("ok")).alias("outcome")
    )
    quarantine.write(batch, validated_df.filter(~col("outcome").isin("ok", "empty")))
    increments_df = validated_df.select(
        *COUNT_KEYS,
        lit(1).cast("long").alias("line_count"),
        col("line_id").alias("first_line_id"),
        col("line_id").alias("last_line_id"),
    )
    aggregates = [
        F.sum("line_count").alias("line_count"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    ]
    counts.accumulate(batch, increments_df, COUNT_KEYS, aggregates)

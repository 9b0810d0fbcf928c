"""Estimate distinct counts, quantiles and overlaps using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from rollwatch.feed import FEED_FIELDS, PARTY_FIELDS
from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.text import folded
from rollwatch.operators.joins import repartition_for_fanout
from rollwatch.plans.snapshots import SnapshotSeries, get_party_rows
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.workspace import materialize

# Standard errors: 0.8% (relative) for distinct counts and at most 0.006 (absolute) for overlaps.
_COUNT_SKETCH_BITS = 14
_OVERLAP_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
AGE_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def update_party_sketches(series: SnapshotSeries, sketch_table: StoredTable) -> None:
    """Store a HyperLogLog sketch per state for each unprocessed snapshot, reading only those snapshots."""
    pending = series.not_yet_in(sketch_table.notes)
    if sketch_table.exists and not pending.snapshots:
        return
    sketch = hll_sketch_agg(xxhash64(*PARTY_FIELDS), _COUNT_SKETCH_BITS)
    sketches = (
        get_party_rows(pending.rows())
        .groupBy("snapshot_date", folded("statecode").alias("statecode"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    if sketch_table.exists:
        unchanged_sketches = sketch_table.read().join(
            pending.calendar(), "snapshot_date", "left_anti"
        )
        sketches = sketches.unionByName(unchanged_sketches)
    sketch_table.replace(
        sketches, notes={**sketch_table.notes, **pending.names_by_date}
    )


def distinct_parties(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct parties by state and year; null marks a subtotal."""
    sketches_with_year = sketches.withColumn("snapshot_year", year("snapshot_date"))
    return sketches_with_year.cube("statecode", "snapshot_year").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("party_estimate"),
    )


def estimate_age_quantiles(series: SnapshotSeries) -> DataFrame:
    """Estimate the ``AGE_QUANTILES`` of days since exclusion, per snapshot and exclusion code."""
    age = datediff("snapshot_date", parse_feed_date("excldate"))
    quantiles = percentile_approx(
        "age", list(AGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        series.rows()
        .withColumn("age", age)
        .groupBy("snapshot_date", "excltype")
        .agg(
            count("age").alias("record_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
        .filter(col("record_count") > 0)
    )


def estimate_file_overlaps(records: DataFrame, files_per_block: int = 256) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct records in each pair of files.

    Records are read once and never shuffled; only one theta sketch per file is. Because the output
    has a row per file pair, files are hashed into blocks and each block pair is joined in one task.
    A sketch is shuffled once per block pair, regardless of how many files it is compared with there.
    """
    sketch = theta_sketch_agg(xxhash64(*FEED_FIELDS), _OVERLAP_SKETCH_BITS)
    file_sketches = materialize(
        records.na.fill("").groupBy("file_name").agg(sketch.alias("sketch")),
        "file_sketches",
    )
    block_count = max(1, math.ceil(file_sketches.frame.count() / files_per_block))
    file_block = pmod(F.hash("file_name"), block_count)
    paired_block = explode(sequence(lit(0), lit(block_count - 1)))
    left = file_sketches.frame.select("*", file_block, paired_block).toDF(
        "file_a", "a", "block_a", "block_b"
    )
    right = file_sketches.frame.select("*", paired_block, file_block).toDF(
        "file_b", "b", "block_a", "block_b"
    )
    join_keys = ["block_a", "block_b"]
    pairs = repartition_for_fanout(left, *join_keys).join(
        repartition_for_fanout(right, *join_keys).hint("merge"), join_keys
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", _OVERLAP_SKETCH_BITS + 2))
    overlap = least(intersection_size / union_size, lit(1.0)).alias("overlap_estimate")
    return pairs.filter(col("file_a") < col("file_b")).select(
        "file_a", "file_b", overlap
    )

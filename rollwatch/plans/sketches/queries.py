"""Entry points that run the approximate queries against a data directory.

Any tables they store are written to new paths in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.sketches import estimates, prefilter
from rollwatch.plans.snapshots import load_latest_list, load_series
from rollwatch.sources.datasets import load
from rollwatch.sources.workspace import create_scratch_table


def approx_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parties ever listed, by state and year, using sketches."""
    sketch_table = create_scratch_table(spark, "party_sketches")
    estimates.update_party_sketches(load_series(spark, data_dir), sketch_table)
    return estimates.distinct_parties(sketch_table.read())


def approx_exclusion_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days since exclusion, per snapshot and legal basis."""
    return estimates.estimate_age_quantiles(load_series(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise overlap between landed files to detect misdated, truncated or unrelated files."""
    return estimates.estimate_file_overlaps(load(spark, data_dir, "feed_records"))


def claim_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of excluded NPIs and flag candidate claims using only that filter."""
    filter_table = create_scratch_table(spark, "npi_filter")
    prefilter.publish_prefilter(load_latest_list(spark, data_dir), filter_table)
    return prefilter.prefilter_claims(load(spark, data_dir, "claims"), filter_table)

"""Run the network jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.networks import ownership, parties, referrals
from rollwatch.plans.snapshots import load_latest_list
from rollwatch.sources.datasets import load


def resolve_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common ID to the records of each person or business across all landed files."""
    return parties.resolve_party_ids(load(spark, data_dir, "feed_records"))


def ownership_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses owned directly or indirectly by an excluded provider."""
    providers = load(spark, data_dir, "providers")
    ownerships = load(spark, data_dir, "ownerships")
    return ownership.find_owned_businesses(
        load_latest_list(spark, data_dir), providers, ownerships
    )


def excluded_ownership_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excluded providers' share of each business, including indirect and cross-holdings."""
    providers = load(spark, data_dir, "providers")
    ownerships = load(spark, data_dir, "ownerships")
    return ownership.compute_excluded_shares(
        load_latest_list(spark, data_dir), providers, ownerships
    )


def referral_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's proximity to excluded providers in the shared-claim network."""
    exclusions = load_latest_list(spark, data_dir)
    return referrals.compute_proximity_scores(
        exclusions, load(spark, data_dir, "claims")
    )

"""Businesses that excluded providers own, directly or through other businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rollwatch.operators.joins import lookup_join
from rollwatch.operators.paths import find_nearest_sources
from rollwatch.operators.shares import compute_source_shares
from rollwatch.plans.snapshots import get_listed_npis


def get_current_stakes(ownerships: DataFrame) -> DataFrame:
    """Return the latest filed stake of each owner (``parent``) in another business (``node``)."""
    latest_filing = F.max(struct("filed_on", "filing_id", "share_pct"))
    return (
        ownerships.filter(col("owner_id") != col("owned_id"))
        .groupBy(col("owner_id").alias("parent"), col("owned_id").alias("node"))
        .agg((latest_filing["share_pct"].cast("double") / 100).alias("weight"))
        .filter(col("weight") > 0)
    )


def find_owned_businesses(
    exclusions: DataFrame, providers: DataFrame, ownerships: DataFrame
) -> DataFrame:
    """Find unlisted businesses that excluded providers own, with the nearest one and its hop count."""
    reachable = find_nearest_sources(
        get_current_stakes(ownerships), _filter_listed_providers(exclusions, providers)
    )
    return reachable.toDF("provider_id", "hops", "source_id")


def compute_excluded_shares(
    exclusions: DataFrame, providers: DataFrame, ownerships: DataFrame
) -> DataFrame:
    """Compute the fraction of each unlisted business ultimately owned by excluded providers."""
    shares = compute_source_shares(
        get_current_stakes(ownerships), _filter_listed_providers(exclusions, providers)
    )
    return shares.toDF("provider_id", "excluded_share")


def _filter_listed_providers(exclusions: DataFrame, providers: DataFrame) -> DataFrame:
    provider_nodes = providers.select(col("provider_id").alias("node"), "npi")
    return lookup_join(
        provider_nodes, get_listed_npis(exclusions), ["npi"], "left_semi"
    )

"""A Bloom filter of excluded NPIs that rules out most claims without reading the exclusion list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.bloom import write_bloom_filter, with_might_contain
from rollwatch.plans.screening.claims import explode_claim_roles
from rollwatch.plans.snapshots import get_listed_npis
from rollwatch.sources.tables import StoredTable


def publish_prefilter(exclusions: DataFrame, filter_table: StoredTable) -> None:
    """Store the exclusion list's usable NPIs in a Bloom filter, using three bytes per NPI."""
    write_bloom_filter(get_listed_npis(exclusions), "npi", filter_table)


def prefilter_claims(claims: DataFrame, filter_table: StoredTable) -> DataFrame:
    """Return one row per claim with a ``maybe_listed`` flag that has no false negatives."""
    checked_roles = with_might_contain(
        explode_claim_roles(claims), "npi", filter_table, "in_filter"
    )
    maybe_listed = bool_or(col("in_filter") & is_usable_npi("npi"))
    return checked_roles.groupBy("claim_id").agg(maybe_listed.alias("maybe_listed"))

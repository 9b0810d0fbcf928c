"""The network of providers who appear on the same claims."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lpad, nullif, when

from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.rows import explode_rows
from rollwatch.operators.diffusion import diffuse_scores
from rollwatch.plans.screening.claims import CLAIM_ROLES
from rollwatch.plans.snapshots import get_listed_npis


def count_shared_claims(claims: DataFrame) -> DataFrame:
    """Count the claims (``weight``) shared by each pair of NPIs ``a`` and ``b``, stored as longs."""
    npi_columns = (
        when(is_usable_npi(f"{role}_npi"), col(f"{role}_npi").try_cast("long")).alias(
            role
        )
        for role in CLAIM_ROLES
    )
    # Count a provider once per claim, even if they fill multiple roles.
    first, second, third = map(col, CLAIM_ROLES)
    distinct_npis = (first, nullif(second, first), nullif(nullif(third, first), second))
    pairs = explode_rows(*({"a": a, "b": b} for a, b in combinations(distinct_npis, 2)))
    return (
        claims.select("claim_id", *npi_columns)
        .distinct()
        .select(pairs)
        .dropna()
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(count("*").alias("weight"))
    )


def compute_proximity_scores(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Score providers from 0 to 1, weighting exclusion status and mean neighbour score equally."""
    seed_nodes = get_listed_npis(exclusions).select(
        col("npi").try_cast("long").alias("node")
    )
    return diffuse_scores(count_shared_claims(claims), seed_nodes).select(
        lpad(col("node").cast("string"), 10, "0").alias("npi"),
        col("is_marked").alias("is_listed"),
        "neighbour_count",
        col("score").alias("proximity"),
    )

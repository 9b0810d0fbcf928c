"""Score providers by how closely their billing resembles that of excluded providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asinh,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    substring,
    try_divide,
)

from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.classifier import fit_classifier, with_score
from rollwatch.operators.joins import lookup_join
from rollwatch.plans.snapshots import get_listed_npis
from rollwatch.sources.workspace import materialize

RISK_FEATURES = (
    "volume",
    "billing_share",
    "price_level",
    "markup",
    "code_variety",
    "mean_code_signal",
    "total_code_signal",
)
# Prior weight, in providers, for smoothing each code's exclusion rate toward the overall rate.
_PRIOR_PROVIDERS = 30


def compute_risk_scores(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute a risk score from 0 to 1 for each usable billing or rendering NPI in ``claims``.

    NPIs ending in 0 or 1 are ``held_out`` for evaluation: their labels are not used in
    any feature or in training.
    """
    usage = _aggregate_code_usage(exclusions, claims)
    providers = materialize(_build_provider_features(usage), "billing_profiles").frame
    model = fit_classifier(
        providers.filter(~col("held_out")), RISK_FEATURES, "is_listed"
    )
    scored = with_score(providers, model, RISK_FEATURES, "risk_score")
    return scored.select("npi", "is_listed", "held_out", "risk_score")


def _aggregate_code_usage(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claims to one row per NPI and service code, with the provider's label."""
    npis = explode(array_distinct(array("billing_npi", "rendering_npi")))
    usage = (
        claims.select(
            "claim_id", "billing_npi", "rendering_npi", "service_code", "paid_amount"
        )
        .distinct()
        .na.fill("")
        .withColumn("npi", npis)
        .groupBy("npi", "service_code")
        .agg(
            count("*").alias("claims"),
            count_if(col("npi") == col("billing_npi")).alias("billed"),
            count(log("paid_amount")).alias("priced"),
            F.sum(log("paid_amount")).alias("log_paid"),
        )
        .filter(is_usable_npi("npi"))
    )
    labels = get_listed_npis(exclusions).withColumn("is_listed", lit(True))
    labelled = lookup_join(usage, labels, ["npi"], "left").na.fill(False)
    is_held_out = substring("npi", -1, 1).isin("0", "1")
    return materialize(labelled.withColumn("held_out", is_held_out), "code_usage").frame


def _build_provider_features(usage: DataFrame) -> DataFrame:
    """Compute the ``RISK_FEATURES`` for each provider.

    A code's signal is the log ratio of its providers' smoothed exclusion rate to the base rate.
    It uses leave-one-out encoding so that a provider's own label does not leak into its signal.
    """
    code_stats = usage.groupBy("service_code").agg(
        F.sum(_is_training_example()).alias("users"),
        F.sum(_is_positive_training_example()).alias("listed_users"),
        try_divide(F.sum("log_paid"), F.sum("priced")).alias("log_price"),
    )
    example_count, positive_count = usage.agg(
        F.sum(_is_training_example()), F.sum(_is_positive_training_example())
    ).first()
    base_rate = ((positive_count or 0) + 1) / ((example_count or 0) + 2)
    smoothed_positives = (
        col("listed_users")
        - _is_positive_training_example()
        + _PRIOR_PROVIDERS * base_rate
    )
    smoothed_total = col("users") - _is_training_example() + _PRIOR_PROVIDERS
    signal = log(smoothed_positives / smoothed_total / base_rate)
    claim_count = F.sum("claims")
    total_log_markup = F.sum(col("log_paid") - col("priced") * col("log_price"))
    return (
        lookup_join(usage, code_stats, ["service_code"])
        .groupBy("npi", "is_listed", "held_out")
        .agg(
            log(claim_count).alias("volume"),
            (F.sum("billed") / claim_count).alias("billing_share"),
            (F.sum(col("claims") * col("log_price")) / claim_count).alias(
                "price_level"
            ),
            (total_log_markup / (F.sum("priced") + 1)).alias("markup"),
            (count("*") / claim_count).alias("code_variety"),
            (F.sum(col("claims") * signal) / claim_count).alias("mean_code_signal"),
            asinh(F.sum(col("claims") * signal)).alias("total_code_signal"),
        )
    )


def _is_training_example() -> Column:
    return (~col("held_out")).cast("int")


def _is_positive_training_example() -> Column:
    return (~col("held_out") & col("is_listed")).cast("int")

"""Entry points that run the screening jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.authorities import load_authorities
from rollwatch.plans.screening import claims, enrollment, providers, takeovers, verdicts
from rollwatch.plans.snapshots import get_latest_snapshot, load_latest_list, load_series
from rollwatch.sources.datasets import load


def screen_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match providers to the latest exclusion list by NPI, name and birth date, or business name."""
    roster = load(spark, data_dir, "providers")
    return providers.find_exact_matches(load_latest_list(spark, data_dir), roster)


def screen_providers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match providers to excluded people by birth date and an identical or similarly spelled name."""
    roster = load(spark, data_dir, "providers")
    return providers.find_fuzzy_name_matches(load_latest_list(spark, data_dir), roster)


def similar_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster business names similar to an excluded business name, regardless of state."""
    roster = load(spark, data_dir, "providers")
    return providers.find_similar_businesses(load_latest_list(spark, data_dir), roster)


def rescreen_provider_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the providers added to or removed from the exclusion list by the latest refresh."""
    roster = load(spark, data_dir, "providers")
    return providers.find_changed_matches(load_series(spark, data_dir), roster)


def carry_verdicts_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which reviewed alerts remain resolved under the latest list and which need re-review."""
    reviews = load(spark, data_dir, "match_reviews")
    records = load(spark, data_dir, "feed_records")
    return verdicts.get_effective_verdicts(
        reviews, records, get_latest_snapshot(records)
    )


def enrolled_while_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each provider was enrolled in the plan while excluded."""
    roster = load(spark, data_dir, "providers")
    return enrollment.count_days_enrolled_while_excluded(
        load_latest_list(spark, data_dir), roster
    )


def successor_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that enrolled under a new name at an excluded business's address within a year."""
    return enrollment.find_successor_businesses(
        load_latest_list(spark, data_dir), load(spark, data_dir, "providers")
    )


def screen_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim role filled by an excluded provider, with the exclusion's legal basis."""
    exclusions = load_latest_list(spark, data_dir)
    authorities = load_authorities(spark, data_dir, unique_keys=True)
    return claims.match_claims_with_legal_basis(
        exclusions, authorities, load(spark, data_dir, "claims")
    )


def screen_claims_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match claims to exclusions that lack a usable NPI, by provider name and birth date."""
    exclusions = load_latest_list(spark, data_dir)
    roster = load(spark, data_dir, "providers")
    return claims.match_claims_by_identity(
        exclusions, roster, load(spark, data_dir, "claims")
    )


def screen_claims_with_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excluded providers' claims that have no waiver for their service date and state."""
    exclusions = load_latest_list(spark, data_dir)
    claim_details = load(spark, data_dir, "claim_details")
    return claims.find_unwaived_claims(
        exclusions, load(spark, data_dir, "claims"), claim_details
    )


def screen_claims_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen claims against both the list as of their receipt date and the latest list."""
    series = load_series(spark, data_dir)
    return claims.flag_claims_at_receipt_and_latest(
        series, load(spark, data_dir, "claims")
    )


def payments_at_risk_by_biller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billers for recovery by the amount paid on claims involving an excluded provider."""
    return claims.summarize_biller_exposure(
        load_latest_list(spark, data_dir), load(spark, data_dir, "claims")
    )


def patients_to_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who should be notified that their care involved an excluded provider."""
    return claims.summarize_patient_exposure(
        load_latest_list(spark, data_dir), load(spark, data_dir, "claims")
    )


def patient_takeover_after_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers who took over an excluded provider's patients and may be billing on their behalf."""
    return takeovers.find_patient_takeovers(
        load_latest_list(spark, data_dir), load(spark, data_dir, "claims")
    )

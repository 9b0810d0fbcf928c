"""Entry points that run the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.authorities import load_authorities
from rollwatch.plans.reports import legal_basis, parties
from rollwatch.plans.snapshots import load_latest_list, load_series


def exclusions_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exclusion counts and start dates by legal basis."""
    authorities = load_authorities(spark, data_dir, unique_keys=True)
    return legal_basis.count_by_authority(
        load_latest_list(spark, data_dir), authorities
    )


def monthly_exclusion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exclusions by start month and legal basis, with trailing and running totals."""
    return legal_basis.compute_monthly_trend(load_latest_list(spark, data_dir))


def reinstatement_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exclusion's term end date and whether that date has been reached."""
    authorities = load_authorities(spark, data_dir, unique_keys=True)
    return legal_basis.compute_term_completion(
        load_latest_list(spark, data_dir), authorities
    )


def exclusion_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct excluded parties by state, category and year, with all subtotals."""
    return parties.build_counts_cube(load_latest_list(spark, data_dir))


def top_specialties_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five specialties by excluded party count."""
    return parties.get_top_specialties(load_latest_list(spark, data_dir))


def repeat_excluded_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people and businesses excluded more than once, with each exclusion's legal basis."""
    return parties.find_repeat_parties(load_series(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses shared by three or more excluded parties."""
    return parties.find_shared_addresses(load_latest_list(spark, data_dir))

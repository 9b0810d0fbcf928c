"""Track patient transfers from excluded providers, some of whom keep billing under another NPI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.joins import lookup_join
from rollwatch.plans.screening.claims import explode_claim_roles
from rollwatch.sources.workspace import materialize

_EXCLUDED_ROLE_KEYS = ["excluded_npi", "claim_role"]
_PATIENT_ROLE_KEYS = ["patient_id", "claim_role"]


def find_patient_takeovers(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate transferred patients and payments by excluded NPI, role and ``successor_npi``.

    An NPI is excluded from its earliest ``excldate`` onward, ignoring reinstatements and waivers.
    ``patient_count`` counts the patients it served in a role before that date. Another NPI is a
    successor if it first served one of them in that role on or after that date, and ``taken_paid``
    is the total it was paid for those patients. An excluded NPI with claims in a role but no
    successor gets one row with a null ``successor_npi``. Claims without a patient or service date
    are ignored, and duplicates are counted once.
    """
    valid_claims = claims.dropna(subset=["patient_id", "service_date"])
    roles = explode_claim_roles(
        valid_claims, "patient_id", "service_date", "paid_amount"
    )
    roles = roles.filter(is_usable_npi("npi"))
    served_before_exclusion = F.min("service_date") < col("excldate")
    patient_contacts = (
        lookup_join(roles, _get_first_exclusion_dates(exclusions), ["npi"])
        .groupBy(col("npi").alias("excluded_npi"), "excldate", *_PATIENT_ROLE_KEYS)
        .agg(served_before_exclusion.alias("is_patient"))
    )
    patient_contacts = materialize(patient_contacts, "contacts").frame
    patient_counts = patient_contacts.groupBy(*_EXCLUDED_ROLE_KEYS, "excldate").agg(
        count_if("is_patient").alias("patient_count")
    )
    transfers = materialize(
        _find_transferred_patients(roles, patient_contacts.filter("is_patient")),
        "takeovers",
    ).frame
    unmatched = patient_counts.join(
        transfers.select(*_EXCLUDED_ROLE_KEYS).distinct(),
        _EXCLUDED_ROLE_KEYS,
        "left_anti",
    )
    return (
        lookup_join(transfers, patient_counts, _EXCLUDED_ROLE_KEYS)
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            *_EXCLUDED_ROLE_KEYS,
            "successor_npi",
            "excldate",
            "patient_count",
            zeroifnull("taken_count").alias("taken_count"),
            zeroifnull("taken_paid").cast("decimal(22,2)").alias("taken_paid"),
        )
    )


def _get_first_exclusion_dates(exclusions: DataFrame) -> DataFrame:
    earliest_date = F.min(parse_feed_date("excldate")).alias("excldate")
    return (
        exclusions.filter(is_usable_npi("npi"))
        .groupBy("npi")
        .agg(earliest_date)
        .dropna()
    )


def _find_transferred_patients(roles: DataFrame, patients: DataFrame) -> DataFrame:
    """Summarize transfers, pre-aggregating by patient, role and provider before joining to excluded NPIs."""
    matched_roles = lookup_join(
        roles,
        patients.select(*_PATIENT_ROLE_KEYS).distinct(),
        _PATIENT_ROLE_KEYS,
        "left_semi",
    )
    patient_providers = (
        matched_roles.distinct()
        .groupBy(*_PATIENT_ROLE_KEYS, col("npi").alias("successor_npi"))
        .agg(
            F.min("service_date").alias("first_served"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    patient_providers = materialize(patient_providers, "relations").frame
    # This also rules out self-matches: an excluded NPI first served its patients before its exclusion.
    is_successor = col("first_served") >= col("excldate")
    return (
        lookup_join(
            patient_providers, patients, _PATIENT_ROLE_KEYS, condition=is_successor
        )
        .groupBy(*_EXCLUDED_ROLE_KEYS, "successor_npi")
        .agg(count("*").alias("taken_count"), F.sum("paid").alias("taken_paid"))
    )

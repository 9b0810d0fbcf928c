"""Find claims billed, ordered or rendered by a provider who was excluded on the service date.

Rows with the same ``claim_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    trim,
    when,
    zeroifnull,
)

from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.identity import person_key
from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.rows import optimizer_barrier, explode_rows
from rollwatch.functions.text import folded
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.joins import enrich, lookup_join
from rollwatch.operators.ranking import with_overall_rank
from rollwatch.operators.spans import SpanIndex, resolve_span_overlaps, merge_spans
from rollwatch.plans.screening.periods import (
    build_exclusion_index,
    exclusion_span,
    build_exclusion_spans,
)
from rollwatch.plans.snapshots import SnapshotSeries
from rollwatch.sources.workspace import materialize

CLAIM_ROLES = ("billing", "ordering", "rendering")
_ROLE_COLUMNS = ("claim_id", "claim_role", "npi", "service_date", "paid_amount")


def explode_claim_roles(claims: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode claims to one row per role with ``claim_id``, ``claim_role``, ``npi`` and ``columns``."""
    roles = (
        {"claim_role": lit(role), "npi": col(f"{role}_npi")} for role in CLAIM_ROLES
    )
    return claims.select("claim_id", explode_rows(*roles), *columns)


def find_excluded_roles(
    claims: DataFrame, index: SpanIndex, *columns: Column | str
) -> DataFrame:
    """Join the rows of ``explode_claim_roles`` to the spans in ``index`` covering their service date."""
    roles = explode_claim_roles(claims, "service_date", *columns)
    if not index.fits_broadcast:
        roles = roles.filter(is_usable_npi("npi"))
    return index.lookup(roles, "service_date")


def flag_claims(
    claims: DataFrame, periods: SpanIndex, columns: Sequence[str]
) -> DataFrame:
    """Return one row per claim with ``columns`` and ``is_flagged``."""
    flagged_claims = find_excluded_roles(claims, periods, *columns).select(
        "claim_id", *columns, lit(True)
    )
    all_claims = claims.select("claim_id", *columns, lit(False).alias("is_flagged"))
    is_flagged = bool_or("is_flagged").alias("is_flagged")
    return (
        all_claims.union(flagged_claims).groupBy("claim_id", *columns).agg(is_flagged)
    )


def exposure_aggregates() -> list[Column]:
    """Return count and paid-total aggregates for all and flagged claims in ``flag_claims`` output."""
    flagged_amount = when(col("is_flagged"), col("paid_amount"))
    return [
        count("*").alias("claim_count"),
        _sum_amount("paid_amount").alias("paid_total"),
        count_if("is_flagged").alias("flagged_count"),
        _sum_amount(flagged_amount).alias("flagged_total"),
    ]


def match_claims_with_legal_basis(
    exclusions: DataFrame, lookup: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each excluded claim role with its earliest active exclusion and legal citation.

    ``lookup`` must have unique join keys. Only the matches are deduplicated, which avoids
    shuffling the full claims table.
    """
    value_columns = ["record_id", "excltype"]
    disjoint_spans = resolve_span_overlaps(
        build_exclusion_spans(exclusions, *value_columns), ["npi"], value_columns
    )
    enriched_spans = enrich(
        disjoint_spans, lookup.select("excltype", "ssa_num"), "excltype"
    ).drop("excltype")
    excluded_roles = find_excluded_roles(
        claims, SpanIndex(enriched_spans, ["npi"]), "paid_amount"
    )
    legal_basis_columns = "record_id", col("since").alias("excldate"), "ssa_num"
    return excluded_roles.select(*_ROLE_COLUMNS, *legal_basis_columns).distinct()


def match_claims_by_identity(
    exclusions: DataFrame, providers: DataFrame, claims: DataFrame
) -> DataFrame:
    """Match claim roles to exclusions that lack a usable NPI, by provider name and birth date.

    The earliest active exclusion is selected, with ties broken by lowest record ID, then provider ID.
    Rows sharing a person key are reduced to disjoint spans and distinct NPIs before the join.
    """
    exclusions_without_npi = coerce_dates(
        exclusions.filter(~is_usable_npi("npi")), ["dob"]
    )
    join_key = optimizer_barrier(person_key()).alias("person")
    spans = exclusions_without_npi.select("*", join_key).select(
        "person", "record_id", exclusion_span()
    )
    person_spans = resolve_span_overlaps(
        spans.filter(isnotnull("person")), ["person"], ["record_id"]
    )
    provider_npis = (
        providers.filter(is_usable_npi("npi"))
        .select("provider_id", "npi", join_key)
        .groupBy("person", "npi")
        .agg(F.min("provider_id").alias("provider_id"))
    )
    matches = lookup_join(provider_npis, person_spans, ["person"]).withColumn(
        "span_start", col("since")
    )
    npi_spans = resolve_span_overlaps(matches, ["npi"], ["record_id", "provider_id"])
    excluded_roles = find_excluded_roles(
        claims, SpanIndex(npi_spans, ["npi"]), "paid_amount"
    )
    match_columns = "provider_id", "record_id", col("since").alias("excldate")
    return excluded_roles.select(*_ROLE_COLUMNS, *match_columns).distinct()


def find_unwaived_claims(
    exclusions: DataFrame, claims: DataFrame, claim_details: DataFrame
) -> DataFrame:
    """Return each excluded claim role with the earliest exclusion not waived for that claim.

    A waiver applies only to its own record, for services in its state from the waiver date onward.
    A waived record therefore yields two spans: one for all states until the waiver date, and one
    for all other states for the full exclusion. Only claims matching either span are joined to
    ``claim_details``, which provides the service state.
    """
    waived_from = when(trim("wvrstate") != "", parse_feed_date("waiverdate")).alias(
        "waived_from"
    )
    spans = build_exclusion_spans(exclusions, "record_id", "wvrstate", waived_from)
    scopes = explode_rows(
        {
            "waived_in": lit(None).cast("string"),
            "span_end": least("span_end", "waived_from"),
        },
        {"waived_in": folded("wvrstate"), "span_end": col("span_end")},
    )
    scoped_spans = spans.select(
        "npi", "record_id", "waived_from", "span_start", scopes
    ).filter(isnull("waived_in") | isnotnull("waived_from"))
    index = SpanIndex(
        resolve_span_overlaps(scoped_spans, ["npi", "waived_in"], ["record_id"]),
        ["npi"],
    )
    is_waived = coalesce(col("waived_in") == folded("service_state"), lit(False))
    columns = [*_ROLE_COLUMNS, "service_state", "paying_program"]
    return (
        find_excluded_roles(claims, index, "paid_amount")
        .join(claim_details, "claim_id", "left")
        .filter(~is_waived)
        .groupBy(*columns)
        .agg(F.min(struct(col("since").alias("excldate"), "record_id")).alias("first"))
        .select(*columns, "first.record_id", "first.excldate")
    )


def flag_claims_at_receipt_and_latest(
    series: SnapshotSeries, claims: DataFrame
) -> DataFrame:
    """Return claims flagged by the snapshot in effect at receipt or by the latest snapshot.

    Identical periods are deduplicated across snapshots and carry their snapshot dates, so each
    claim is looked up once rather than once per snapshot.
    """
    periods = (
        merge_spans(
            build_exclusion_spans(series.rows(), "snapshot_date"),
            ["npi", "snapshot_date"],
        )
        .groupBy("npi", "span_start", "span_end")
        .agg(collect_set("snapshot_date").alias("stated_in"))
    )
    received_day = to_date("received_at").alias("received_day")
    excluded_roles = find_excluded_roles(
        claims, SpanIndex(periods, ["npi"]), received_day, "paid_amount"
    )
    flagged_at_receipt, flagged_in_latest = (
        count_if(array_contains("stated_in", snapshot_date)) > 0
        for snapshot_date in (col("snapshot_date"), series.newest_date())
    )
    return (
        series.with_snapshot_in_force(excluded_roles, "received_day")
        .groupBy("claim_id", "snapshot_date", "paid_amount")
        .agg(
            flagged_at_receipt.alias("flagged_then"),
            flagged_in_latest.alias("flagged_now"),
        )
        .filter(col("flagged_then") | col("flagged_now"))
        .select(
            "claim_id", "snapshot_date", "flagged_then", "flagged_now", "paid_amount"
        )
    )


def summarize_patient_exposure(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claim count, service date range and paid total per patient and excluded provider."""
    patient_claims = claims.filter(isnotnull("patient_id"))
    excluded_roles = find_excluded_roles(
        patient_claims, build_exclusion_index(exclusions), "patient_id", "paid_amount"
    )
    return (
        excluded_roles.select(
            "patient_id", "npi", "claim_id", "service_date", "paid_amount"
        )
        .distinct()
        .groupBy("patient_id", "npi")
        .agg(
            count("*").alias("claim_count"),
            F.min("service_date").alias("first_service"),
            F.max("service_date").alias("last_service"),
            _sum_amount("paid_amount").alias("paid_total"),
        )
    )


def summarize_biller_exposure(exclusions: DataFrame, claims: DataFrame) -> DataFrame:
    """Return totals for every biller, ranked by the amount paid on flagged claims."""
    columns = ["billing_npi", "patient_id", "paid_amount"]
    flagged_patient = when(col("is_flagged"), col("patient_id"))
    biller_totals = (
        flag_claims(claims, build_exclusion_index(exclusions), columns)
        .na.fill("")
        .groupBy("billing_npi")
        .agg(
            *exposure_aggregates(),
            count_distinct(flagged_patient).alias("flagged_patients"),
        )
    )
    return with_overall_rank(
        materialize(biller_totals, "billers").frame, "flagged_total", "risk_rank"
    )


def _sum_amount(amount: Column | str) -> Column:
    return zeroifnull(F.sum(amount)).cast("decimal(22,2)")

"""Tests for screening jobs against hand-computed results. All people and NPIs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from rollwatch.plans.screening import queries
from tests.building import make_record_rows
from tests.comparing import assert_rows
from tests.odd_tables import write_tables

ONE = "9000000001"
TWO = "9000000002"
THREE = "9000000003"
RECEIVED_AT = datetime(2025, 1, 1)


def make_claim(claim_id: int, service_date_iso: str | None, **npis: str) -> dict:
    npi_fields = {f"{role}_npi": npi for role, npi in npis.items()}
    service_date = service_date_iso and date.fromisoformat(service_date_iso)
    return {
        "claim_id": claim_id,
        "service_date": service_date,
        "received_at": RECEIVED_AT,
        **npi_fields,
    }


def test_listing_without_npi_matches_claims_by_provider_name_and_dob(spark, tmp_path):
    identity = {"lastname": " Roe", "firstname": "ANN", "dob": "19700102"}
    listings = [
        identity | {"npi": "0000000000", "excldate": "20240301"},
        identity | {"npi": "", "excldate": "20240101", "reindate": "20240401"},
        identity | {"npi": THREE, "excldate": "20200101"},
        {"lastname": "POE", "firstname": "", "dob": "19700102", "excldate": "20200101"},
    ]
    provider = {"lastname": "roe ", "firstname": "Ann", "dob": date(1970, 1, 2)}
    tables = {
        "feed_records": make_record_rows({"feed_20250101.csv": listings}),
        "providers": [
            provider | {"provider_id": 8, "npi": ONE},
            provider | {"provider_id": 7, "npi": ONE},
            provider | {"provider_id": 6, "npi": "0000000000"},
            provider | {"provider_id": 5, "npi": TWO, "dob": date(1970, 2, 1)},
            provider
            | {"provider_id": 4, "npi": THREE, "lastname": "POE", "firstname": ""},
        ],
        "claims": [
            make_claim(1, "2023-12-31", billing=ONE),
            *[make_claim(2, "2024-01-01", billing=ONE, ordering=ONE)] * 2,
            make_claim(3, "2024-03-31", rendering=ONE),
            make_claim(4, "2024-04-01", rendering=ONE),
            make_claim(
                5, "2024-05-01", billing=TWO, ordering=THREE, rendering="0000000000"
            ),
            make_claim(6, None, billing=ONE),
        ],
    }
    hits_df = queries.screen_claims_by_identity(spark, write_tables(tmp_path, tables))
    assert_rows(
        hits_df.select(
            "claim_id", "claim_role", "provider_id", "record_id", "excldate"
        ),
        [
            (2, "billing", 7, 2, date(2024, 1, 1)),
            (2, "ordering", 7, 2, date(2024, 1, 1)),
            (3, "rendering", 7, 2, date(2024, 1, 1)),
            (4, "rendering", 7, 1, date(2024, 3, 1)),
        ],
    )


def test_waiver_applies_only_to_its_record_and_state_from_waiver_date(spark, tmp_path):
    waived = {"excldate": "20240101", "waiverdate": "20240601", "wvrstate": " na"}
    listings = [
        waived | {"npi": ONE},
        waived | {"npi": TWO},
        {"npi": TWO, "excldate": "20240201"},
    ]
    states = {1: "NA", 2: "Na ", 3: "TX", 5: "", 6: "NA", 7: "TX"}
    tables = {
        "feed_records": make_record_rows({"feed_20250101.csv": listings}),
        "claims": [
            make_claim(1, "2024-05-31", billing=ONE),
            *(
                make_claim(claim_id, "2024-06-01", billing=ONE)
                for claim_id in (2, 3, 4, 5)
            ),
            *(make_claim(claim_id, "2024-06-01", billing=TWO) for claim_id in (6, 7)),
        ],
        "claim_details": [
            {"claim_id": claim_id, "service_state": state}
            for claim_id, state in states.items()
        ],
    }
    hits_df = queries.screen_claims_with_waivers(spark, write_tables(tmp_path, tables))
    assert_rows(
        hits_df.select("claim_id", "service_state", "record_id"),
        [
            (1, "NA", 1),
            (3, "TX", 1),
            (4, None, 1),
            (5, "", 1),
            (6, "NA", 3),
            (7, "TX", 2),
        ],
    )


def test_review_verdicts_carry_forward_to_latest_snapshot(spark, tmp_path):
    unchanged, updated, delisted = (
        {"lastname": name, "city": "ASH"} for name in ("ROE", "POE", "DOE")
    )
    snapshots = {
        "feed_20240101.csv": [unchanged, updated, delisted],
        "feed_20240201.csv": [updated | {"city": "Ash"}, unchanged],
    }
    reviews = [
        (1, 10, 1, datetime(2024, 1, 2), True),
        (2, 10, 5, datetime(2024, 2, 2), None),
        (3, 11, 1, datetime(2024, 1, 2), False),
        (4, 12, 1, datetime(2024, 1, 9), False),
        (5, 12, 1, datetime(2024, 1, 2), True),
        (6, 13, 2, datetime(2024, 1, 2), True),
        (7, 14, 2, datetime(2024, 1, 2), None),
        (8, 15, 3, datetime(2024, 1, 2), True),
        (9, 16, 99, datetime(2024, 1, 2), True),
    ]
    tables = {"feed_records": make_record_rows(snapshots), "match_reviews": reviews}
    assert_rows(
        queries.carry_verdicts_forward(spark, write_tables(tmp_path, tables)),
        [
            (1, 10, True, 2, 5, "confirmed"),
            (3, 11, False, 1, 5, "cleared"),
            (4, 12, False, 2, 5, "disputed"),
            (6, 13, True, 1, 4, "recheck"),
            (7, 14, None, 1, 4, "undecided"),
            (8, 15, True, 1, None, "delisted"),
        ],
    )


def test_patient_takeover_requires_first_visit_on_or_after_exclusion_date(
    spark, tmp_path
):
    def make_visit(
        claim_id: int,
        patient_id: int | None,
        service_date_iso: str,
        paid: int | None,
        **npis,
    ) -> dict:
        amount = None if paid is None else Decimal(paid)
        return make_claim(claim_id, service_date_iso, **npis) | {
            "patient_id": patient_id,
            "paid_amount": amount,
        }

    listings = [
        {"npi": ONE, "excldate": "20240601"},
        {"npi": ONE, "excldate": "20240101", "reindate": "20240102"},
        {"npi": THREE, "excldate": "00000000"},
    ]
    claims = [
        make_visit(1, 1, "2023-12-31", 5, billing=ONE, ordering=THREE),
        *[make_visit(2, 1, "2024-01-01", 10, billing=TWO, ordering=ONE)] * 2,
        make_visit(3, 1, "2024-02-01", 20, billing=TWO, rendering=THREE),
        make_visit(4, 2, "2023-01-01", 1, billing=ONE),
        make_visit(5, 2, "2023-06-01", 1, billing=TWO),
        make_visit(6, 2, "2024-06-01", 1, billing=TWO),
        make_visit(7, 2, "2024-06-01", None, billing=THREE),
        make_visit(8, 3, "2024-01-01", 1, billing=ONE),
        make_visit(9, 3, "2024-06-01", 1, billing=TWO),
        make_visit(10, None, "2023-01-01", 1, rendering=ONE),
    ]
    tables = {
        "feed_records": make_record_rows({"feed_20250101.csv": listings}),
        "claims": claims,
    }
    exclusion_date = date(2024, 1, 1)
    assert_rows(
        queries.patient_takeover_after_exclusion(spark, write_tables(tmp_path, tables)),
        [
            (ONE, "billing", TWO, exclusion_date, 2, 1, Decimal("30.00")),
            (ONE, "billing", THREE, exclusion_date, 2, 1, Decimal("0.00")),
            (ONE, "ordering", None, exclusion_date, 0, 0, Decimal("0.00")),
        ],
    )

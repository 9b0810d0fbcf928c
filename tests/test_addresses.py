"""Tests for address standardization. All addresses are synthetic."""

import pytest

from rollwatch.plans.quality.addresses import with_address_parts
from rollwatch.plans.quality.queries import standardize_addresses
from rollwatch.plans.snapshots import load_latest_list
from tests.building import frame
from tests.comparing import assert_rows

LONG_ADDRESS_SUFFIX = "ALSO AT " + "OAK RD; " * 2000 + "LAST LN"
EXPECTED_ADDRESS_PARTS = {
    "12 Elm Street": ("12", "ELM ST", None, None),
    " 12\N{NO-BREAK SPACE} elm  St.\\": ("12", "ELM ST", None, None),
    "12B North Peña Avenue, Suite #4-A": ("12B", "N PEÑA AVE", "STE 4-A", None),
    "12 1/2 Court Street Southwest Apt. B": ("12 1/2", "COURT ST SW", "APT B", None),
    "12-14 North Street #7": ("12-14", "NORTH ST", "# 7", None),
    "9 West End": ("9", "W END", None, None),
    "9 Stella Way": ("9", "STELLA WAY", None, None),
    "9 Step Rd": ("9", "STEP RD", None, None),
    "5 5th Ave Building 2 Room 30": ("5", "5TH AVE", "BLDG 2 RM 30", None),
    "Suite 3, 8 Oak Road": ("8", "OAK RD", "STE 3", None),
    "8 Oak Ln\nRear door, Floor 2": ("8", "OAK LN", "FL 2", "REAR DOOR"),
    "c/o Pat Doe, 8 Oak Ln": ("8", "OAK LN", None, "C/O PAT DOE"),
    "C\\O 8 OAK LN": ("8", "OAK LN", None, "C\\O"),
    "P.O. Box #77": (None, "PO BOX 77", None, None),
    f"8 Oak Ln; {LONG_ADDRESS_SUFFIX}": ("8", "OAK LN", None, LONG_ADDRESS_SUFFIX),
    "Old Mill": (None, "OLD MILL", None, None),
    "": (None, None, None, None),
    None: (None, None, None, None),
}


def parse_address_rows(spark, rows):
    return with_address_parts(frame(spark, "address string, zip string", rows))


def test_parses_addresses_into_standardized_parts(spark):
    parsed_df = parse_address_rows(
        spark, [(address, "01234") for address in EXPECTED_ADDRESS_PARTS]
    )
    assert_rows(
        parsed_df.select("address", "house_number", "street", "unit", "remarks"),
        [(address, *expected) for address, expected in EXPECTED_ADDRESS_PARTS.items()],
    )


def test_address_standardization_is_idempotent(spark):
    lines = {
        " ".join(filter(None, parts[:3])) for parts in EXPECTED_ADDRESS_PARTS.values()
    } - {""}
    reparsed_df = parse_address_rows(spark, [(line, None) for line in lines])
    assert_rows(reparsed_df.select("address", "address_line"), zip(lines, lines))


def test_parses_postal_codes_and_assigns_status(spark):
    expected = [
        ("1 Elm St", "1234", "01234", None, "complete"),
        ("PO Box 1", "01234-5678", "01234", "5678", "complete"),
        ("Elm St", " 012345678", "01234", "5678", "no_house_number"),
        ("1 Elm St", "1234567", None, None, "no_postal_code"),
        ("1", None, None, None, "no_street"),
    ]
    parsed_df = parse_address_rows(spark, [row[:2] for row in expected])
    assert_rows(
        parsed_df.select("address", "zip", "zip5", "zip4", "address_status"), expected
    )


def test_nearly_all_sample_addresses_are_complete(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = standardize_addresses(spark, data_dir).collect()
    assert len(rows) == load_latest_list(spark, data_dir).count()
    n_complete = sum(row.address_status == "complete" for row in rows)
    assert n_complete / len(rows) == pytest.approx(1, abs=0.03)

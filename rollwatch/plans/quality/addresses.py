"""Parse free-text addresses into components and standardize them to USPS format."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    create_map,
    isnull,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from rollwatch.functions.text import blank_as_null

# USPS Publication 28 abbreviations for the most common street types, directions and unit types.
STREET_TYPES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "EXPRESSWAY": "EXPY",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STR": "ST",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "TURNPIKE": "TPKE",
    "WY": "WAY",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
UNIT_TYPES = {
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "DEPARTMENT": "DEPT",
    "FLOOR": "FL",
    "ROOM": "RM",
    "SUITE": "STE",
    "UNIT": "UNIT",
}


def _build_alternation(abbreviations: Mapping[str, str]) -> str:
    return "|".join(sorted({*abbreviations, *abbreviations.values()}))


_CARE_OF_PATTERN = r"\A(?:C[/\\]O|CARE OF|ATTN)\b.*?(?=PO BOX|[0-9]|\z)"
_PO_BOX_PATTERN = r"\b(?:P ?O ?|POST OFFICE )BOX\b[ #]*"
_HOUSE_NUMBER_PATTERN = r"\A([0-9]+(?:-[0-9]+)?[A-Z]?(?: [1-3]/[2-4])?)(?: |\z)"
_UNIT_PATTERN = rf"(?:\b({_build_alternation(UNIT_TYPES)})\b[ #]*|(#) ?)([A-Z]?-?[0-9][A-Z0-9-]*|[A-Z])\b"
# Abbreviate a direction or street type only if a street name remains: NORTH ST is unchanged.
_STREET_PATTERN = (
    rf"\A(?:({_build_alternation(DIRECTIONS)}) (?!(?:{_build_alternation(STREET_TYPES)})\b(?: [NESW]{{1,2}})?\z))?(.+?)"
    rf"(?: ({_build_alternation(STREET_TYPES)})(?: ({_build_alternation(DIRECTIONS)}))?)?\z"
)
_ZIP_PATTERN = r"\A\s*([0-9]{3,5})(?:(?:[- ]|(?<=[0-9]{5}))([0-9]{4}))?\s*\z"

ADDRESS_PARTS = (
    "house_number",
    "street",
    "unit",
    "remarks",
    "zip5",
    "zip4",
    "address_line",
    "address_status",
)


def with_address_parts(df: DataFrame) -> DataFrame:
    """Add the ``ADDRESS_PARTS`` parsed from ``address`` and ``zip``; missing parts are null.

    Text other than the house number, street or unit (a care-of line, directions, additional
    addresses) is preserved in ``remarks``. ZIP codes are padded to restore leading zeros
    stripped by spreadsheets. ``address_status`` reports the first missing part required for
    mailing, or 'complete'.
    """
    text = _normalize_whitespace(translate(upper("address"), '\n\r."', ",, "))
    body = translate(regexp_replace("_text", _CARE_OF_PATTERN, ""), "\\", " ")
    primary_address = substring_index("_body", ";", 1)
    parsed = (
        df.withColumn("_text", regexp_replace(text, _PO_BOX_PATTERN, "PO BOX "))
        .withColumn("_body", _normalize_whitespace(body))
        .withColumn("_place", regexp_replace(primary_address, _UNIT_PATTERN, ","))
        .withColumn("_place", btrim("_place", lit(" ,")))
        .withColumn("_delivery", trim(substring_index("_place", ",", 1)))
        .withColumn("_street", regexp_replace("_delivery", _HOUSE_NUMBER_PATTERN, ""))
    )
    remarks = [
        regexp_extract("_text", _CARE_OF_PATTERN, 0),
        regexp_extract("_place", ",(.*)", 1),
        regexp_extract("_body", ";(.*)", 1),
    ]
    units = transform(
        regexp_extract_all(primary_address, lit(_UNIT_PATTERN), 0), _standardize_unit
    )
    parts = {
        "house_number": regexp_extract("_delivery", _HOUSE_NUMBER_PATTERN, 1),
        "street": _standardize_street(col("_street")),
        "unit": array_join(units, " "),
        "remarks": _concat_non_empty(
            "; ", *(btrim(remark, lit(" ,")) for remark in remarks)
        ),
        "zip5": lpad(blank_as_null(regexp_extract("zip", _ZIP_PATTERN, 1)), 5, "0"),
        "zip4": regexp_extract("zip", _ZIP_PATTERN, 2),
    }
    status = (
        when(isnull("street"), "no_street")
        .when(
            isnull("house_number") & ~col("street").startswith("PO BOX "),
            "no_house_number",
        )
        .when(isnull("zip5"), "no_postal_code")
        .otherwise("complete")
    )
    address_line = blank_as_null(concat_ws(" ", "house_number", "street", "unit"))
    return (
        parsed.withColumns({name: blank_as_null(part) for name, part in parts.items()})
        .withColumns({"address_line": address_line, "address_status": status})
        .select(*df.columns, *ADDRESS_PARTS)
    )


def build_mailing_addresses(exclusions: DataFrame) -> DataFrame:
    """Return a standardized address for each record, alongside the raw address text."""
    locality_columns = [
        blank_as_null(_normalize_whitespace(upper(name))).alias(name)
        for name in ("city", "statecode")
    ]
    return with_address_parts(exclusions).select(
        "record_id", "address", *locality_columns, *ADDRESS_PARTS
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def _concat_non_empty(separator: str, *columns: Column) -> Column:
    return array_join(array_remove(array(*columns), ""), separator)


def _abbreviate(word: Column, abbreviations: Mapping[str, str]) -> Column:
    lookup = {**{abbr: abbr for abbr in abbreviations.values()}, **abbreviations}
    return try_element_at(create_map(*map(lit, chain(*lookup.items()))), word)


def _standardize_street(street: Column) -> Column:
    predirectional, name, street_type, postdirectional = (
        regexp_extract(street, _STREET_PATTERN, group) for group in range(1, 5)
    )
    return concat_ws(
        " ",
        _abbreviate(predirectional, DIRECTIONS),
        name,
        _abbreviate(street_type, STREET_TYPES),
        _abbreviate(postdirectional, DIRECTIONS),
    )


def _standardize_unit(unit: Column) -> Column:
    unit_type = _abbreviate(regexp_extract(unit, _UNIT_PATTERN, 1), UNIT_TYPES)
    return concat_ws(
        " ", coalesce(unit_type, lit("#")), regexp_extract(unit, _UNIT_PATTERN, 3)
    )

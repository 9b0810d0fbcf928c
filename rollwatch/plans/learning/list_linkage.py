"""Link regional records to the national list by name, date of birth and address."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    soundex,
    split,
    struct,
    trim,
    upper,
    when,
)

from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.rows import explode_rows
from rollwatch.functions.text import blank_as_null, normalize_text
from rollwatch.operators.edit_distance import find_edit_distance_pairs
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.linkage import (
    count_agreement_patterns,
    find_best_links,
    estimate_match_probabilities,
)
from rollwatch.plans.ingest.regional import align_records, get_latest_headers
from rollwatch.plans.snapshots import get_listed_npis
from rollwatch.sources.workspace import materialize

# Comparison fields per party kind; each kind has its own model. Names that differ but share a
# phonetic code after typo correction count as a partial agreement, which has its own weight.
LINK_FIELDS = {
    "person": (
        ("lastname", "last_sound"),
        ("firstname", "first_sound"),
        "dob",
        "address",
    ),
    "business": ("name_start", "name_rest", "address"),
}
# Normalized header names that regional feeds use for each field.
FIELD_ALIASES = {
    "npi": ("npi",),
    "lastname": ("lastname", "last_name"),
    "firstname": ("firstname", "first_name"),
    "busname": ("busname", "business_name"),
    "dob": ("dob", "date_of_birth"),
    "address": ("address", "street_address"),
}
_PHONETIC_COLUMNS = {"lastname": "last_sound", "firstname": "first_sound"}
_STOP_WORD_PATTERN = r"\b(?:THE|AND|CO|CORP|INC|LLC|LTD)\b"


def get_regional_records(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``feed_prefix``, ``line_id`` and the ``FIELD_ALIASES`` fields of each feed's latest list."""
    aliases = tuple(name for names in FIELD_ALIASES.values() for name in names)
    fields = (coalesce(*names).alias(field) for field, names in FIELD_ALIASES.items())
    aligned = align_records(get_latest_headers(downloads), lines, aliases)
    return aligned.select("feed_prefix", "line_id", *fields)


def link_to_national_list(
    regional_records: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Find the best national match for each regional record whose NPI is not on the national list.

    Match weights are estimated from all records, without using NPIs.
    Regional records without a likely match are kept, with nulls in the match columns.
    """
    regional = materialize(
        _normalize_for_comparison(regional_records, "feed_prefix", "line_id"),
        "regional_parties",
    ).frame
    national = materialize(
        _normalize_for_comparison(exclusions, "record_id"), "national_parties"
    ).frame
    regional = materialize(
        _with_corrected_phonetic_codes(regional, national), "respelt_parties"
    ).frame
    unmatched = lookup_join(regional, get_listed_npis(national), ["npi"], "left_anti")
    links = []
    for kind, fields in LINK_FIELDS.items():
        is_kind = col("party_kind") == kind
        unmatched_subset = unmatched.filter(is_kind)
        national_subset = national.filter(is_kind)
        pattern_counts = count_agreement_patterns(
            regional.filter(is_kind), national_subset, fields
        )
        probabilities = estimate_match_probabilities(pattern_counts, fields)
        links.append(
            find_best_links(
                unmatched_subset, national_subset, "line_id", "record_id", probabilities
            )
        )
    unmatched_keys = unmatched.select("line_id", "feed_prefix", "party_kind")
    return unmatched_keys.join(reduce(DataFrame.union, links), "line_id", "left")


def _with_corrected_phonetic_codes(
    regional: DataFrame, national: DataFrame
) -> DataFrame:
    """For names not on the national list, use the Soundex code of a listed name one edit away.

    Candidates with the same Soundex code are preferred, then the most frequent. No other field
    is used, which preserves the model's assumption that fields are independent.
    """
    name_counts = materialize(
        _names(national).groupBy("field", "text").count(), "national_names"
    ).frame
    unmatched_names = (
        _names(regional).distinct().join(name_counts, ["field", "text"], "left_anti")
    )
    candidates = find_edit_distance_pairs(
        unmatched_names, name_counts, ["field"], max_edits=1
    )
    phonetic_code = soundex("text")
    priority = struct(phonetic_code == soundex("left_text"), "count", "text")
    corrections = materialize(
        candidates.withColumnRenamed("right_text", "text")
        .join(name_counts, ["field", "text"])
        .groupBy("field", "left_text")
        .agg(max_by(phonetic_code, priority).alias("intended")),
        "intended_sounds",
    )
    for field, column in _PHONETIC_COLUMNS.items():
        field_corrections = (
            corrections.frame.filter(col("field") == field)
            .drop("field")
            .toDF(field, "intended")
        )
        regional = lookup_join(
            regional,
            field_corrections,
            [field],
            "left",
            byte_size=corrections.byte_size,
        )
        regional = regional.withColumn(column, coalesce("intended", column)).drop(
            "intended"
        )
    return regional


def _names(parties: DataFrame) -> DataFrame:
    names = ({"field": lit(field), "text": col(field)} for field in _PHONETIC_COLUMNS)
    return parties.select(explode_rows(*names)).filter(isnotnull("text"))


def _normalize_for_comparison(df: DataFrame, *id_columns: str) -> DataFrame:
    cleaned_name = regexp_replace(
        upper("busname"), rf"(?U)(?:{_STOP_WORD_PATTERN}|\W)+", " "
    )
    name_parts = split(trim(cleaned_name), " ", 2)
    values = {
        "lastname": regexp_replace(upper("lastname"), r"(?U)\W+", ""),
        "firstname": regexp_replace(upper("firstname"), r"(?U)\W+", ""),
        "dob": parse_feed_date("dob").cast("string"),
        "address": normalize_text("address"),
        "name_start": get(name_parts, 0),
        "name_rest": get(name_parts, 1),
    }
    values |= {
        column: soundex(values[field]) for field, column in _PHONETIC_COLUMNS.items()
    }
    party_kind = when(trim("busname") != "", "business").otherwise("person")
    comparison_columns = (
        blank_as_null(value).alias(field) for field, value in values.items()
    )
    return df.select(
        *id_columns, "npi", party_kind.alias("party_kind"), *comparison_columns
    )

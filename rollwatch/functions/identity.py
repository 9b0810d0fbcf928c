"""Match keys for linking rows that refer to the same person, business or address."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, octet_length, substring, trim, when

from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.text import folded, normalize_text

# Party matching rules, in descending order of confidence.
MATCH_RULES = ("npi", "name_dob", "business")

ADDRESS_KEY_COLUMNS = ("address_key", "zip5")


def identity_keys() -> list[Column]:
    """Return one string key per rule in ``MATCH_RULES``, null if a required field is missing.

    Reads ``npi``, ``lastname``, ``firstname``, ``busname``, ``statecode`` and the date column
    ``dob``. Keys from different rules never collide.
    """
    return [
        when(is_usable_npi("npi"), col("npi")),
        person_key(),
        _name_pair_key("busname", "statecode"),
    ]


def person_key() -> Column:
    """Build a key from the date ``dob`` and trimmed, uppercased names; null if any is missing."""
    return concat(
        col("dob").cast("string"), lit("/"), _name_pair_key("lastname", "firstname")
    )


def address_keys() -> dict[str, Column]:
    """Map ``ADDRESS_KEY_COLUMNS`` to the normalized ``address`` and five-character ``zip`` prefix.

    The address key ignores case, spaces and punctuation.
    """
    return dict(
        zip(ADDRESS_KEY_COLUMNS, (normalize_text("address"), substring("zip", 1, 5)))
    )


def _name_pair_key(left_col: str, right_col: str) -> Column:
    # The length prefix prevents collisions such as ("AB", "C") and ("A", "BC") for any input.
    left, right = folded(left_col), folded(right_col)
    key = concat(octet_length(left).cast("string"), lit(":"), left, right)
    return when((trim(left_col) != "") & (trim(right_col) != ""), key)

"""Validation of National Provider Identifiers (NPIs): ten digits ending in a check digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring, translate

from rollwatch.functions.text import as_column

TEN_DIGITS = r"\A[0-9]{10}\z"

# Contribution of the issuer prefix 80840 to the Luhn sum of every NPI.
_PREFIX_LUHN_SUM = 24


def is_usable_npi(npi: Column | str) -> Column:
    """Return true if the NPI is exactly ten ASCII digits and not the all-zero placeholder."""
    return as_column(npi).rlike(r"\A(?!0{10})[0-9]{10}\z")


def fails_check_digit(npi: Column | str) -> Column:
    """Return true if an otherwise usable NPI fails the Luhn check."""
    doubled_digits = translate(npi, "0123456789", "0246813579")
    ascii_codes = [
        F.ascii(substring(doubled_digits if pos % 2 else npi, pos, 1))
        for pos in range(1, 11)
    ]
    luhn_sum = sum(ascii_codes, lit(_PREFIX_LUHN_SUM - 10 * ord("0")))
    return is_usable_npi(npi) & (luhn_sum % 10 != 0)

"""Exclusion feed fields and the field groups shared across jobs.

The feed has no primary key. A *listing* is one exclusion of one party, identified by the exact
values of seven fields; the other eleven are *details* that the publisher may correct. A
*party* is the person or business named in one or more listings.
"""

NATIONAL_PREFIX = "feed"

FEED_FIELDS = (
    "lastname",
    "firstname",
    "midname",
    "busname",
    "category",
    "specialty",
    "upin",
    "npi",
    "dob",
    "address",
    "city",
    "statecode",
    "zip",
    "excltype",
    "excldate",
    "reindate",
    "waiverdate",
    "wvrstate",
)
LISTING_FIELDS = (
    "lastname",
    "firstname",
    "midname",
    "busname",
    "dob",
    "excltype",
    "excldate",
)
DETAIL_FIELDS = tuple(field for field in FEED_FIELDS if field not in LISTING_FIELDS)
PARTY_FIELDS = ("lastname", "firstname", "busname", "dob")

# Columns that a refresh parses as dates by default. wvrstate is included even though
# it nearly always holds a state code, which parses to null.
DATE_FIELDS = ("dob", "excldate", "reindate", "waiverdate", "wvrstate")
TRUE_DATE_FIELDS = tuple(field for field in DATE_FIELDS if field != "wvrstate")

# Legal authority lookup table: its three string columns and its join key to the feed.
AUTHORITY_FIELDS = ("ssa_num", "42_usc_num", "excl_description")
AUTHORITY_KEY = "excltype"

SNAPSHOT_DATE_COLUMN = "_input_file_date"

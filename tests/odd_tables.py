"""Generate a small dataset of edge-case rows. All names and numbers are synthetic test data.

Values are drawn from low-cardinality sets so that duplicates, ties and near matches are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rollwatch.feed import DETAIL_FIELDS, FEED_FIELDS, LISTING_FIELDS
from rollwatch.sources.datasets import SCHEMAS
from tests.building import (
    make_arrow_table,
    make_download,
    make_line_rows,
    make_record_rows,
)

CHAIN_NPI = "1234567893"
NPIS = [CHAIN_NPI, "0000000001", *(f"90000000{suffix}" for suffix in range(10, 40))]
INVALID_NPIS = [
    None,
    "",
    "0000000000",
    "123",
    f"{CHAIN_NPI}\n",
    f" {CHAIN_NPI}",
    "１２３４５６７８９３",
]
INVALID_DATES = [
    None,
    "",
    "00000000",
    "20230229",
    "2020-01-01",
    "199934",
    "99991231",
    "20200101\n",
]
# Exclusion start and end dates, one-year anniversaries and snapshot dates.
BOUNDARY_DATES = [
    "20230101",
    "20230601",
    "20240101",
    "20240115",
    "20240301",
    "20240501",
]
FIELD_VALUES = {
    "lastname": [
        "Ames",
        " AMES ",
        "AIMES",
        "Núñez",
        "NUÑEZ",
        "NA",
        "NULL",
        "B",
        " ",
        "",
        "",
        None,
    ],
    "firstname": ["Jo", "JO ", "OJ", "Joe", "Zoë", "C", "", None],
    "midname": ["", "Q", '"', None],
    "busname": [
        "",
        "",
        "",
        None,
        "  ",
        "Acme Care",
        " ACME CARE",
        "Acme Care, Inc.",
        "A&B",
        "Zed",
    ],
    "category": ["NURSE", "nurse ", "LAB", "", None],
    "specialty": [*"ABCDEFG", " a", "#1", "\U0001f600", "\uff5e", "", None],
    "upin": ["", "007", "a\\", None],
    "npi": NPIS[:24] + INVALID_NPIS,
    "dob": ["19700315"] * 6
    + ["20111230", "16770922", "16770921", " 19700315", *INVALID_DATES[:4]],
    "address": [
        "1 Elm St",
        "1 ELM ST.",
        '2 "Oak", Rd\nRear',
        "3 Ash\r\nLn",
        "c\\o \\",
        "--",
        None,
    ],
    "city": ["X", " padded ", "\tTab", "y" * 5000, ""],
    "statecode": ["NA", "na ", "TX", "", None],
    "zip": ["01234", "01234-5678", "012", "", None],
    "excltype": [
        "9a1",
        "9a1",
        "9a2",
        "9b",
        "9c",
        "9d",
        "9A1",
        "9(a)(2)",
        " 9b",
        "7",
        "",
        None,
    ],
    "excldate": ["20200229", "20230101", "20230101", "20230601", "20240115", "20240301"]
    * 3
    + ["20240501", "20250101", *INVALID_DATES],
    "reindate": ["00000000"] * 5
    + ["20230601", "20240115", "20240320", "22620411", *INVALID_DATES],
    "waiverdate": ["00000000", "", None, "20210101", "20240101"],
    "wvrstate": ["", "", None, "TX", " ", "20240101"],
}
FILE_NAMES = [
    "feed_20240301.csv",
    "feed_20240101.csv",
    "feed_20240201.csv",
    "feed_b_20240201.csv",
    "feed20240205.csv",
    "feed [é]*:,%20+/x_20240501.csv",
    "feed 20240501.csv",
    "feed_20250230.csv",
    "feed_20250101.CSV",
    "feed_20250101.csv\n",
    "Feed_20250101.csv",
    "other_20250101.csv",
]
HEADER = "LASTNAME,NPI,DOB,EXCLTYPE,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE,ADDRESS"
MALFORMED_LINES = [
    "",
    " ",
    "a,b",
    "," * 9,
    '"open' + "," * 8,
    'x"y' + "," * 8,
    "a\nb" + "," * 8,
    '""',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    records = _generate_feed_records(rng)
    downloads, lines = _generate_downloads(rng)
    return {
        "feed_records": records,
        "landing_files": _generate_landing_files(rng),
        "authority_texts": [
            (-1, "9(a)(1)\tunused"),
            (
                5,
                "9(a)(1)\tx\tTerm: 4 years\n9(a)(2)\tx\n9(b)\tx\tOld\n7\tx\tGone\n9(c)",
            ),
            (
                9,
                "9(a)(1)\tx\tTerm: 4 years\n9a1\ty\tRepeated key: 9 years\n\n9(a)(2)\tx\t\textra\n"
                "9(b)\tx\tWithin: 100 years. TERM: 1 Year\n9(c)\n9-d\tx\tPERMANENT: 2 years",
            ),
        ],
        "downloads": downloads,
        "download_lines": lines,
        "providers": _generate_providers(rng),
        "claims": _generate_claims(rng),
        "ownerships": _generate_ownerships(rng),
        "match_reviews": [
            (
                n,
                rng.randrange(330),
                rng.randrange(len(records) + 50),
                _random_timestamp(rng),
                _random_verdict(rng),
            )
            for n in range(200)
        ]
        + _generate_repeated_reviews(rng, records),
        "claim_details": [
            (
                n,
                rng.choice(["TX", " tx ", "NA", " ", "", None]),
                rng.choice(["A", None]),
            )
            for n in rng.sample(range(-10, 420), 380)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list], part: str = "all") -> str:
    """Write one Parquet file per given table; create omitted tables as empty if they don't exist."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = make_arrow_table(schema, tables.get(name, []))
            pq.write_table(arrow_table, table_dir / f"{part}.parquet")
    return str(data_dir)


def _random_record(rng: random.Random) -> dict:
    return {field: rng.choice(FIELD_VALUES[field]) for field in FEED_FIELDS}


def _random_date(rng: random.Random) -> date:
    if rng.random() < 0.4:
        return date.fromisoformat(rng.choice(BOUNDARY_DATES)) + timedelta(
            rng.randint(-1, 1)
        )
    return date(2021, 1, 1) + timedelta(rng.randrange(1600))


def _random_timestamp(rng: random.Random) -> datetime:
    day = _random_date(rng)
    time = rng.choice(["00:00", "12:00", "23:59:59.999999"])
    return datetime.fromisoformat(f"{day} {time}")


def _random_verdict(rng: random.Random) -> bool | None:
    return rng.choice([True, False, None])


def _generate_feed_records(rng: random.Random) -> list[dict]:
    listings = [_random_record(rng) for _ in range(160)]
    for listing in listings:
        if listing["npi"] == CHAIN_NPI:
            listing["excldate"] = "20250101"
    # Add a provider chain whose sites share one address and are excluded in sequence, with gaps.
    for site in range(70):
        start = date(2021, 1, 1) + timedelta(17 * site)
        end = start + timedelta(rng.choice([0, 5, 9, 9, 9, 9, 9, 17, 30]))
        dates = {"excldate": f"{start:%Y%m%d}", "reindate": f"{end:%Y%m%d}"}
        site_fields = {
            "busname": f"Acme Care {site % 9}",
            "address": "1 Elm St",
            "zip": "01234",
        }
        listings.append(
            {**_random_record(rng), "npi": CHAIN_NPI, **site_fields, **dates}
        )
    rows_by_file = {}
    for file_name in FILE_NAMES:
        for listing in rng.sample(listings[:160], 25):
            field = rng.choice([field for field in DETAIL_FIELDS if field != "npi"])
            listing[field] = rng.choice(FIELD_VALUES[field])
        rng.choice(listings)["npi"] = rng.choice(NPIS[1:])
        rows = [
            dict(listing) for listing in rng.sample(listings, rng.randint(170, 215))
        ]
        duplicates = [
            {**row, "city": rng.choice(["X", row["city"]])}
            for row in rng.choices(rows, k=20)
        ]
        rows_by_file[file_name] = rows + duplicates
    rows_by_file["feed_20240315.csv"] = rows_by_file["feed_20240301.csv"][::-1]
    rows_by_file["one_more_copy"] = (
        rows_by_file["feed_20240301.csv"] + rows_by_file["feed_20240301.csv"][:1]
    )
    rows_by_file["left"] = [{"lastname": "ab", "firstname": ""}]
    rows_by_file["left_with_null"] = [{"lastname": "ab", "firstname": None}]
    rows_by_file["shifted"] = [{"lastname": "a", "firstname": "b"}]
    return make_record_rows(rows_by_file)


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    days = [
        "20240101",
        "20240108",
        "20240115",
        "20240129",
        "20240212",
        "20240215",
        "20240401",
    ]
    entries = [
        f"{prefix}_{day}.csv"
        for prefix in ("feed", "a", "a_b", "c d", "")
        for day in days
    ]
    entries = rng.sample(entries, 28) + [
        "e_20240101.csv",
        "e_notes",
        "f",
        "g_20240230.csv",
    ]
    subpaths = [
        "",
        "/p-0",
        "/p-1",
        "/_SUCCESS",
        "/.p-0.crc",
        "/_temporary/p-0",
        "/sub/_x",
    ]
    paths = [
        entry + subpath
        for entry in entries
        for subpath in rng.sample(subpaths, rng.randint(1, 3))
    ]
    return [
        (path, rng.choice([0, 0, 5, 2**40]), _random_timestamp(rng)) for path in paths
    ]


def _generate_downloads(rng: random.Random) -> tuple[list[dict], list[tuple]]:
    def make_valid_lines(suffix: str = "") -> list[str]:
        def format_csv_field(value: str) -> str:
            should_quote = set(value) & set('",\r\n') or rng.random() < 0.2
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        records = [_random_record(rng) for _ in range(25)]
        fields = HEADER.lower().split(",")
        return [
            ",".join(format_csv_field(record[f] or "") for f in fields) + suffix
            for record in records
        ] * 2

    attempts = [
        ("north", "2024-01-01 05:00", HEADER, make_valid_lines() + MALFORMED_LINES, {}),
        (
            "north",
            "2024-02-01 23:59",
            f'\ufeff{HEADER},"Año, ($)",a.b',
            make_valid_lines(",,x") + [""],
            {},
        ),
        (
            "north",
            "2024-02-01 05:00",
            HEADER.replace("NPI,DOB", "DOB,N.P.I."),
            make_valid_lines(),
            {},
        ),
        ("north", "2024-03-01 05:00", HEADER, make_valid_lines(), {"completed": False}),
        (
            "north_east",
            "2024-04-01 05:00",
            HEADER,
            make_valid_lines() + MALFORMED_LINES,
            {},
        ),
        (
            "north_east",
            "2024-04-01 05:00",
            HEADER,
            make_valid_lines(),
            {"http_status": 399},
        ),
        (
            "../Sü d[1]*",
            "2024-01-01 05:00",
            f"{HEADER},SSA_NUM,Feed Prefix",
            make_valid_lines(",1,2"),
            {},
        ),
        (
            "",
            "2024-01-01 05:00",
            HEADER.replace("NPI", "Number"),
            make_valid_lines(),
            {},
        ),
        (
            "twice",
            "2024-01-01 05:00",
            f"{HEADER},Excl-Date,%",
            make_valid_lines(",19990101,x"),
            {},
        ),
        ("twice", "2023-01-01 05:00", HEADER, make_valid_lines(), {}),
        (
            "two_numbers",
            "2024-01-01 05:00",
            f"{HEADER},npi",
            make_valid_lines(",1"),
            {},
        ),
        (
            "stray",
            "2024-01-01 05:00",
            HEADER,
            make_valid_lines() + MALFORMED_LINES[5:6],
            {},
        ),
        ("short", "2024-01-01 05:00", "NPI", NPIS + [""], {}),
        ("bare", "2024-01-01 05:00", HEADER, [], {}),
        ("nothing", "2024-01-01 05:00", None, make_valid_lines(), {}),
        ("blank", "2024-01-01 05:00", "", [HEADER, *make_valid_lines()], {}),
        (
            "misquoted",
            "2024-01-01 05:00",
            f'"{HEADER}',
            make_valid_lines() + MALFORMED_LINES,
            {},
        ),
        (
            "refused",
            "2024-01-01 05:00",
            HEADER,
            make_valid_lines(),
            {"http_status": 400},
        ),
        (
            "silent",
            "2024-01-01 05:00",
            HEADER,
            make_valid_lines(),
            {"http_status": None},
        ),
    ]
    downloads = [
        make_download(n, *attempt[:3], **attempt[4])
        for n, attempt in enumerate(attempts)
    ]
    lines_by_download = {n: attempt[3] for n, attempt in enumerate(attempts)}
    return downloads, make_line_rows(
        {**lines_by_download, 99: ["", "no,such,download"]}
    )


def _generate_providers(rng: random.Random) -> list[dict]:
    business_names = FIELD_VALUES["busname"] + [
        "Acme Care 3",
        "acme care 4",
        "The Acme Care",
    ]
    return [
        {
            **_random_record(rng),
            "provider_id": provider_id,
            "npi": rng.choice(NPIS + [CHAIN_NPI] * 8 + INVALID_NPIS * 9),
            "busname": rng.choice(business_names),
            "dob": rng.choice([date(1970, 3, 15), date(2011, 12, 30), None]),
            "enrolled_on": rng.choice(
                [_random_date(rng)] * 8 + [None, date(1990, 1, 1)]
            ),
            "left_on": rng.choice([_random_date(rng), None]),
        }
        for provider_id in range(300)
    ]


def _generate_claims(rng: random.Random) -> list[tuple]:
    npis = NPIS + INVALID_NPIS + [CHAIN_NPI] * 12
    amounts = [None, *map(Decimal, ["0", "-5.25", "5.25", "80", "9999999999.99"])]
    claims = [
        (
            claim_id,
            rng.choice([None, 1, 2, 3]),
            *rng.choices(npis, k=3),
            rng.choice(["A", "B", "", None]),
            rng.choice(
                [_random_date(rng)] * 12 + [None, date(1900, 1, 1), date(2300, 1, 1)]
            ),
            _random_timestamp(rng),
            rng.choice(amounts),
        )
        for claim_id in range(-5, 400)
    ]
    return claims + rng.choices(claims, k=60)


def _generate_repeated_reviews(rng: random.Random, records: list[dict]) -> list[tuple]:
    listing_keys = [tuple(map(record.get, LISTING_FIELDS)) for record in records]
    sampled_keys = set(rng.sample(listing_keys, 60))
    record_ids = [
        record["record_id"]
        for record, key in zip(records, listing_keys)
        if key in sampled_keys
    ]
    timestamps = [_random_timestamp(rng) for _ in range(3)]
    return [
        (
            n,
            rng.randrange(2),
            rng.choice(record_ids),
            rng.choice(timestamps),
            _random_verdict(rng),
        )
        for n in range(200, 400)
    ]


def _generate_ownerships(rng: random.Random) -> list[tuple]:
    shares = [None, *map(Decimal, ["0", "-5", "0.01", "25", "50", "50", "100", "150"])]
    days = [date(2020, 1, 1), date(2021, 1, 1)]
    pairs = [(rng.randrange(280, 360), rng.randrange(280, 360)) for _ in range(170)]
    filings = pairs + rng.choices(pairs, k=40)
    return [
        (n, *pair, rng.choice(shares), rng.choice(days))
        for n, pair in enumerate(filings)
    ]

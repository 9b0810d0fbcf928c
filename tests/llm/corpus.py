"""Small corpora for tests. Every text here is made up for the tests."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from rollwatch.duckdb_sql import get_equivalent_sql
from tests.building import make_arrow_table, frame

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Edge cases for splitting, case folding and Unicode composition.
EDGE_CASE_TEXTS = [
    "",
    " \t\n\v\f\r",
    "It's THEY'RE we'll 'tis 'r 'l' ''s .'s 'VEry don't 'rea'll",
    "İstanbul ΟΔΟΣ Straße ǅ ẞ \N{KELVIN SIGN} \N{ANGSTROM SIGN} ÀÉÎ µ ª ² ½",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x <\N{COMBINING LONG SOLIDUS OVERLAY}",
    "a\N{NO-BREAK SPACE}  b\N{EM SPACE} \n c\x85 d\x1ce\x00f\N{IDEOGRAPHIC SPACE}  g  ",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>'s <|endof",
    "漢字かな交じり文、한국어 текст 😀👩‍👩‍👧 ١٢٣ 3.14, 1000",
    "\n\nwait...what?! (yes), no;maybe:\r\n\r\n  indented\ttab ",
    "b" + "a" * 3001 + " " + "-" * 1500 + "ha" * 700,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """
    row key rank digest kept place serial lot block count lines removed start _salt text_hash shard
    document epoch position weight quota exponent n_tokens words ids id chance held_out runs score
"""


def make_random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words; different seeds produce almost no overlap."""
    rng = random.Random(seed)
    words = (rng.choices("etaoinshrdlué", k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank and long texts, and duplicate rows and IDs."""
    rows = [
        (doc_id, text, "en", "odd")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=100)
    ]
    return rows + [
        (1, None, "en", "web"),
        (None, None, None, None),
        (None, make_random_text(1, 90), None, "web"),
        (2, make_random_text(1, 90), "en", None),
        (3, make_random_text(2, 120), "en", "web"),
        (3, make_random_text(2, 120), "en", "web"),
        (3, make_random_text(3, 70), "en", "web"),
        (-4, make_random_text(4, 60_000), "en", "books"),
        (2**62 + 1, make_random_text(2, 120).replace(" ", " \n"), "en", "books"),
    ]


def load_sample_rows(sample_data: Path, scale: str = "sf0.001") -> list[tuple]:
    """Load the sample documents at the given scale factor as tuples."""
    columns = ["doc_id", "text", "lang", "source"]
    table = pq.read_table(sample_data / scale / "documents.parquet", columns=columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of up to 3 partitions, adding columns with edge-case names and types."""
    extra_columns = {name: lit(name) for name in _CONFLICTING_COLUMN_NAMES.split()}
    extra_columns["odd.name"] = create_map(lit("a"), lit(1))
    return frame(spark, SCHEMA, rows).coalesce(3).withColumns(extra_columns)


def run_equivalent_sql(query: Callable, rows: Iterable[tuple]) -> list[tuple]:
    """Run the DuckDB equivalent of ``query`` on the given documents and return its rows."""
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(SCHEMA, rows))
        return connection.sql(get_equivalent_sql(query)).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")

"""Lookup table of exclusion authorities: two citations, a description and the feed's code."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, regexp_count, struct

from rollwatch.feed import AUTHORITY_FIELDS, AUTHORITY_KEY
from rollwatch.operators.columns import derive_key
from rollwatch.operators.joins import broadcast_if_small
from rollwatch.sources.datasets import load
from rollwatch.sources.lookup_text import lookup_from_text, split_text_blocks

_ROW_OVERHEAD_BYTES = 80


def authority_table(spark: SparkSession, text: str | None = None) -> DataFrame:
    """Parse tab-separated ``text`` into a lookup table that can be joined to a feed.

    Defaults to ``authorities.tsv``, which lists the 25 exclusion authorities of the Social
    Security Act with short descriptions. Pass the agency's own text to publish its wording.
    """
    if text is None:
        text = (
            (files(__package__) / "authorities.tsv")
            .read_text(encoding="utf-8")
            .rstrip("\n")
        )
    lookup = derive_key(
        lookup_from_text(spark, text, AUTHORITY_FIELDS), "ssa_num", AUTHORITY_KEY
    )
    return broadcast_if_small(
        lookup, _estimate_lookup_bytes(len(text.encode()), text.count("\n") + 1)
    )


def build_authority_lookup(
    texts: DataFrame, age: int = 0, unique_keys: bool = False
) -> DataFrame:
    """Build the lookup table from the latest edition in ``texts``, or ``age`` editions before it.

    The result is empty if that edition does not exist. ``unique_keys`` deduplicates by key,
    keeping the first line, to prevent join fan-out.
    """
    edition_sizes = texts.select(
        "edition", octet_length("body"), regexp_count("body", lit("\n")) + 1
    )
    edition_rows = edition_sizes.orderBy(desc("edition")).take(age + 1)[age:]
    edition, text_bytes, line_count = edition_rows[0] if edition_rows else (None, 0, 0)
    edition_body = texts.filter(col("edition") == edition).select("body")
    lines = split_text_blocks(edition_body, "body", AUTHORITY_FIELDS)
    lookup = derive_key(lines, "ssa_num", AUTHORITY_KEY)
    if unique_keys:
        first_line = F.min(struct("line_no", *AUTHORITY_FIELDS)).alias("line")
        lookup = (
            lookup.groupBy(AUTHORITY_KEY)
            .agg(first_line)
            .select(AUTHORITY_KEY, "line.*")
        )
    lookup = lookup.select(*AUTHORITY_FIELDS, AUTHORITY_KEY)
    return broadcast_if_small(lookup, _estimate_lookup_bytes(text_bytes, line_count))


def load_authorities(
    spark: SparkSession, data_dir: str, unique_keys: bool = False
) -> DataFrame:
    """Load the latest authority lookup table from ``data_dir``."""
    return build_authority_lookup(
        load(spark, data_dir, "authority_texts"), unique_keys=unique_keys
    )


def _estimate_lookup_bytes(text_bytes: int, line_count: int) -> int:
    # Count the text twice because the derived key can be as long as the entire line.
    return 2 * text_bytes + _ROW_OVERHEAD_BYTES * line_count

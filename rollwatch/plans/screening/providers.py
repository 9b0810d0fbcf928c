"""Exact and fuzzy matching of roster providers against the exclusion list."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    upper,
    when,
)

from rollwatch.functions.identity import MATCH_RULES, identity_keys
from rollwatch.functions.text import normalize_text
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.edit_distance import find_edit_distance_pairs
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.trigrams import find_trigram_pairs
from rollwatch.plans.snapshots import SnapshotSeries


def find_exact_matches(exclusions: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each matched provider's highest-priority rule, with its match count and earliest record."""
    earliest_record = F.min(
        struct(isnull("excldate"), "excldate", "record_id", "excltype")
    )
    exclusions_by_key = (
        _explode_identity_keys(
            coerce_dates(exclusions, ["dob", "excldate"]),
            "record_id",
            "excltype",
            "excldate",
        )
        .groupBy("key")
        .agg(count("*").alias("match_count"), earliest_record.alias("record"))
        .select(
            "key",
            "match_count",
            "record.record_id",
            "record.excltype",
            "record.excldate",
        )
    )
    detail_columns = exclusions_by_key.columns[1:]
    best_matches = (
        lookup_join(
            _explode_identity_keys(providers, "provider_id"), exclusions_by_key, ["key"]
        )
        .groupBy("provider_id")
        .agg(F.min(struct("rule", *detail_columns)).alias("best"))
    )
    match_rule = get(lit(list(MATCH_RULES)), "best.rule").alias("match_rule")
    return best_matches.select(
        "provider_id", match_rule, *(f"best.{name}" for name in detail_columns)
    )


def find_changed_matches(series: SnapshotSeries, providers: DataFrame) -> DataFrame:
    """Return providers matching only the latest snapshot ('new_hit') or only the previous ('cleared')."""
    is_latest = isnull("next_date")
    record_id = col("record_id")
    exclusions_by_key = (
        _explode_identity_keys(
            coerce_dates(series.last(2).rows(), ["dob"]), "record_id", "next_date"
        )
        .groupBy("key")
        .agg(
            F.min(when(~is_latest, record_id)).alias("old_id"),
            F.min(when(is_latest, record_id)).alias("new_id"),
        )
    )
    matches = (
        lookup_join(
            _explode_identity_keys(providers, "provider_id"), exclusions_by_key, ["key"]
        )
        .groupBy("provider_id")
        .agg(F.min("old_id").alias("old_id"), F.min("new_id").alias("new_id"))
    )
    return matches.filter(isnull("old_id") | isnull("new_id")).select(
        "provider_id",
        when(isnull("old_id"), "new_hit").otherwise("cleared").alias("alert"),
        coalesce("new_id", "old_id").alias("record_id"),
    )


def find_fuzzy_name_matches(
    exclusions: DataFrame, providers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return provider-record pairs with the same birth date and names within ``max_edits`` edits."""
    enrolled_people = _select_people(providers, "provider_id")
    excluded_people = _select_people(coerce_dates(exclusions, ["dob"]), "record_id")
    pairs = find_edit_distance_pairs(
        enrolled_people, excluded_people, ["dob"], max_edits
    )
    # Matching ran on distinct names, so join back to recover all of their records and providers.
    for name_column, people in (
        ("right_text", excluded_people),
        ("left_text", enrolled_people),
    ):
        pairs = lookup_join(
            people.withColumnRenamed("text", name_column), pairs, ["dob", name_column]
        )
    return pairs.select("provider_id", "record_id", "edit_distance")


def find_similar_businesses(
    exclusions: DataFrame, providers: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return pairs of roster and excluded business names whose trigram similarity meets ``threshold``."""
    enrolled_names = _count_business_names(providers)
    excluded_names = _count_business_names(exclusions)
    pairs = find_trigram_pairs(enrolled_names, excluded_names, threshold)
    return (
        pairs.toDF("provider_name", "listed_name", "similarity")
        .join(enrolled_names.toDF("provider_name", "provider_count"), "provider_name")
        .join(excluded_names.toDF("listed_name", "record_count"), "listed_name")
        .select(
            "provider_name",
            "listed_name",
            "similarity",
            "provider_count",
            "record_count",
        )
    )


def _explode_identity_keys(df: DataFrame, *columns: str) -> DataFrame:
    keys = posexplode(array(*identity_keys())).alias("rule", "key")
    return df.select(*columns, keys).filter(isnotnull("key"))


def _select_people(df: DataFrame, id_column: str) -> DataFrame:
    last_name = trim("lastname")
    first_name = trim("firstname")
    people = df.filter(isnotnull("dob") & (last_name != "") & (first_name != ""))
    return people.select(
        id_column, "dob", upper(concat_ws(" ", last_name, first_name)).alias("text")
    )


def _count_business_names(df: DataFrame) -> DataFrame:
    names = df.filter(col("busname") != "").select(
        normalize_text("busname").alias("text")
    )
    return names.groupBy("text").count()

"""Tests for column normalization, date coercion, join keys, snapshot timestamps and lookup joins."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollwatch import (
    SnapshotError,
    authority_table,
    coerce_dates,
    derive_key,
    enrich,
    lookup_from_text,
    normalize_columns,
    stamp_snapshot,
)
from rollwatch.functions.headers import clean_name, clean_names, disambiguate_names
from rollwatch.functions.npi import fails_check_digit
from tests.building import frame
from tests.comparing import assert_rows

CLEAN_NAMES = {
    "EXCLTYPE": "excltype",
    "Last Name": "last_name",
    " Zip  Code ": "_zip__code_",
    "Excl-Date": "excldate",
    "Amount ($)": "amount_",
    "AÑO": "año",
    "a\tb": "ab",
    "c.`d": "cd",
    "42 USC²": "42_usc²",
    "\N{BYTE ORDER MARK}ID": "id",
}


def test_normalize_columns_matches_clean_names_expression(spark):
    raw_df = spark.range(1).select(*(lit("x").alias(name) for name in CLEAN_NAMES))
    assert normalize_columns(raw_df).columns == list(CLEAN_NAMES.values())
    assert raw_df.select(clean_names(lit(list(CLEAN_NAMES)))).first()[0] == [
        *CLEAN_NAMES.values()
    ]


@given(st.text())
def test_clean_name_is_idempotent(raw_name):
    assert clean_name(clean_name(raw_name)) == clean_name(raw_name)


@pytest.mark.parametrize("names", [["%%", "a"], ["A-B", "AB"]])
def test_rejects_empty_or_duplicate_normalized_names(spark, names):
    with pytest.raises(SnapshotError, match="empty or collide"):
        normalize_columns(frame(spark, "x string, y string", []).toDF(*names))


def test_empty_duplicate_and_reserved_names_get_position_suffix(spark):
    names = disambiguate_names(lit(["a", "", "a", "own"]), reserved=["own"])
    assert spark.range(1).select(names).first()[0] == ["a", "-2", "a-3", "own-4"]


def test_invalid_or_out_of_range_dates_are_coerced_to_null(spark):
    invalid_dates = [
        "20210229",
        "00000000",
        "",
        None,
        "TX",
        "2020-1-1",
        "199934",
        " 20200101",
        "20200101\n",
    ]
    expected = {
        "20200229": date(2020, 2, 29),
        "20111230": date(2011, 12, 30),
        "16770922": date(1677, 9, 22),
        "22620411": date(2262, 4, 11),
        **dict.fromkeys([*invalid_dates, "16770921", "22620412", "99991231"]),
    }
    df = frame(spark, "raw string, day string", [(text, text) for text in expected])
    assert_rows(coerce_dates(df, ["day"]), expected.items())


def test_rejects_missing_date_column(spark):
    with pytest.raises(SnapshotError, match="dob"):
        coerce_dates(spark.range(1), ["dob"])


def test_derive_key_keeps_ascii_alphanumerics_and_is_idempotent(spark):
    keys = {
        "1128(c)(3)(G)(ii)": "1128c3Gii",
        "1156": "1156",
        "a_b ñ-1": "ab1",
        "()": "",
    }
    keyed_df = derive_key(frame(spark, "citation string", zip(keys)), "citation", "key")
    assert_rows(
        derive_key(keyed_df, "key", "again"),
        [(raw, key, key) for raw, key in keys.items()],
    )


def test_snapshot_timestamp_is_midnight_without_time_zone(spark):
    stamped_df = stamp_snapshot(spark.range(1), date(2011, 12, 30))
    assert stamped_df.dtypes[-1] == ("_input_file_date", "timestamp_ntz")
    assert_rows(stamped_df, [(0, datetime(2011, 12, 30))])


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_enrich_left_joins_on_exact_key_and_fans_out_on_duplicates(request, session):
    spark = request.getfixturevalue(session)
    facts_df = frame(
        spark,
        "note string, key string",
        [("1", "a"), ("2", "A"), ("3", None), ("4", "b")],
    )
    lookup_df = frame(
        spark,
        "key string, note string",
        [("a", "x"), ("b", "y"), ("b", "z"), (None, "n")],
    )
    enriched_df = enrich(facts_df, lookup_df, "key")
    assert enriched_df.columns == ["note_x", "key", "note_y"]
    assert_rows(
        enriched_df,
        [
            ("1", "a", "x"),
            ("2", "A", None),
            ("3", None, None),
            ("4", "b", "y"),
            ("4", "b", "z"),
        ],
    )


def test_lookup_text_is_split_without_quoting_or_trimming(spark):
    lookup_df = lookup_from_text(
        spark, ' a |"b"|extra\n\nshort', ["one", "two"], sep="|"
    )
    assert lookup_df.columns == ["one", "two"]
    assert_rows(lookup_df, [(" a ", '"b"'), ("", None), ("short", None)])


def test_authority_table_has_25_distinct_keys(spark):
    rows = authority_table(spark).collect()
    citations = {row.excltype: (row.ssa_num, row["42_usc_num"]) for row in rows}
    assert len(rows) == len(citations) == 25
    assert citations["1128c3Gi"] == ("1128(c)(3)(G)(i)", "1320a-7(c)(3)(G)(i)")
    assert citations["1156"] == ("1156", "1320c-5")
    assert "1128b1" not in citations
    assert all(row.excl_description for row in rows)


def test_exactly_one_npi_check_digit_is_valid(spark):
    npis_df = frame(
        spark, "npi string", [(f"123456789{digit}",) for digit in range(10)]
    )
    assert_rows(npis_df.filter(~fails_check_digit("npi")), [("1234567893",)])

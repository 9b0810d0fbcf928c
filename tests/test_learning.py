"""Test model accuracy on held-out data and check for data leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from rollwatch.errors import ConvergenceWarning
from rollwatch.functions.npi import is_usable_npi
from rollwatch.operators.classifier import fit_classifier
from rollwatch.operators.linkage import (
    count_agreement_patterns,
    estimate_match_probabilities,
)
from rollwatch.plans.learning import queries
from rollwatch.plans.learning.forecast import forecast_monthly_counts
from rollwatch.plans.learning.list_linkage import (
    link_to_national_list,
    get_regional_records,
)
from rollwatch.plans.snapshots import get_latest_snapshot, load_latest_list
from rollwatch.query_index import discover_queries
from rollwatch.sources.datasets import load_downloads
from tests.building import make_download, frame, make_line_rows, make_record_rows
from tests.comparing import fetch_sql_rows
from tests.odd_tables import generate_edge_case_tables, write_tables

pytestmark = pytest.mark.filterwarnings("error::rollwatch.errors.ConvergenceWarning")


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def area_under_curve(labels, scores):
    labels = pd.Series(labels)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def assert_same_results(query, spark, baseline_dir, modified_dir):
    """Assert that the first and last result columns match across both data directories."""
    before, after = (
        {row[0]: row[-1] for row in query(spark, d).collect()}
        for d in (baseline_dir, modified_dir)
    )
    assert before and None not in before.values()
    assert after == pytest.approx(before, abs=1e-7)


def test_match_scores_have_high_auc_on_held_out_reviews(spark, data_dir):
    rows = queries.learn_match_score(spark, data_dir).collect()
    assert all(0 <= row.match_score <= 1 for row in rows)
    held_out = [
        (r.is_match, r.match_score)
        for r in rows
        if r.held_out and r.is_match is not None
    ]
    assert area_under_curve(*zip(*held_out)) >= 0.9


def test_held_out_labels_do_not_affect_match_scores(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["match_reviews"] = [
        (*alert, not is_match if alert[-1] >= datetime(2025, 1, 1) else is_match)
        for *alert, is_match in tables["match_reviews"]
    ]
    assert_same_results(
        queries.learn_match_score, spark, odd_dir, write_tables(tmp_path, tables)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggested_codes_beat_majority_class_baseline(spark, sample_data, scale):
    rows = queries.suggest_authority_code(spark, str(sample_data / scale)).collect()
    train_counts = Counter(row.excltype for row in rows if row.row_use == "training")
    assert {row.suggested_excltype for row in rows} <= set(train_counts)
    held_out = [row for row in rows if row.row_use == "held_out"]
    correct = sum(row.suggested_excltype == row.excltype for row in held_out)
    baseline = sum(
        row.excltype == max(train_counts, key=train_counts.get) for row in held_out
    )
    assert correct - baseline >= 0.15 * len(held_out)


def test_non_training_codes_do_not_affect_suggestions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for record in tables["feed_records"]:
        if record["record_id"] % 5 == 0 or record.get("excltype") == "7":
            record["excltype"] = "9d" if record["record_id"] % 5 == 0 else "8"
    assert_same_results(
        queries.suggest_authority_code, spark, odd_dir, write_tables(tmp_path, tables)
    )


def test_billing_risk_has_high_auc_on_held_out_providers(spark, data_dir):
    rows = queries.learn_billing_risk(spark, data_dir).collect()
    assert all(0 <= row.risk_score <= 1 for row in rows)
    held_out = [(row.is_listed, row.risk_score) for row in rows if row.held_out]
    assert area_under_curve(*zip(*held_out)) >= 0.9


def test_held_out_labels_do_not_affect_risk_scores(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for record in tables["feed_records"]:
        if (record.get("npi") or "").endswith(("0", "1")):
            record["npi"] = ""
    assert_same_results(
        queries.learn_billing_risk, spark, odd_dir, write_tables(tmp_path, tables)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = queries.forecast_monthly_exclusions(spark, data_dir).collect()
    assert set(Counter(row.category for row in rows).values()) == {24}
    assert all(row.forecast_count >= 0 for row in rows)
    sql = "SELECT category, date_trunc('month', excldate_day)::DATE FROM listed"
    counts = Counter(fetch_sql_rows(data_dir, sql))
    backtest = [row for row in rows if row.actual_count is not None]
    assert 2 * len(backtest) == len(rows)
    assert all(
        actual == counts[category, month] for category, month, actual, _ in backtest
    )
    error = sum(abs(row.forecast_count - row.actual_count) for row in backtest)
    naive_error = sum(
        abs(counts[category, month.replace(year=month.year - 1)] - actual)
        for category, month, actual, _ in backtest
    )
    assert error <= 0.95 * naive_error


def test_forecast_extends_constant_series_and_holds_out_last_year(spark):
    months = product(range(2016, 2023), range(1, 13))
    records = [
        {"category": "A", "excldate": f"{year}{month:02d}15"} for year, month in months
    ] * 5
    records += [{"category": "A", "excldate": "20230115"}] * 300
    records += [{"category": "new", "excldate": "20230115"}, {"category": "undated"}]
    snapshot_df = get_latest_snapshot(
        frame(spark, "feed_records", make_record_rows({"feed_20240131.csv": records}))
    )
    rows = sorted(forecast_monthly_counts(snapshot_df).collect())
    assert [row[:3] for row in rows[::11]] == [
        ("A", date(2023, 1, 1), 300),
        ("A", date(2023, 12, 1), 0),
        ("A", date(2024, 11, 1), None),
    ]
    assert [row.forecast_count for row in rows[:12]] == pytest.approx([5] * 12)
    assert sum(row.forecast_count for row in rows[12:]) > 60


def test_agreement_counts_match_brute_force(spark):
    fields = ("a", "b", "c")
    rows = list(product(["x", "xy", None], ["", "y", None], ["z", "1:z"]))
    left, right = rows[::2], rows[3:]
    expected = Counter(
        tuple(
            field
            for field, x, y in zip(fields, left_row, right_row)
            if x is not None and x == y
        )
        for left_row, right_row in product(left, right)
    )
    dfs = (
        frame(spark, "a string, b string, c string", side * 2) for side in (left, right)
    )
    assert Counter(count_agreement_patterns(*dfs, fields)) == expected


def test_pair_is_counted_once_at_most_specific_agreement_level(spark):
    rows = [(name, name[0], day) for name in ("ab", "ac", "bc") for day in "12"]
    dfs = [frame(spark, "name string, initial string, day string", rows)] * 2
    assert count_agreement_patterns(*dfs, [("name", "initial"), "day"]) == {
        ("name", "day"): 6,
        ("name",): 6,
        ("initial", "day"): 4,
        ("initial",): 4,
        ("day",): 8,
        (): 8,
    }


def test_fit_warns_when_iteration_limit_is_reached(spark):
    df = spark.range(50).selectExpr(
        "id * 1.0d AS x", "id % 7 * 1.0d AS y", "id > 20 AS large"
    )
    with pytest.warns(ConvergenceWarning):
        fit_classifier(df, ["x", "y"], "large", most_steps=2)
    with pytest.warns(ConvergenceWarning):
        estimate_match_probabilities(
            {("a", "b"): 9, ("a",): 5, ("b",): 7, (): 900}, "ab", most_steps=2
        )


def make_lists_with_known_links(
    typo: str,
) -> tuple[list[dict], list[tuple[dict, int | None]]]:
    """Generate a synthetic national list and regional records paired with their true match IDs.

    Misspelled names have their second vowel replaced with ``typo``.
    """
    rng = random.Random(11)

    def random_name() -> str:
        return "".join(rng.choice("BDKLMRST") + rng.choice("AEIO") for _ in range(4))

    first_names = [random_name() for _ in range(40)]

    def make_person(**overrides) -> dict:
        return {
            "lastname": random_name(),
            "firstname": rng.choice(first_names),
            "dob": f"{date(1950, 1, 1) + timedelta(rng.randrange(5000)):%Y%m%d}",
            "address": f"{rng.randrange(999)} {random_name()} ST",
            "npi": "",
        } | overrides

    def make_similar(original: dict, *fields: str) -> dict:
        return make_person(**{field: original[field] for field in fields})

    def with_typo(original: dict, field: str) -> dict:
        return original | {field: original[field][:3] + typo + original[field][4:]}

    national = [make_person(npi=str(9_000_000_000 + i)) for i in range(1500)]
    regional = []
    for record_id, record in enumerate(national[:400], start=1):
        exact = record | {"npi": ""}
        moved = make_similar(record, "lastname", "firstname", "dob")
        variants = [exact] * 5 + [
            moved,
            with_typo(exact, "firstname"),
            with_typo(exact, "lastname"),
        ]
        variants += [
            with_typo(moved, "lastname"),
            make_similar(record, "firstname", "dob", "address"),
        ]
        regional.append((variants[record_id % 10], record_id))
    for fields in (["lastname", "firstname"], ["firstname", "dob"]):
        regional += [
            (make_similar(record, *fields), None)
            for record in rng.sample(national[400:], 3)
        ]
    regional += [(make_person(), None) for _ in range(1200)]
    return national, regional


@pytest.mark.parametrize("typo", ["U", "X"], ids=["same_sound", "other_sound"])
def test_finds_known_links_despite_typos_and_name_collisions(spark, tmp_path, typo):
    national, regional = make_lists_with_known_links(typo)
    with_npi = national[-50:]
    lines = [
        ",".join(record.values())
        for record in [*(row for row, _ in regional), *with_npi]
    ]
    tables = {
        "feed_records": make_record_rows({"feed_20240101.csv": national}),
        "downloads": [make_download(1, "north", "2024-01-01", ",".join(national[0]))],
        "download_lines": make_line_rows({1: lines}),
    }
    links = queries.link_lists_without_labels(
        spark, write_tables(tmp_path, tables)
    ).collect()
    expected = {
        line_id: record_id for line_id, (_, record_id) in enumerate(regional, start=1)
    }
    assert sorted(link.line_id for link in links) == sorted(expected)
    matched = [link for link in links if link.record_id]
    correct = sum(link.record_id == expected[link.line_id] for link in matched)
    assert correct >= 0.98 * len(matched)
    assert correct >= 0.95 * sum(map(bool, expected.values()))


def test_links_agree_with_held_out_npis(spark, data_dir):
    regional_df = get_regional_records(*load_downloads(spark, data_dir))
    national_df = load_latest_list(spark, data_dir)
    links_df = link_to_national_list(
        regional_df.withColumn("npi", lit("")), national_df
    )
    links = dict(links_df.select("line_id", "record_id").collect())
    assert len(links) == regional_df.count()
    # The lists contain mistyped check digits and some parties have multiple NPIs, so a link
    # is correct if the first nine digits match any NPI of the linked record's party.
    sql = """SELECT record_id, list(usable_npi[:9]) FILTER (usable_npi IS NOT NULL)
                       OVER (PARTITION BY party) FROM listed WHERE party IS NOT NULL"""
    npis_by_record = {
        record_id: set(npis or ()) for record_id, npis in fetch_sql_rows(data_dir, sql)
    }
    national_npis = set().union(*npis_by_record.values())
    with_npi = regional_df.where(is_usable_npi("npi")).collect()
    pairs = [
        (row.npi[:9], npis_by_record.get(links[row.line_id], set())) for row in with_npi
    ]
    correct = sum(npi in npis for npi, npis in pairs)
    assert correct >= 0.98 * sum(bool(npis) for _, npis in pairs)
    assert correct >= 0.95 * sum(npi in national_npis for npi, _ in pairs) > 100


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

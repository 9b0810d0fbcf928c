import re

import pytest

from rollwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rollwatch.llm.queries import exact_duplicate_groups
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import make_documents_df, load_sample_rows, run_equivalent_sql

DUPLICATE_ROWS = [(5000 + i, "the  same" + " " * (i % 3)) for i in range(120)]


def expected_groups(rows) -> list[tuple]:
    return run_equivalent_sql(exact_duplicate_groups, rows)


def test_query_matches_sql_without_python_udfs(spark, sample_data):
    groups_df = exact_duplicate_groups(spark, str(sample_data / "sf0.01"))
    assert_rows(groups_df, expected_groups(load_sample_rows(sample_data, "sf0.01")))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(groups_df))


@pytest.mark.parametrize(
    "hot_share", [0.0001, 0.2, 0.9], ids=["all_hot", "one_hot", "none_hot"]
)
def test_results_are_independent_of_hot_key_threshold(spark, mixed_rows, hot_share):
    rows = mixed_rows + DUPLICATE_ROWS + DUPLICATE_ROWS[:5]
    docs_df = make_documents_df(spark, rows)
    expected = expected_groups(rows)
    assert_rows(exact_duplicates(docs_df, hot_share), expected)
    deduped_df = drop_exact_duplicates(docs_df, hot_share)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(deduped_df.select("doc_id"), [(row[0],) for row in expected if row[3]])


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (None, "a  b"),
        (1, "ab"),
        (3, "a\n\tb"),
        (2, " ab "),
        (2, " ab "),
        (4, "a\xa0b"),
    ]
    deduped_df = drop_exact_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "text", "rank"
    )
    assert_rows(deduped_df, [(2, " ab ", "rank"), (4, "a\xa0b", "rank")])


def test_hot_key_duplicates_are_dropped_before_shuffle(spark):
    plan = get_query_plan(
        drop_exact_duplicates(make_documents_df(spark, DUPLICATE_ROWS))
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()

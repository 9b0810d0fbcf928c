import re
from collections import Counter, defaultdict

from rollwatch.llm.quality import QualityRules, filter_by_quality, evaluate_quality
from rollwatch.llm.queries import quality_verdicts
from tests.comparing import assert_rows, sort_rows, get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    run_equivalent_sql,
    split_words,
)


def compute_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def normalized(line: str) -> str:
    return re.sub("[0-9]+", "0", " ".join(split_words(line.lower())))


def brute_force_quality_filter(rows) -> tuple[list[tuple], list[tuple]]:
    """Return the quality results for all rows and (doc_id, cleaned text) for those that pass."""
    docs_by_host = defaultdict(set)
    results = []
    passing_rows = []
    for _, text, _, host in rows:
        docs_by_host[host].add(
            tuple(filter(None, map(normalized, (text or "").split("\n"))))
        )
    doc_frequencies = Counter(
        (host, line)
        for host in docs_by_host
        for doc_lines in docs_by_host[host]
        for line in set(doc_lines)
    )
    for doc_id, text, _, host in rows:
        lines = (text or "").split("\n")
        boilerplate = [
            line for line in lines if doc_frequencies[host, normalized(line)] > 4
        ]
        n_words, *_, n_repeated = metrics = compute_quality_metrics(text or "")
        n_removed = len(split_words(" ".join(boilerplate)))
        base_failed = n_words < 50 or 2 * n_repeated > n_words
        passed = not base_failed and n_words - n_removed >= max(50, n_removed)
        results.append(
            (doc_id, *metrics, base_failed, passed, len(boilerplate), n_removed)
        )
        if passed:
            passing_rows.append(
                (doc_id, "\n".join(line for line in lines if line not in boilerplate))
            )
    return results, passing_rows


def test_query_matches_brute_force_without_python_udfs(spark, sample_data):
    quality_df = quality_verdicts(spark, str(sample_data / "sf0.01"))
    assert_rows(
        quality_df,
        brute_force_quality_filter(load_sample_rows(sample_data, "sf0.01"))[0],
    )
    assert_rows(
        quality_df,
        run_equivalent_sql(quality_verdicts, load_sample_rows(sample_data, "sf0.01")),
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(quality_df))


def test_edge_cases_and_boilerplate_match_brute_force(shuffling_spark):
    notice = make_random_text(50, 70)
    rows = make_edge_case_rows() + [
        (
            200 + n,
            f"{make_random_text(200 + n, 45 + 6 * n)}\n\n  PAGE\t{n**3}\r\n{notice}\n",
            "en",
            host,
        )
        for n, host in enumerate([None] * 7 + ["web"] * 2)
    ]
    rows.append((300, "one two three " * 30 + "\n \n \nx#\nx#\nx# ", "en", "web"))
    docs_df, (expected, passing_rows) = make_documents_df(
        shuffling_spark, rows
    ), brute_force_quality_filter(rows)
    assert_rows(evaluate_quality(docs_df), expected)
    assert sort_rows(run_equivalent_sql(quality_verdicts, rows)) == sort_rows(expected)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), passing_rows)
    assert dict(passing_rows).keys() & range(200, 301) == {205, 206, 207, 208}
    assert notice not in dict(passing_rows)[206] and notice in dict(passing_rows)[207]


def test_duplicate_documents_do_not_count_as_boilerplate(spark):
    rows = [
        (doc_id, f"{make_random_text(1, 40)}\n{make_random_text(2, 40)}", "en", "web")
        for doc_id in range(30)
    ]
    assert_rows(
        filter_by_quality(make_documents_df(spark, rows)).select("text"),
        [rows[0][1:2]] * 30,
    )


def test_default_boilerplate_threshold_is_independent_of_host_size(spark):
    rows = [
        (
            n_docs,
            make_random_text(n, 8) + "\nin four" * (n < 4) + "\nin five" * (n < 5),
            "en",
            host,
        )
        for host, n_docs in [("small", 5), ("large", 3000)]
        for n in range(n_docs)
    ]
    removed_counts_df = (
        evaluate_quality(make_documents_df(spark, rows))
        .groupBy("doc_id")
        .sum("n_removed_lines")
    )
    assert_rows(removed_counts_df, [(5, 5), (3000, 5)])


def test_boilerplate_threshold_scales_with_host_size_up_to_ceiling(spark):
    hosts = {"small": (6, 4), "larger": (12, 6), "largest": (40, 9)}
    rows = [
        (n_docs, make_random_text(i, 60) + "\nmenu" * (i < doc_frequency), "en", host)
        for host, (n_docs, doc_frequency) in hosts.items()
        for i in range(n_docs)
    ]
    rules = QualityRules(line_share=0.5, line_floor=1, line_ceiling=8)
    removed_counts_df = (
        evaluate_quality(make_documents_df(spark, rows), rules)
        .groupBy("doc_id")
        .sum("n_removed_lines")
    )
    assert_rows(removed_counts_df, [(6, 4), (12, 0), (40, 9)])


def test_line_share_sets_boilerplate_threshold_for_large_hosts(spark):
    quotation = make_random_text(-1, 200)
    notice = make_random_text(-2, 200)
    groups = [
        ("large", quotation, 400),
        ("large", notice, 401),
        ("small", quotation, 5),
    ]
    rows = [
        (group, f"{make_random_text(1000 * group + i, 60)}\n{passage}", "en", host)
        for group, (host, passage, doc_frequency) in enumerate(groups, start=1)
        for i in range(doc_frequency)
    ]
    rows += [(0, make_random_text(i, 5), "en", "large") for i in range(40_000 - 801)]
    quality_df = evaluate_quality(
        make_documents_df(spark, rows), QualityRules(line_share=0.01)
    )
    quality_df = quality_df.where("doc_id > 0")
    assert_rows(
        quality_df.groupBy("doc_id", "base_failed", "kept", "n_removed_words").count(),
        [
            (1, False, True, 0, 400),
            (2, False, False, 200, 401),
            (3, False, False, 200, 5),
        ],
    )


def test_empty_input_returns_no_quality_results(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()

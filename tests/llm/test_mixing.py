import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from xxhash import xxh64_intdigest

from rollwatch.llm.mixing import MixtureConfig, mix_sources
from rollwatch.llm.queries import source_mixture
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

SOURCES = ["web"] * 600 + ["books"] * 150 + [None] * 40 + ["code"] * 10
ROWS = [
    (doc_id, make_random_text(doc_id, 5 + doc_id % 11), "en", source)
    for doc_id, source in enumerate(SOURCES)
]
MAX_DOC_TOKENS = 15


def count_tokens_by_source(rows) -> Counter:
    token_counts = Counter()
    for _, text, _, source in rows:
        token_counts[source] += len(split_words(text))
    return token_counts


def entropy(weights) -> float:
    return -sum(
        weight / sum(weights) * math.log2(weight / sum(weights)) for weight in weights
    )


def count_sampled_tokens(samples) -> Counter:
    return count_tokens_by_source(sample.document[:4] for sample in samples)


def spark_xxhash64(*values: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = state if value is None else xxh64_intdigest(value, state)
    return state - 2**64 * (state >= 2**63)


def number(value: int | None, n_bytes: int) -> bytes | None:
    return None if value is None else value.to_bytes(n_bytes, "little", signed=True)


def brute_force_mixture(rows, config: MixtureConfig) -> list[tuple]:
    """Sample each source until its quota is met, returning (doc_id, source, epoch, quota) rows."""
    token_counts = +count_tokens_by_source(rows)
    seed = number(config.seed, 4)

    def compute_weights(exponent: float) -> dict:
        total = sum(n_tokens**exponent for n_tokens in token_counts.values())
        return {
            source: n_tokens**exponent / total
            for source, n_tokens in token_counts.items()
        }

    low, high = 0.0, 1.0
    for _ in range(24):
        weights = compute_weights(middle := (low + high) / 2)
        epochs = max(
            weights[source] * token_counts.total() / token_counts[source]
            for source in token_counts
        )
        exceeds_limits = (
            entropy(weights.values()) > config.target_entropy
            or epochs > config.max_epochs
        )
        low, high = (middle, high) if exceeds_limits else (low, middle)

    samples = []
    for source, weight in compute_weights(high).items():
        quota, source_bytes = (
            math.floor(weight * token_counts.total() + 0.5),
            source and source.encode(),
        )
        n_blocks, rows_by_hash = math.ceil(
            token_counts[source] / config.block_tokens
        ), defaultdict(list)
        for row in filter(lambda row: row[3] == source, rows):
            rows_by_hash[
                spark_xxhash64(seed, number(row[0], 8), (row[1] or "").encode())
            ].append(row)
        cumulative_tokens = 0
        for epoch in range(quota // token_counts[source] + 1):
            epoch_key = seed, source_bytes, number(epoch, 4)
            sort_keys = [
                spark_xxhash64(*epoch_key, number(block, 8))
                for block in range(n_blocks)
            ]
            for block in sorted(range(n_blocks), key=sort_keys.__getitem__):
                selected, remaining_tokens = [], quota - cumulative_tokens
                block_groups = [
                    rows_by_hash[row_hash]
                    for row_hash in sorted(rows_by_hash)
                    if row_hash % n_blocks == block
                ]
                for count, group in enumerate(block_groups, start=1):
                    n_tokens = count_tokens_by_source(group).total()
                    selected = (
                        block_groups[:count]
                        if n_tokens and cumulative_tokens + n_tokens / 2 <= quota
                        else selected
                    )
                    cumulative_tokens += n_tokens
                if cumulative_tokens <= quota and (
                    remaining_tokens > 0 or epoch < quota // token_counts[source]
                ):
                    selected = block_groups
                samples += [
                    (row[0], source, epoch, quota)
                    for group in selected
                    for row in group
                ]
    return samples


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS + make_edge_case_rows()], ids=["plain", "odd"]
)
def test_samples_match_brute_force(spark, rows):
    config = MixtureConfig(target_entropy=1.6, max_epochs=2.5, block_tokens=100, seed=3)
    samples_df = mix_sources(make_documents_df(spark, rows), config)
    actual_df = samples_df.select(
        "document.doc_id", "document.source", "epoch", "quota"
    )
    assert_rows(actual_df, brute_force_mixture(rows, config))


@pytest.fixture(scope="module")
def mixture() -> MixtureConfig:
    return MixtureConfig(target_entropy=1.7, max_epochs=20, block_tokens=100)


@pytest.fixture(scope="module")
def draws(spark, mixture):
    return mix_sources(make_documents_df(spark, ROWS), mixture).collect()


def test_weights_are_temperature_scaled_to_target_entropy(draws):
    weights = {sample.document.source: sample.weight for sample in draws}
    scaled_counts = {
        source: n_tokens ** draws[0].exponent
        for source, n_tokens in count_tokens_by_source(ROWS).items()
    }
    assert weights == pytest.approx(
        {
            source: scaled_counts[source] / sum(scaled_counts.values())
            for source in scaled_counts
        }
    )
    assert entropy(weights.values()) == pytest.approx(1.7, abs=1e-5)


def test_each_source_meets_quota_and_completes_epochs_in_order(draws):
    token_counts = count_tokens_by_source(ROWS)
    sample_counts = Counter(sample.document.doc_id for sample in draws)
    quotas = {sample.document.source: sample.quota for sample in draws}
    assert sum(quotas.values()) == pytest.approx(token_counts.total(), abs=2)
    assert count_sampled_tokens(draws) == pytest.approx(quotas, abs=MAX_DOC_TOKENS / 2)
    assert {
        sample_counts[doc_id] - quotas[source] // token_counts[source]
        for doc_id, _, _, source in ROWS
    } == {0, 1}
    assert len({(sample.document.doc_id, sample.epoch) for sample in draws}) == len(
        draws
    )


def test_mixture_prefix_preserves_source_weights(draws):
    expected_tokens = {sample.document.source: sample.quota / 3 for sample in draws}
    assert all(0 <= sample.position <= 1 for sample in draws)
    prefix = [sample for sample in draws if sample.position < 1 / 3]
    assert count_sampled_tokens(prefix) == pytest.approx(expected_tokens, abs=100)


def test_samples_are_independent_of_row_order_and_partitioning(
    shuffling_spark, mixture, draws
):
    samples_df = mix_sources(
        make_documents_df(shuffling_spark, ROWS[::-1]).repartition(7), mixture
    )
    expected = [
        (sample.document.doc_id, sample.epoch, sample.position) for sample in draws
    ]
    assert_rows(samples_df.select("document.doc_id", "epoch", "position"), expected)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    samples = mix_sources(
        make_documents_df(spark, ROWS), MixtureConfig(target_entropy=2, max_epochs=3)
    ).collect()
    assert max(sample.epoch for sample in samples) == 2
    assert (
        count_sampled_tokens(samples)["code"]
        == 3 * count_tokens_by_source(ROWS)["code"]
    )


def test_rejects_infeasible_budget(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(
            make_documents_df(spark, ROWS),
            MixtureConfig(budget=801, max_epochs=1),
            lit(1),
        )


def test_proportional_weights_sample_each_edge_case_row_once(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (9, " ", "en", "without tokens")]
    )
    samples_df = mix_sources(docs_df, MixtureConfig(target_entropy=0)).select(
        "document.*"
    )
    assert samples_df.dtypes == docs_df.dtypes
    assert_rows(samples_df.select(docs_df.columns[:4]), make_edge_case_rows())


def test_query_rebalances_sources_without_python_udfs(spark, sample_data):
    samples_df = source_mixture(spark, str(sample_data / "sf0.001"))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(samples_df))
    summary = samples_df.agg(
        count_distinct("source"), F.max("epoch"), F.max("exponent")
    ).first()
    assert summary[:2] == (20, 1) and 0.3 < summary[2] < 0.7


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(make_documents_df(spark, [])).isEmpty()

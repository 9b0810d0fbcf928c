"""Verify that every operator returns the same rows when each task reading documents fails midway and is retried."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rollwatch.llm.collocations import PhraseRules, find_collocations
from rollwatch.llm.documents import in_fold
from rollwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rollwatch.llm.language_id import fit_languages, predict_languages
from rollwatch.llm.lm_scoring import score_documents
from rollwatch.llm.mixing import mix_sources
from rollwatch.llm.periodic_runs import find_runs
from rollwatch.llm.prefix_bpe import round_trip_bytes
from rollwatch.llm.quality import filter_by_quality
from rollwatch.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from rollwatch.llm.simhash import drop_near_duplicates
from rollwatch.llm.streaming_bpe import round_trip_documents
from rollwatch.llm.substring_dedup import remove_repeated_spans
from rollwatch.llm.token_counts import count_tokens
from rollwatch.llm.token_files import read_token_files, write_token_files
from rollwatch.llm.vocabulary import get_tokenizer_path
from rollwatch.sources.workspace import scratch_path
from tests.building import make_arrow_table
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import SCHEMA


def stored_tokens(docs: DataFrame) -> DataFrame:
    token_dir = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, token_dir, get_tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(docs.sparkSession, token_dir)


OPERATORS = {
    "exact_groups": exact_duplicates,
    "exact_filter": drop_exact_duplicates,
    "repeated_spans": remove_repeated_spans,
    "language_model": lambda docs: score_documents(docs, in_fold(2, 7)),
    "near_filter": drop_near_duplicates,
    "mixing": mix_sources,
    "round_trip": lambda docs: round_trip_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER)
    ),
    "token_files": stored_tokens,
    "quality_filter": filter_by_quality,
    "languages": lambda docs: predict_languages(docs, fit_languages(docs)),
    "token_counts": lambda docs: count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER)),
    "byte_round_trip": lambda docs: round_trip_bytes(
        docs, get_tokenizer_path(BYTE_RANKS)
    ),
    "collocations": lambda docs: find_collocations(docs, PhraseRules(min_count=3)),
    "periodic_runs": find_runs,
}


def fail_first_task_attempt(docs: DataFrame, retry_counter) -> DataFrame:
    """Return the input rows unchanged, failing each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: (len(batch) + 1) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test")
            retry_counter.add(1)
            yield batch[(len(batch) + 1) // 2 :]

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_rows, tmp_path_factory):
    """Run the selected test cases concurrently, since each uses only one core on such a small dataset."""
    docs_dir = tmp_path_factory.mktemp("documents")
    for part in range(2):
        pq.write_table(
            make_arrow_table(SCHEMA, mixed_rows[part::2]),
            docs_dir / f"part-{part}.parquet",
        )

    def run_comparison(name: str) -> int:
        docs = spark.read.parquet(str(docs_dir))
        retry_counter = spark.sparkContext.accumulator(0)
        expected = collect_sorted_rows(OPERATORS[name](docs))
        assert expected
        assert_rows(
            OPERATORS[name](fail_first_task_attempt(docs, retry_counter)), expected
        )
        return retry_counter.value

    selected_operators = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_a_second_attempt_neither_loses_nor_repeats_anything
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_comparison, name) for name in selected_operators}


@pytest.mark.parametrize("name", OPERATORS)
def test_a_second_attempt_neither_loses_nor_repeats_anything(comparisons, name):
    assert comparisons[name].result() > 0

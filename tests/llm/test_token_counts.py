import json
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollwatch.llm import token_counts
from rollwatch.llm.count_transducer import CountTransducer
from rollwatch.llm.queries import document_token_counts
from rollwatch.llm.token_counts import count_tokens_per_text, count_tokens
from rollwatch.llm.vocabulary import Vocabulary
from tests.comparing import assert_rows, get_query_plan
from tests.llm import strategies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)


@pytest.fixture(scope="module")
def transducer(tokenizer):
    return CountTransducer(tokenizer.vocabulary)


def with_normalizer(tokenizer, normalizer_type: str) -> str:
    return json.dumps(
        json.loads(tokenizer.definition) | {"normalizer": {"type": normalizer_type}}
    )


def expected_counts(tokenizer, rows) -> list[tuple]:
    return [
        (row[0], len((row[1] or "").encode()), len(tokenizer.ids(row[1])))
        for row in rows
    ]


@settings(deadline=None)
@given(st.lists(strategies.texts, max_size=4), st.sampled_from([3, 17, 128]))
@example(EDGE_CASE_TEXTS, 7)
@example(strategies.LOW_CODE_POINT_TEXTS, 128)
@example([make_random_text(1, 600).replace(" ", "")], 32)
def test_counts_match_reference_tokenizer_for_any_chunk_size(
    tokenizer, transducer, texts, chunk_size
):
    expected = [len(tokenizer.ids(text)) for text in texts]
    assert count_tokens_per_text(transducer, texts, chunk_size).tolist() == expected


def test_counts_match_reference_tokenizer_for_short_character_class_sequences(
    tokenizer, transducer
):
    symbols = [*" \n\N{EM SPACE}'sl1.", "<|endoftext|>"]
    texts = list(map("".join, product(symbols, repeat=5)))
    expected = [len(tokenizer.ids(text)) for text in texts]
    assert count_tokens_per_text(transducer, texts, 4).tolist() == expected


def test_state_is_preserved_across_batches_and_transition_evictions(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 3)
    small_cache_transducer = CountTransducer(tokenizer.vocabulary, max_transitions=20)
    texts = [make_random_text(3, 200).replace(" ", ""), *EDGE_CASE_TEXTS]
    expected = [len(tokenizer.ids(text)) for text in texts]
    assert count_tokens_per_text(small_cache_transducer, texts, 11).tolist() == expected


def test_edge_case_rows_are_counted_without_shuffle(spark, tokenizer):
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), tokenizer.path
    )
    assert_rows(counts_df, expected_counts(tokenizer, make_edge_case_rows()))
    assert "Exchange" not in get_query_plan(counts_df)


def test_query_matches_reference_tokenizer(spark, sample_data, word_tokenizer):
    expected = expected_counts(word_tokenizer, load_sample_rows(sample_data))
    counts_df = document_token_counts(spark, str(sample_data / "sf0.001"))
    assert_rows(counts_df, [(*row, row[2] > 2048) for row in expected])


def test_supports_nfc_normalization_without_case_folding(byte_tokenizer):
    definition = with_normalizer(byte_tokenizer, "NFC")
    encodings = Tokenizer.from_str(definition).encode_batch(
        EDGE_CASE_TEXTS, add_special_tokens=False
    )
    counts = count_tokens_per_text(
        CountTransducer(Vocabulary(definition)), EDGE_CASE_TEXTS
    )
    assert counts.tolist() == list(map(len, encodings))


def test_rejects_unsupported_normalizer(byte_tokenizer):
    with pytest.raises(ValueError, match="cannot be compiled"):
        CountTransducer(Vocabulary(with_normalizer(byte_tokenizer, "NFKC")))


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert count_tokens(make_documents_df(spark, []), word_tokenizer.path).isEmpty()

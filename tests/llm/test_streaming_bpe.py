import json
import random
from hashlib import sha256
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollwatch.llm import streaming_bpe, word_memo
from rollwatch.llm.queries import token_round_trip
from rollwatch.llm.streaming_bpe import (
    StreamingDecoder,
    StreamingEncoder,
    decode_documents,
    encode_documents,
)
from rollwatch.llm.vocabulary import CHAR_TO_BYTE, Vocabulary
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
def encoders(tokenizer):
    vocabulary = tokenizer.vocabulary
    streaming_encoder = word_memo.CachedWordEncoder(
        vocabulary.settings, StreamingEncoder(vocabulary).encode
    )
    return streaming_encoder, word_memo.library_encoder(tokenizer.definition)


@pytest.fixture(scope="module")
def decoder(tokenizer):
    return StreamingDecoder(tokenizer.vocabulary)


def with_merges(byte_tokenizer, merges) -> str:
    tokens = dict.fromkeys([*CHAR_TO_BYTE, *map("".join, merges)])
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    model = {
        "type": "BPE",
        "end_of_word_suffix": None,
        "vocab": vocab,
        "merges": merges,
    }
    return json.dumps(
        byte_tokenizer.vocabulary.settings | {"model": model, "added_tokens": []}
    )


@settings(deadline=None)
@given(st.lists(strategies.texts, max_size=4))
@example(EDGE_CASE_TEXTS)
@example(strategies.LOW_CODE_POINT_TEXTS)
@example([make_random_text(1, 600).replace(" ", "")])
@example(
    [
        make_random_text(length, length).replace(" ", "")
        for length in (*range(20, 50), 20_000)
    ]
)
def test_token_ids_match_reference_tokenizer(tokenizer, encoders, texts):
    for encoder in encoders:
        ids = encoder.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == list(map(tokenizer.ids, texts))


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoders, monkeypatch):
    for encoder in encoders:
        monkeypatch.setattr(encoder, "max_bytes", 100)
    for name in ("_WORDS_AT_ONCE", "_NEW_WORDS_AT_ONCE"):
        monkeypatch.setattr(word_memo, name, 100)
    for text in (
        make_random_text(1, 300),
        make_random_text(1, 500),
        make_random_text(2, 10),
    ):
        assert encoders[0].encode(pa.array([text])).to_pylist() == [tokenizer.ids(text)]


def test_lookahead_equals_longest_merge_chain(byte_tokenizer):
    # Later pairs merge first, so even the first token of the alphabet depends on a trailing "z".
    merge_chain = list(pairwise(ascii_lowercase))
    assert Vocabulary(with_merges(byte_tokenizer, merge_chain[::-1])).lookahead == 25
    assert Vocabulary(with_merges(byte_tokenizer, merge_chain)).lookahead == 1


@pytest.mark.parametrize("few_pairs", [0, 10**6], ids=["by_heap", "side_by_side"])
@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(
    byte_tokenizer, seed, few_pairs, monkeypatch
):
    monkeypatch.setattr(streaming_bpe, "_FEW_PAIRS", few_pairs)
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 4 + seed:
        left, right = rng.choices(tokens[: 3 + seed // 2], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    definition = with_merges(byte_tokenizer, merges)
    words = ["".join(rng.choices(tokens, k=100)) for _ in range(30)]
    expected = [
        encoding.ids for encoding in map(Tokenizer.from_str(definition).encode, words)
    ]
    min_lookahead_encoder = StreamingEncoder(Vocabulary(definition), lookaheads=1)
    assert min_lookahead_encoder.encode(words).to_pylist() == expected


def test_rejects_merge_of_tokens_not_yet_defined(byte_tokenizer):
    with pytest.raises(ValueError, match="no new token"):
        Vocabulary(with_merges(byte_tokenizer, [("ab", "c"), ("a", "b")]))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(90, 260) | st.integers(0, 52_000), max_size=4)))
def test_decoding_matches_reference_tokenizer_for_any_chunking(
    tokenizer, decoder, chunks
):
    text = (
        "".join(decoder.feed(np.array(ids, np.int32)) for ids in chunks)
        + decoder.finish()
    )
    assert text == tokenizer.text(sum(chunks, []))


def test_edge_case_rows_are_encoded_and_decoded_without_shuffle(spark, tokenizer):
    encoded_df = encode_documents(
        make_documents_df(spark, make_edge_case_rows()), tokenizer.path
    )
    decoded_df = decode_documents(encoded_df, tokenizer.path)
    expected = [
        (doc_id, tokenizer.ids(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows(
        decoded_df, [(doc_id, ids, tokenizer.text(ids)) for doc_id, ids in expected]
    )
    assert "Exchange" not in get_query_plan(decoded_df)


def test_readable_decoding_restores_words_and_skips_unknown_ids(spark, word_tokenizer):
    rows = [(1, [None, -7, *word_tokenizer.ids("Ça  VA, 漢字"), 10**6]), (2, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, word_tokenizer.path, readable=True)
    assert_rows(decoded_df.drop("ids"), [(1, "ça va , 漢字"), (2, "")])


def test_query_matches_reference_tokenizer(spark, sample_data, word_tokenizer):
    expected = []
    for doc_id, text, *_ in load_sample_rows(sample_data):
        ids = word_tokenizer.ids(text)
        hash_inputs = " ".join(map(str, ids)), word_tokenizer.text(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(token_round_trip(spark, str(sample_data / "sf0.001")), expected)


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    encoded_df = encode_documents(make_documents_df(spark, []), word_tokenizer.path)
    assert decode_documents(encoded_df, word_tokenizer.path).isEmpty()

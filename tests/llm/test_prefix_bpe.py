import random
from base64 import b64decode
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollwatch.llm import prefix_bpe
from rollwatch.llm.last_tokens import MergeRanks
from rollwatch.llm.prefix_bpe import (
    SPLIT_PATTERN,
    PrefixEncoder,
    apply_edits,
    decode_bytes,
    encode_bytes,
    encode_editable,
    round_trip_bytes,
)
from rollwatch.llm.queries import BYTE_RANKS, byte_token_round_trip
from rollwatch.llm.vocabulary import get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm import strategies
from tests.llm.corpus import make_documents_df, make_edge_case_rows, load_sample_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


class RankFile:
    def __init__(self, name: str):
        self.path = get_tokenizer_path(name)
        lines = map(bytes.split, Path(self.path).read_bytes().splitlines())
        self.ranks = {b64decode(token_b64): int(rank) for token_b64, rank in lines}
        self.library = make_reference_encoder(self.ranks)
        self.encoder = PrefixEncoder(MergeRanks.read(self.path))


@pytest.fixture(scope="module")
def usual() -> RankFile:
    return RankFile(BYTE_RANKS)


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def either(request) -> RankFile:
    return RankFile(request.param)


@settings(deadline=None, max_examples=300)
@given(text=strategies.texts)
def test_token_ids_match_tiktoken_on_random_text(either, text):
    assert either.encoder.encode([text]).to_pylist() == [either.library(text)]
    assert either.encoder.words.encode(pa.array([text])).to_pylist() == [
        either.library(text)
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(either):
    unknown_chars = sorted(prefix_bpe._characters_unknown_to_tiktoken())[::50]
    texts = strategies.LOW_CODE_POINT_TEXTS + [
        f"a{char}'s {char}1" for char in unknown_chars
    ]
    ids = either.encoder.words.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(either.library, texts))


@pytest.mark.parametrize("seed", range(8))
def test_table_stores_last_token_of_each_prefix(seed):
    rng = random.Random(seed)
    ranks = dict(SINGLE_BYTES)
    while len(ranks) < 256 + 25:
        vocab = list(ranks)
        ids = make_reference_encoder(ranks)("".join(rng.choices("aab", k=40)))
        i = rng.randrange(len(ids) - 1)
        ranks[vocab[ids[i]] + vocab[ids[i + 1]]] = len(ranks)
    merges = MergeRanks(ranks)
    reference_encode = make_reference_encoder(ranks)
    for text in map("".join, product("ab", repeat=9)):
        table = merges.extend([], text.encode())
        assert table == [reference_encode(text[:end])[-1] for end in range(1, 10)]
        assert merges.tokens(table) == reference_encode(text)


@settings(deadline=None, max_examples=200)
@given(parts=st.tuples(*[strategies.texts] * 4))
def test_incremental_edit_matches_full_reencoding(usual, parts):
    prefix, removed, inserted, suffix = parts
    old_text = prefix + removed + suffix
    new_text = prefix + inserted + suffix
    revise = usual.encoder.revise
    table = revise(revise([], "", old_text), old_text, new_text)
    assert table == revise([], "", new_text)
    assert usual.encoder.ranks.tokens(table) == usual.library(new_text)


def test_edit_in_long_word_reencodes_only_nearby_bytes(usual, monkeypatch):
    merges = usual.encoder.ranks
    recomputed_lengths = []
    old_text = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    new_text = old_text[:20_000] + "xyz" + old_text[20_001:]
    old_table = usual.encoder.revise([], "", old_text)
    original_extend = merges.extend

    def spy_extend(table, piece, stop=None):
        recomputed_lengths.append((stop or len(piece)) - len(table))
        return original_extend(table, piece, stop)

    monkeypatch.setattr(merges, "extend", spy_extend)
    for text in (new_text, old_text + "ing"):
        assert merges.tokens(
            usual.encoder.revise(old_table, old_text, text)
        ) == usual.library(text)
    assert sum(recomputed_lengths) < 300


def test_full_cache_and_lazy_splitting_preserve_token_ids(usual, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_MEMO_BYTES", 1000)
    monkeypatch.setattr(prefix_bpe, "_CHARACTERS_SPLIT_AT_ONCE", 10)
    texts = [row[1] or "" for row in make_edge_case_rows()]
    assert usual.encoder.encode(texts).to_pylist() == list(map(usual.library, texts))


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="single bytes"):
        MergeRanks({b"a": 0})
    with pytest.raises(ValueError, match="No merge"):
        MergeRanks(SINGLE_BYTES | {b"abc": 256, b"ab": 257})


def test_query_matches_tiktoken(spark, sample_data, usual):
    expected = [
        (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in (" ".join(ids), text)),
        )
        for doc_id, text, *_ in load_sample_rows(sample_data)
        for ids in [list(map(str, usual.library(text)))]
    ]
    assert_rows(byte_token_round_trip(spark, str(sample_data / "sf0.001")), expected)


def test_edge_case_rows_round_trip_losslessly(spark, usual):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    expected = [(doc_id, usual.library(text), text.encode()) for doc_id, text in texts]
    assert_rows(round_trip_bytes(docs_df, usual.path), expected)
    assert_rows(decode_bytes(encode_bytes(docs_df, usual.path), usual.path), expected)


def test_supports_custom_split_pattern(spark, usual):
    pattern = r"\p{N}{1,2}|[^\p{N}]+"
    text = "in 1999, and 2000000"
    encoded_df = encode_bytes(
        make_documents_df(spark, [(1, text)]), usual.path, pattern
    )
    assert_rows(encoded_df, [(1, make_reference_encoder(usual.ranks, pattern)(text))])


def test_editable_encoding_supports_edits_and_appends(spark, usual):
    encoded_df = encode_editable(
        make_documents_df(spark, make_edge_case_rows()), usual.path
    )
    for start, stop, replacement in [
        (3, 7, "é 's"),
        (1, 2, None),
        (None, None, "ing  "),
    ]:
        edit = {"start": lit(start), "stop": lit(stop), "replacement": lit(replacement)}
        encoded_df = apply_edits(encoded_df.withColumns(edit), usual.path)
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        text = (text or "")[:3] + "é 's" + (text or "")[7:]
        text = text[:1] + text[2:] + "ing  "
        expected.append((doc_id, text, usual.library(text)))
    assert_rows(encoded_df.drop("last_tokens"), expected)


def test_decode_accepts_partial_utf8_and_null_arrays_but_rejects_unknown_ids(
    spark, usual
):
    def decode(ids_sql: str):
        ids_df = spark.sql(f"SELECT 1 AS doc_id, CAST({ids_sql} AS array<int>) AS ids")
        return decode_bytes(ids_df, usual.path).first().decoded

    assert decode(f"array({usual.ranks[bytes([0xC3])]})") == b"\xc3"
    assert decode("NULL") == b""
    for unknown_id in ("-1", "60000", "NULL"):
        with pytest.raises(Exception, match="has no id"):
            decode(f"array(5, {unknown_id})")


def test_empty_input_returns_no_tokens(spark, usual):
    for encode in (round_trip_bytes, encode_editable):
        assert encode(make_documents_df(spark, []), usual.path).isEmpty()

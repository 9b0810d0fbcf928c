"""Byte-level BPE encoding, decoding and incremental re-encoding from a ``tiktoken`` ranks file.

A regex pre-tokenizes each text into pieces, and each piece is encoded using its last-token table
(see ``last_tokens``). Token ids match ``tiktoken`` without special tokens. No shuffle is needed;
each task keeps the ids of recent words in a cache with a fixed byte limit.

Every function returns one row per input row, including duplicates and null ids, so empty input
gives empty output. A null text is treated as empty and has no tokens. Long texts are encoded in
full, in linear time. Merges of equal rank are applied left to right. Columns other than those
documented are ignored regardless of name.
"""

import sys
from array import array
from collections.abc import Iterable
from functools import cache, cached_property, partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, length, lit, make_valid_utf8

from rollwatch.llm.batches import (
    Batches,
    flatten_bytes,
    list_array,
    map_batches,
    text_slices,
)
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.last_tokens import MergeRanks
from rollwatch.llm.word_memo import CachedWordEncoder

# Standard byte-level pre-tokenization pattern: contractions, and runs of letters, numbers or other
# symbols with an optional leading space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_EDITABLE_SCHEMA = "doc_id long, text string, last_tokens array<int>, ids array<int>"
_SLICE_BYTES = 2**23
_EDIT_SLICE_BYTES = 2**18
_CHARACTERS_SPLIT_AT_ONCE = 2**20
_MEMO_BYTES = 2**24
_CACHE_ENTRY_BYTES = 140
_UNASSIGNED = 0xFFFF


def encode_bytes(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text and return its ``doc_id`` and token ``ids``."""
    encode_fn = partial(_encode, _broadcast_encoder(documents, ranks_path, pattern))
    return map_batches(select_id_and_text(documents), encode_fn, _ENCODED_SCHEMA)


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` bytes, which may not be valid UTF-8.

    A null array is treated as empty. A null or out-of-vocabulary token id fails the job.
    """
    ids = coalesce("ids", F.array()).cast("array<int>").alias("ids")
    decode_fn = partial(
        _decode_batches, _broadcast_encoder(encoded, ranks_path, SPLIT_PATTERN)
    )
    rows = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(rows, decode_fn, f"{_ENCODED_SCHEMA}, decoded binary")


def round_trip_bytes(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse ``encode_bytes`` and ``decode_bytes``, using one Python worker per task, not two."""
    encoder = _broadcast_encoder(documents, ranks_path, pattern)
    return map_batches(
        select_id_and_text(documents),
        lambda batches: _decode_batches(encoder, _encode(encoder, batches)),
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def encode_editable(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``last_tokens`` (one per byte) and ``ids``."""
    insertions = select_id_and_text(documents).select(
        "doc_id",
        lit("").alias("text"),
        F.array().alias("last_tokens"),
        lit(0).alias("start"),
        lit(0).alias("stop"),
        col("text").alias("replacement"),
    )
    return apply_edits(insertions, ranks_path, pattern)


def apply_edits(
    edits: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply one edit to each ``encode_editable`` row; the result matches a full re-encode.

    Characters in the 0-based range ``[start, stop)`` are replaced with ``replacement``.
    A null start appends to the text, a null stop deletes nothing, and a null replacement
    inserts nothing. Last tokens are recomputed only near the edit.
    """
    start = greatest(coalesce("start", length("text")), lit(0))
    rows = select_id_and_text(
        edits,
        coalesce("last_tokens", F.array()).cast("array<int>").alias("last_tokens"),
        start.alias("start"),
        greatest(start, "stop").alias("stop"),
        make_valid_utf8(coalesce("replacement", lit(""))).alias("replacement"),
    )
    edit_fn = partial(_edit_batches, _broadcast_encoder(edits, ranks_path, pattern))
    return map_batches(rows, edit_fn, _EDITABLE_SCHEMA)


class PrefixEncoder:
    """Pre-tokenizes and encodes texts, with incremental updates after an edit."""

    def __init__(self, ranks: MergeRanks, pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self._pattern = regex.compile(pattern)
        self._too_new = _characters_unknown_to_tiktoken()
        self._masks = dict.fromkeys(map(ord, self._too_new), _UNASSIGNED)
        self._memo = _PieceCache(ranks)

    def pieces(self, text: str) -> Iterable[str]:
        """Return the pattern's matches in ``text``, lazily for long texts."""
        all_chars_known = text.isascii() or self._too_new.isdisjoint(text)
        if all_chars_known and len(text) <= _CHARACTERS_SPLIT_AT_ONCE:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._masks), concurrent=False)
        return (text[match.start() : match.end()] for match in matches)

    @cached_property
    def words(self) -> CachedWordEncoder:
        """Arrow wrapper for ``encode``; with the default pattern, each word is split only once."""
        is_default_pattern = self._pattern.pattern == SPLIT_PATTERN
        pre_tokenizer = {
            "type": "ByteLevel",
            "use_regex": is_default_pattern,
            "add_prefix_space": False,
        }
        settings = {
            "pre_tokenizer": pre_tokenizer,
            "normalizer": None,
            "added_tokens": [],
        }
        return CachedWordEncoder(settings, self.encode)

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        packed = [
            b"".join(map(self._memo.__getitem__, self.pieces(text))) for text in texts
        ]
        data, offsets = flatten_bytes(pa.array(packed, pa.large_binary()))
        return list_array(data.view(np.int32), offsets // 4)

    def revise(self, old_table: list[int], old_text: str, text: str) -> list[int]:
        """Compute the last-token table for ``text``, reusing the table for ``old_text``."""
        old, new = (
            list(map(str.encode, self.pieces(version))) for version in (old_text, text)
        )
        if len(old_table) != sum(map(len, old)):
            raise ValueError("The last tokens are not those of the text")
        prefix_len = len(commonprefix([old, new]))
        suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))
        table = old_table[: sum(map(len, old[:prefix_len]))]
        old_piece = b"".join(old[prefix_len : prefix_len + 1])
        old_piece_table = old_table[len(table) : len(table) + len(old_piece)]
        for piece in new[prefix_len : len(new) - suffix_len]:
            table += self.ranks.revise(old_piece_table, old_piece, piece)
        return table + old_table[sum(map(len, old[: len(old) - suffix_len])) :]


class _PieceCache(dict):
    """Caches each piece's token ids as packed int32 bytes; cleared when full."""

    def __init__(self, ranks: MergeRanks):
        self._ranks, self._size = ranks, 0

    def __missing__(self, piece: str) -> bytes:
        if self._size > _MEMO_BYTES:
            self.clear()
            self._size = 0
        table = self._ranks.table(piece.encode())
        ids = self[piece] = array("i", self._ranks.tokens(table)).tobytes()
        self._size += _CACHE_ENTRY_BYTES + len(table) + len(ids)
        return ids


@cache
def _characters_unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters, marks and numbers too new for tiktoken's Unicode tables to classify."""
    char_class = r"[\p{L}\p{M}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(char_class, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoding = tiktoken.Encoding(
        "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(regex_chars).difference(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )


def _broadcast_encoder(rows: DataFrame, ranks_path: str, pattern: str) -> Broadcast:
    encoder = PrefixEncoder(MergeRanks.read(ranks_path), pattern)
    return rows.sparkSession.sparkContext.broadcast(encoder)


def _encode(encoder: Broadcast, batches: Batches) -> Batches:
    for batch in text_slices(batches, _SLICE_BYTES):
        ids = encoder.value.words.encode(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(encoder: Broadcast, batches: Batches) -> Batches:
    vocab = pa.array(encoder.value.ranks.spellings, pa.binary())
    for batch in batches:
        ids = batch["ids"].flatten()
        offsets = batch["ids"].offsets.to_numpy()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
        token_bytes = vocab.take(pc.if_else(is_in_range, ids, None))
        if token_bytes.null_count:
            raise ValueError(
                f"The vocabulary has no id {ids.filter(token_bytes.is_null())[0]}"
            )
        decoded = pc.binary_join(list_array(token_bytes, offsets - offsets[0]), b"")
        yield batch.append_column("decoded", decoded)


def _edit_batches(encoder: Broadcast, batches: Batches) -> Batches:
    for batch in text_slices(batches, _EDIT_SLICE_BYTES):
        texts, tables = [], []
        for row in batch.to_pylist():
            old_text = row["text"]
            texts.append(
                old_text[: row["start"]] + row["replacement"] + old_text[row["stop"] :]
            )
            tables.append(encoder.value.revise(row["last_tokens"], old_text, texts[-1]))
        ids = list(map(encoder.value.ranks.tokens, tables))
        list_type = pa.list_(pa.int32())
        columns = {
            "last_tokens": pa.array(tables, list_type),
            "ids": pa.array(ids, list_type),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts, **columns})

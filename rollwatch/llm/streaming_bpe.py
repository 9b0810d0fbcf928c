"""A streaming BPE encoder with bounded lookahead, and a matching incremental decoder.

The merge list bounds how far back new input can change tokens. The encoder reads each word
through a buffer a few times the size of that lookahead, applies the merges, and emits the tokens
before the lookahead window, or all tokens at the end of the word. Memory used for merging is
therefore independent of word length. Merging is vectorized across the buffers of many words.
"""

import codecs
from collections.abc import Sequence
from copy import copy
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollwatch.llm.batches import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.vocabulary import (
    CHAR_TO_BYTE,
    NO_TOKEN,
    Vocabulary,
    broadcast_tokenizer,
    token_to_bytes,
)
from rollwatch.llm.word_memo import CachedWordEncoder

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_SLICE_BYTES = 2**23
_MEMO_BYTES = 20 * 2**20
_IDS_PER_CHUNK = 2**16
# Vectorized merging costs one buffer pass per distinct pair; above this count a heap is cheaper.
_FEW_PAIRS = 100


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching the ``tokenizers`` library.

    Special tokens are not added, but any that appear literally in the text get their ids. There
    is no truncation or padding, even for very long texts, and null or empty text has no ids.
    Equal-rank merges apply left to right. No shuffle is required. Duplicate rows and null ids are
    preserved, empty input gives empty output, and extra columns are ignored regardless of name.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    encode_fn = partial(_encode_batches, definition)
    return map_batches(select_id_and_text(documents), encode_fn, _ENCODED_SCHEMA)


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    If the tokenizer file defines no decoder, this outputs the raw token strings as ``tokenizers``
    does, unless ``readable`` is set to join them into words. Null or unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    decode_fn = partial(_decode_batches, definition, readable)
    return map_batches(ids_df, decode_fn, _DECODED_SCHEMA)


def round_trip_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task."""
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(definition, False, _encode_batches(definition, batches))

    return map_batches(
        select_id_and_text(documents), encode_and_decode, _DECODED_SCHEMA
    )


class StreamingEncoder:
    """A BPE encoder that buffers at most ``lookaheads`` lookahead windows plus a token per word."""

    def __init__(self, vocabulary: Vocabulary, lookaheads: int = 8):
        self._vocabulary = vocabulary
        self._sizes = np.array([len(token) for token in vocabulary.token_bytes])
        self._buffer_bytes = lookaheads * vocabulary.lookahead + int(self._sizes.max())
        rules = sorted(
            (pair[0] << 32 | pair[1], merged)
            for pair, merged in vocabulary.merged.items()
        )
        self._pairs, self._made = np.array([*rules, (2**63 - 1, NO_TOKEN)]).T.copy()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        vocabulary = self._vocabulary
        words, text_offsets, specials = [], [0], {}
        for text in texts:
            for i, part in enumerate(vocabulary.split_specials(text)):
                if i % 2:
                    # Use a one-byte word as a placeholder for the special token.
                    specials[len(words)] = vocabulary.special_ids[part]
                    words.append(b"!")
                else:
                    words += vocabulary.words(part)
            text_offsets.append(len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        id_at = self._transduce(data, offsets)
        id_at[offsets[list(specials)]] = list(specials.values())
        is_token_start = id_at >= 0
        return list_array(
            id_at[is_token_start],
            lengths_to_offsets(is_token_start)[offsets[text_offsets]],
        )

    def _transduce(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token id starting at each byte, or -1, for words delimited by ``offsets``."""
        vocabulary = self._vocabulary
        id_at = np.full(len(data), -1, np.int32)
        cursors, ends = offsets[:-1], offsets[1:]
        while len(cursors):
            lengths = np.minimum(ends - cursors, self._buffer_bytes)
            is_last = cursors + lengths == ends
            positions = concat_ranges(cursors, lengths)
            symbols = data[positions].astype(np.int64)
            symbols[np.cumsum(lengths)[is_last] - 1] += vocabulary.last_byte_offset
            token_at = self._merge(symbols, lengths)
            starts = np.flatnonzero(token_at >= 0)
            tokens = token_at[starts]
            word_idx = np.repeat(np.arange(len(lengths)), lengths)[starts]
            emit_limits = np.where(
                is_last, ends, cursors + lengths - vocabulary.lookahead
            )
            is_stable = positions[starts] + self._sizes[tokens] <= emit_limits[word_idx]
            id_at[positions[starts[is_stable]]] = vocabulary.ids[tokens[is_stable]]
            emitted_bytes = np.bincount(
                word_idx, is_stable * self._sizes[tokens]
            ).astype(np.int64)
            cursors = (cursors + emitted_bytes)[~is_last]
            ends = ends[~is_last]
        return id_at

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each buffer in rank order and return the token starting at each byte, or -1."""
        token_at = np.empty_like(symbols)
        offsets = lengths_to_offsets(lengths)
        is_vectorized = np.ones(len(lengths), bool)
        for i in np.flatnonzero(lengths > _FEW_PAIRS):
            start, stop = offsets[i : i + 2]
            buffer = symbols[start:stop].tolist()
            if len(set(pairwise(buffer))) > _FEW_PAIRS:
                token_at[start:stop], is_vectorized[i] = (
                    self._merge_by_heap(buffer),
                    False,
                )
        byte_mask = np.repeat(is_vectorized, lengths)
        token_at[byte_mask] = self._merge_side_by_side(
            symbols[byte_mask], lengths[is_vectorized]
        )
        return token_at

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        get_merge = self._vocabulary.merged.get
        token_bytes = self._vocabulary.token_bytes
        heap = [
            (merged, i)
            for i, merged in enumerate(map(get_merge, pairwise(symbols)))
            if merged
        ]
        heapify(heap)
        # The trailing sentinel is adjacent to both ends of the buffer and never merges.
        token_at = [*symbols, -1]
        previous = list(range(-1, len(symbols)))
        while heap:
            merged, left = heappop(heap)
            if token_at[left] < 0:
                continue
            right = left + len(token_bytes[token_at[left]])
            if get_merge((token_at[left], token_at[right])) != merged:
                continue
            next_pos = left + len(token_bytes[merged])
            token_at[left], token_at[right], previous[next_pos] = merged, -1, left
            if candidate := get_merge((token_at[previous[left]], merged)):
                heappush(heap, (candidate, previous[left]))
            if candidate := get_merge((merged, token_at[next_pos])):
                heappush(heap, (candidate, left))
        return token_at[:-1]

    def _merge_side_by_side(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        token_at = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        merged = self._made_of(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            merged[offsets[1:] - 1] = NO_TOKEN
            best_merge = np.repeat(np.minimum.reduceat(merged, offsets[:-1]), lengths)
            keep_mask = best_merge != NO_TOKEN
            token_at[positions[~keep_mask]] = symbols[~keep_mask]
            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (merged == best_merge))
            )
            symbols[pair_idx] = merged[pair_idx]
            keep_mask[pair_idx + 1] = False
            new_idx = lengths_to_offsets(keep_mask)
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            merged = merged[keep_idx]
            lengths = np.diff(new_idx[offsets])
            lengths = lengths[lengths > 0]
            changed = np.concatenate([new_idx[pair_idx] - 1, new_idx[pair_idx]])
            merged[changed] = self._made_of(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return token_at

    def _made_of(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        pairs = lefts << 32 | rights
        rule_idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[rule_idx] == pairs, self._made[rule_idx], NO_TOKEN)


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap (e.g. in a run of one letter)."""
    is_run_start = np.diff(pair_idx, prepend=-2) > 1
    return pair_idx[
        (pair_idx - np.maximum.accumulate(pair_idx * is_run_start)) % 2 == 0
    ]


class StreamingDecoder:
    """An incremental decoder from token ids to text.

    Between calls it tracks whether a space is pending before the next token, and buffers up to
    three bytes of an incomplete UTF-8 sequence.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        decoder_config = vocabulary.settings["decoder"]
        if decoder_config and decoder_config["type"] != "ByteLevel":
            raise ValueError(f"The decoder {decoder_config['type']} is not supported")
        decode_token = (
            _decode_byte_level_token
            if readable or decoder_config
            else _decode_literal_token
        )
        self._bytes = np.full(max(vocabulary.spelling_of_id) + 2, b"", object)
        self._is_known, self._is_spaced = np.zeros((2, len(self._bytes)), bool)
        for token_id, spelling in vocabulary.spelling_of_id.items():
            token_bytes, needs_space = decode_token(
                spelling, vocabulary.word_end if readable else ""
            )
            self._bytes[token_id] = token_bytes + b" " * needs_space
            self._is_known[token_id], self._is_spaced[token_id] = True, needs_space
        self._incomplete, self._owes_space = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return any newly completed text."""
        ids = ids[self._is_known[np.clip(ids, -1, len(self._bytes) - 1)]]
        if not len(ids):
            return ""
        data = (
            self._incomplete
            + b" " * self._owes_space
            + b"".join(self._bytes[ids].tolist())
        )
        self._owes_space = bool(self._is_spaced[ids[-1]])
        data = data[: len(data) - self._owes_space]
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._incomplete = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._incomplete, self._owes_space = self._incomplete, b"", False
        return remaining.decode("utf-8", "replace")

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete document."""
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        chunks = [self.feed(ids[start : start + _IDS_PER_CHUNK]) for start in starts]
        return "".join(chunks) + self.finish()


def _decode_literal_token(spelling: str, word_suffix: str) -> tuple[bytes, bool]:
    return spelling.encode(), True


def _decode_byte_level_token(spelling: str, word_suffix: str) -> tuple[bytes, bool]:
    chars = spelling.removesuffix(word_suffix)
    if CHAR_TO_BYTE.keys() >= set(chars):
        return token_to_bytes(chars), chars != spelling
    return spelling.encode(), False


@lru_cache(maxsize=1)
def _worker_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> CachedWordEncoder:
    vocabulary = _worker_vocabulary(definition)
    return CachedWordEncoder(
        vocabulary.settings, StreamingEncoder(vocabulary).encode, _MEMO_BYTES
    )


@lru_cache(maxsize=1)
def _worker_decoder(definition: str, readable: bool) -> StreamingDecoder:
    return StreamingDecoder(_worker_vocabulary(definition), readable)


def _encode_batches(definition: Broadcast, batches: Batches) -> Batches:
    encoder = _worker_encoder(definition.value)
    for batch in text_slices(batches, _SLICE_BYTES):
        ids = encoder.encode(batch["text"])
        # Otherwise Arrow's allocator retains the pages of every discarded copy of the word cache.
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(definition: Broadcast, readable: bool, batches: Batches) -> Batches:
    decoder = copy(_worker_decoder(definition.value, readable))
    for batch in batches:
        id_lists = batch["ids"].fill_null([])
        ids, offsets = (
            id_lists.values.fill_null(-1).to_numpy(),
            id_lists.offsets.to_pylist(),
        )
        texts = [decoder.decode(ids[start:stop]) for start, stop in pairwise(offsets)]
        yield batch.append_column("text", pa.array(texts, pa.string()))

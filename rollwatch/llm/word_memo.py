"""A word-level token cache that avoids re-encoding repeated words in a corpus."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched, compress, pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollwatch.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from rollwatch.llm.documents import WHITE_SPACE
from rollwatch.llm.vocabulary import FOLDING_NORMALIZERS, WORD_SPLIT, get_stage_steps

_Encoder = Callable[[list[str]], pa.ListArray]

_WORDS_AT_ONCE = 2**20
_NEW_WORDS_AT_ONCE = 2**13
_WORDS_PER_CALL = 256
_CLOSING_PUNCTUATION = ".,:;!?"
_MAX_DELIMITER_BYTE = max((_CLOSING_PUNCTUATION + WHITE_SPACE).encode())
_IS_ASCII_SPACE, _IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (WHITE_SPACE, _CLOSING_PUNCTUATION, ascii_letters)
)
# Indexed by a character's last two bytes: whether it may be non-ASCII whitespace, up to U+3000.
_MULTIBYTE_SPACES = filter(str.isspace, map(chr, range(0x80, 0x3001)))
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(2**16),
    [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES],
)


class CachedWordEncoder:
    """Wraps ``encode`` with an LRU cache of token ids per word, without changing its output.

    A word includes its leading whitespace. If a tokenizer with these ``settings`` might
    look past a word boundary, texts are encoded whole instead of being split into words.
    """

    def __init__(self, settings: dict, encode: _Encoder, max_bytes: int = 40 * 2**20):
        self.max_bytes = max_bytes
        self._encode = encode
        self._cuts_texts = splits_at_word_ends(settings)
        self._memo = pa.table(
            {
                "word": pa.array([], pa.binary()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_texts:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries)
        batch_ranges = pairwise(
            [*range(0, max(1, len(words)), _WORDS_AT_ONCE), len(words)]
        )
        ids = pa.concat_arrays(
            [self._look_up(words[start:stop]) for start, stop in batch_ranges]
        )
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        codes = pc.index_in(self._memo["word"], dict_array.dictionary)
        cached_codes = codes.drop_null().to_numpy()
        is_new = np.ones(len(dict_array.dictionary), bool)
        is_new[cached_codes] = False
        new_words = dict_array.dictionary.filter(is_new)
        recent_entries = [self._memo.filter(codes.is_valid())]
        for start in range(0, len(new_words), _NEW_WORDS_AT_ONCE):
            batch = new_words[start : start + _NEW_WORDS_AT_ONCE]
            ids = self._encode(
                batch.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            recent_entries.append(pa.table({"word": batch, "ids": ids}))
        # Assign in two steps so that the old table is freed before the new one is allocated.
        self._memo = pa.concat_tables(
            [*recent_entries, self._memo.filter(codes.is_null())]
        )
        cache = self._memo = self._memo.combine_chunks()
        entry_bytes = pc.binary_length(cache["word"]).to_numpy()
        entry_bytes = entry_bytes + 4 * (
            pc.list_value_length(cache["ids"]).to_numpy() + 2
        )
        self._memo = cache[
            : np.searchsorted(lengths_to_offsets(entry_bytes)[1:], self.max_bytes)
        ]
        code_to_row = np.empty(len(is_new), np.int32)
        code_to_row[np.concatenate([cached_codes, np.flatnonzero(is_new)])] = np.arange(
            len(is_new)
        )
        return (
            cache["ids"]
            .take(code_to_row[dict_array.indices.to_numpy()])
            .combine_chunks()
        )


def library_encoder(tokenizer_json: str) -> CachedWordEncoder:
    """Build a cached ``tokenizers`` encoder that does not pad, truncate or add special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    settings = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _encode_joined if splits_at_word_ends(settings) else _encode_each
    return CachedWordEncoder(settings, partial(encode, tokenizer))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_joined(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words, concatenating the alphabetic ones with a digit delimiter to halve the cost."""
    is_alpha = np.array([word[0] == " " and word[1:].isalpha() for word in words])
    alpha_words = list(compress(words, is_alpha))
    texts = ["0".join(batch) + "0" for batch in batched(alpha_words, _WORDS_PER_CALL)]
    ids = _encode_each(tokenizer, texts).values.to_numpy()
    (ends,) = np.nonzero(ids == ids[-1:])
    alpha_ids = list_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )
    other_ids = _encode_each(tokenizer, list(compress(words, ~is_alpha)))
    inverse_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
    return pa.concat_arrays([alpha_ids, other_ids]).take(inverse_order)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find ASCII whitespace after non-whitespace, and closing punctuation after ASCII letters."""
    (positions,) = np.nonzero(data[1:] <= _MAX_DELIMITER_BYTE)
    next_byte = data[positions + 1]
    last_byte = data[positions]
    after_space = _IS_MULTIBYTE_SPACE_SUFFIX[
        data[positions - 1].astype(np.uint16) << 8 | last_byte
    ] | (last_byte <= 0x20)
    is_end = (
        _IS_ASCII_SPACE[next_byte] & ~after_space
        | _IS_MARK[next_byte] & _IS_LETTER[last_byte]
    )
    return positions[is_end] + 1


def splits_at_word_ends(settings: dict) -> bool:
    """Check that letters always end a pre-token before whitespace, closing punctuation or digits."""

    def splits_words(step: dict) -> bool:
        return step == WORD_SPLIT or step.get("use_regex", False)

    def is_context_independent(step: dict) -> bool:
        return (
            step == WORD_SPLIT
            or step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
        )

    def is_split_safe(token: dict) -> bool:
        needs_context = token["rstrip"] or token["single_word"]
        return not needs_context and set(token["content"]).isdisjoint(
            _CLOSING_PUNCTUATION + WHITE_SPACE + digits
        )

    pre_tokenizer_steps = get_stage_steps(settings["pre_tokenizer"])
    return (
        all(
            step in FOLDING_NORMALIZERS
            for step in get_stage_steps(settings["normalizer"])
        )
        and all(map(is_context_independent, pre_tokenizer_steps))
        and any(map(splits_words, pre_tokenizer_steps))
        and pre_tokenizer_steps[-1]["type"] == "ByteLevel"
        and all(map(is_split_safe, settings["added_tokens"]))
    )

"""Byte-level BPE tokenizers, in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# A byte-level vocabulary maps these bytes to the Latin-1 characters with the same code point,
# and all other bytes, in order, to the characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
NO_TOKEN = 2**31 - 1

# Preprocessing config of tokenizers with an end-of-word suffix: apply NFC, collapse whitespace
# and lowercase, then split into contractions, letter runs, single digits and punctuation.
NFC_NORMALIZER = {"type": "NFC"}
FOLDING_NORMALIZERS = [
    NFC_NORMALIZER,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_FOLDED_WORD_PATTERN = regex.compile(WORD_SPLIT["pattern"]["Regex"])
_LATIN_1_PATTERN = re.compile(r"[\x00-\xff]*")
_TO_LATIN_1 = str.maketrans(CHAR_TO_BYTE)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token string to its raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


def get_stage_steps(stage: dict | None) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer, which may be None, single or a sequence."""
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


class Vocabulary:
    """A tokenizer's BPE merges, with its normalization and pre-tokenization steps.

    Tokens are ranked in creation order, so a lower rank merges first: the 256 bytes, the
    256 end-of-word bytes, then one token per merge. ``ids`` maps these ranks to the
    tokenizer's token ids. Raises ``ValueError`` for unsupported tokenizers.
    """

    def __init__(self, tokenizer_json: str):
        self.settings = json.loads(tokenizer_json)
        model = self.settings.pop("model")
        _validate_tokenizer_support(model, self.settings)
        self.word_end = model["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in self.settings["added_tokens"]
        }
        self.spelling_of_id = {
            id: text for text, id in (model["vocab"] | self.special_ids).items()
        }
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        tokens = alphabet + [char + self.word_end for char in alphabet]
        self.last_byte_offset = 256 if self.word_end else 0
        ranks = dict(zip(tokens[: 256 + self.last_byte_offset], range(512)))
        self.token_bytes = [bytes([byte]) for byte in range(256)] * 2
        self.merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"Merging {left!r} and {right!r} makes no new token of known ones"
                )
            pair = ranks[left], ranks[right]
            self.merged[pair] = ranks[left + right] = len(tokens)
            tokens.append(left + right)
            self.token_bytes.append(
                self.token_bytes[pair[0]] + self.token_bytes[pair[1]]
            )
        if not model["vocab"].keys() >= set(tokens):
            raise ValueError("The vocabulary lacks a byte or the result of a merge")
        self.ids = np.array([model["vocab"][token] for token in tokens], np.int32)

    @cached_property
    def lookahead(self) -> int:
        """The number of bytes that must follow a token before appended text cannot change it.

        A change can only propagate to the token on the left, through a merge ranked later than
        the one that caused it. The bound is the length in bytes of the longest such chain
        (see Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
        """
        chain_bytes = [0] * len(self.token_bytes)
        for (left, right), token in self.merged.items():
            chain_bytes[left] = max(
                chain_bytes[left], chain_bytes[right] + len(self.token_bytes[left])
            )
            chain_bytes[token] = chain_bytes[left]
        return max(chain_bytes)

    def split_specials(self, text: str) -> list[str]:
        """Split into alternating plain text and special tokens, with plain text first and last."""
        return self._special_pattern.split(text) if self.special_ids else [text]

    def normalize(self, text: str) -> str:
        """Apply the tokenizer's normalizer, if any, to plain text."""
        normalizer = self._front_end.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def split(self, normalized: str) -> list[bytes]:
        """Pre-tokenize normalized text into the byte sequences within which merges apply."""
        pre_tokens = self._front_end.pre_tokenizer.pre_tokenize_str(normalized)
        return [token_to_bytes(pre_token) for pre_token, _ in pre_tokens]

    def words(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize plain text."""
        # Fast path: all Unicode versions agree on Latin-1, so the slower library can be skipped.
        if self.folds_words and _LATIN_1_PATTERN.fullmatch(text):
            return [
                word.encode() for word in _FOLDED_WORD_PATTERN.findall(text.lower())
            ]
        return self.split(self.normalize(text))

    @cached_property
    def folds_words(self) -> bool:
        """Whether preprocessing consists of exactly ``FOLDING_NORMALIZERS`` and ``WORD_SPLIT``."""
        *split_steps, byte_level_step = get_stage_steps(self.settings["pre_tokenizer"])
        return (
            get_stage_steps(self.settings["normalizer"]) == FOLDING_NORMALIZERS
            and split_steps == [WORD_SPLIT]
            and not (
                byte_level_step["use_regex"] or byte_level_step["add_prefix_space"]
            )
        )

    @cached_property
    def keeps_spaces(self) -> bool:
        """Whether preprocessing is only optional NFC normalization and the byte-level split."""
        *split_steps, byte_level_step = get_stage_steps(self.settings["pre_tokenizer"])
        return (
            get_stage_steps(self.settings["normalizer"]) in ([], [NFC_NORMALIZER])
            and not split_steps
            and byte_level_step.get("use_regex", True)
            and not byte_level_step["add_prefix_space"]
        )

    @cached_property
    def composes(self) -> bool:
        """Whether the normalizer applies Unicode NFC composition."""
        return NFC_NORMALIZER in get_stage_steps(self.settings["normalizer"])

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _front_end(self) -> Tokenizer:
        # Character classes, casing and NFC depend on the Unicode version, so defer to the library.
        empty_vocab = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return Tokenizer.from_str(json.dumps(self.settings | empty_vocab))


def _validate_tokenizer_support(model: dict, settings: dict) -> None:
    is_byte_level = any(
        step["type"] == "ByteLevel"
        for step in get_stage_steps(settings["pre_tokenizer"])
    )
    if model["type"] != "BPE" or not is_byte_level:
        raise ValueError("Only byte-level BPE tokenizers are supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"The BPE option {option} is not supported")
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in settings["added_tokens"]):
            raise ValueError(f"Added tokens with the option {option} are not supported")

"""Count tokens by compiling a tokenizer into a deterministic finite-state transducer.

The transducer reads text one code point at a time. It is the product of two state machines. The
*splitter* detects word boundaries and applies case folding if the tokenizer does. The *merger*
buffers the bytes of the current word whose tokens are not yet final; BPE has bounded lookahead, so
the number of states is finite. Each transition is labeled with the number of tokens it emits.

Any corpus uses only a small fraction of the full transition table, so transitions are compiled
on first use, as in lazy DFA regular expression engines.
"""

from array import array
from enum import IntEnum
from functools import cache

import numpy as np

from rollwatch.llm.vocabulary import NO_TOKEN, Vocabulary

START_STATE = 0
# Sentinels for any special token and for end of text. Surrogates never occur in valid text.
SPECIAL, END = "\ud800", "\ud801"

_CODE_POINT_BITS = 21
_EMPTY_SLOT = -1
_INITIAL_SLOT_BITS = 16
# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Contraction suffixes that the split pattern treats as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class _CharClass(IntEnum):
    """Character classes, also used as splitter states to classify the current word.

    A ``BREAK`` is not part of any word, and a ``LONE`` character forms a single-character word.
    """

    BREAK, LONE, SPACE, LETTER, DIGIT, MARK, CONTRACTION = range(7)


class _IncrementalMerger:
    """Applies BPE byte by byte, tracking the last token of each prefix of the pending bytes.

    This is sufficient because the preceding tokens are the encoding of a shorter prefix.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._last_byte_offset = vocabulary.last_byte_offset
        self._sizes = [len(token) for token in vocabulary.token_bytes]
        self._right_part = [-1] * len(self._sizes)
        self._made_with: dict[int, dict[int, int]] = {}
        for (left, right), token in vocabulary.merged.items():
            self._right_part[token] = right
            self._made_with.setdefault(right, {})[left] = token
        self._beginnings = {
            token[:size]
            for token in vocabulary.token_bytes
            for size in range(1, len(token) + 1)
        }

    def extend(
        self, pending: bytes, last_tokens: list[int], new_bytes: bytes
    ) -> tuple[bytes, list[int], int]:
        """Consume ``new_bytes`` and return the new state and the number of tokens emitted."""
        pending += new_bytes
        for byte in new_bytes:
            last_tokens.append(self._last_token(last_tokens, len(last_tokens), byte))
        # For any continuation, the token containing the last byte starts at one of these offsets.
        offsets = {
            start
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        }
        while len(offsets) > 1:
            offsets.remove(max_offset := max(offsets))
            offsets.add(max_offset - self._sizes[last_tokens[max_offset - 1]])
        (boundary,) = offsets
        return (
            pending[boundary:],
            last_tokens[boundary:],
            self._count(last_tokens, boundary),
        )

    def finish(self, pending: bytes, last_tokens: list[int]) -> int:
        """Return the number of tokens in the pending bytes, assuming the word ends here."""
        if not pending:
            return 0
        final_token = self._last_token(
            last_tokens, len(last_tokens) - 1, pending[-1] + self._last_byte_offset
        )
        return 1 + self._count(last_tokens, len(last_tokens) - self._sizes[final_token])

    def _count(self, last_tokens: list[int], end: int) -> int:
        count = 0
        while end:
            end = end - self._sizes[last_tokens[end - 1]]
            count = count + 1
        return count

    def _last_token(self, last_tokens: list[int], start: int, token: int) -> int:
        """Merge the byte ``token`` at ``start`` with its left neighbours and return the result.

        The candidates lie on the right spine of the previous token's merge tree. Each step picks
        the deepest one whose merge with ``token`` ranks before the merge that forms its parent.
        """
        while start and (merges_by_left := self._made_with.get(token)):
            node = last_tokens[start - 1]
            parent = NO_TOKEN
            merged = None
            while node >= 0:
                if merges_by_left.get(node, NO_TOKEN) < parent:
                    merged = merges_by_left[node]
                node, parent = self._right_part[node], node
            if merged is None:
                break
            start = start + self._sizes[token] - self._sizes[merged]
            token = merged
        return token


class CountTransducer:
    """Lazily compiled transition table for a tokenizer. ``step`` advances many streams at once.

    Raises ``ValueError`` unless the vocabulary has ``folds_words`` or ``keeps_spaces`` set.
    """

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = 1_500_000):
        if not (vocabulary.folds_words or vocabulary.keeps_spaces):
            raise ValueError(
                "The tokenizer's normalizer or split pattern cannot be compiled"
            )
        self.vocabulary = vocabulary
        self._merger = _IncrementalMerger(vocabulary)
        self._max_transitions = max_transitions
        self._folded = cache(self._fold)
        self._clear()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each input stream."""
        if 2 * (self._n_transitions + len(states)) > len(self._keys):
            self._grow(len(states))
        slots, new_slots = self._claim_slots(states << _CODE_POINT_BITS | code_points)
        if len(new_slots):
            self._n_transitions += len(new_slots)
            self._outcomes[new_slots] = [
                self._compile(key) for key in self._keys[new_slots].tolist()
            ]
        transitions = self._outcomes[slots]
        return transitions >> 32, transitions & 2**32 - 1

    def make_room(self, state: int) -> int:
        """Clear the transition cache if it exceeds its limit; return the new id of ``state``."""
        if self._n_transitions <= self._max_transitions:
            return state
        snapshot = self._describe(state)
        self._clear()
        return self._number(*snapshot)

    def _clear(self) -> None:
        self._keys, self._outcomes = np.full((2**_INITIAL_SLOT_BITS, 2), _EMPTY_SLOT).T
        self._n_transitions = 0
        self._numbers: dict[bytes, int] = {}
        self._names: list[bytes] = []
        self._lasts, self._lasts_end = array("i"), array("q", [0])
        self._number(_CharClass.BREAK, b"", [])

    def _number(self, word_class: int, pending: bytes, last_tokens: list[int]) -> int:
        state_key = b"%c%b" % (word_class, pending)
        state_id = self._numbers.setdefault(state_key, len(self._names))
        if state_id == len(self._names):
            self._names.append(state_key)
            self._lasts.extend(last_tokens)
            self._lasts_end.append(len(self._lasts))
        return state_id

    def _describe(self, state: int) -> tuple[int, bytes, list[int]]:
        state_key = self._names[state]
        token_slice = slice(*self._lasts_end[state : state + 2])
        return state_key[0], state_key[1:], self._lasts[token_slice].tolist()

    def _compile(self, key: int) -> int:
        state, code_point = divmod(key, 2**_CODE_POINT_BITS)
        (word_class, pending, last_tokens), count = self._describe(state), int(
            code_point == ord(SPECIAL)
        )
        for char_class, char in self._folded(code_point):
            word_class, pending, last_tokens, emitted = self._read(
                word_class, pending, last_tokens, char_class, char
            )
            count += emitted
        return self._number(word_class, pending, last_tokens) << 32 | count

    def _read(
        self,
        word_class: int,
        pending: bytes,
        last_tokens: list[int],
        char_class: int,
        char: bytes,
    ) -> tuple[int, bytes, list[int], int]:
        """Advance the splitter by one character.

        Partial contractions and the last whitespace character are buffered before reaching the
        merger, because the following input determines which word they belong to.
        """
        merger, count = self._merger, 0
        if word_class == _CharClass.CONTRACTION:
            if pending + char in _CONTRACTIONS:
                return _CharClass.BREAK, b"", [], self._whole_word(pending + char)
            if any(
                contraction.startswith(pending + char) for contraction in _CONTRACTIONS
            ):
                return word_class, pending + char, [], 0
            if pending == b"'":
                word_class = _CharClass.MARK
            else:
                word_class, pending, count = (
                    _CharClass.LETTER,
                    pending[1:],
                    self._whole_word(b"'"),
                )
            pending, last_tokens, _ = merger.extend(b"", [], pending)
        elif word_class == _CharClass.SPACE:
            pending, buffered = pending[: len(last_tokens)], pending[len(last_tokens) :]
            if char_class not in (_CharClass.SPACE, _CharClass.BREAK):
                # Split off the last whitespace character; if it is a space, it joins the next word.
                count, pending, last_tokens = (
                    merger.finish(pending, last_tokens),
                    b"",
                    [],
                )
                word_class = char_class if buffered == b" " else word_class
            pending, last_tokens, emitted = merger.extend(
                pending, last_tokens, buffered
            )
            count += emitted
        if char_class != word_class:
            count += merger.finish(pending, last_tokens)
            pending, last_tokens = b"", []
            if char == b"'":
                return _CharClass.CONTRACTION, char, last_tokens, count
        if char_class == _CharClass.BREAK:
            return char_class, pending, last_tokens, count
        if char_class == _CharClass.LONE:
            return (
                _CharClass.BREAK,
                pending,
                last_tokens,
                count + self._whole_word(char),
            )
        if char_class == _CharClass.SPACE:
            return char_class, pending + char, last_tokens, count
        pending, last_tokens, emitted = merger.extend(pending, last_tokens, char)
        return char_class, pending, last_tokens, count + emitted

    def _whole_word(self, word: bytes) -> int:
        pending, last_tokens, emitted = self._merger.extend(b"", [], word)
        return emitted + self._merger.finish(pending, last_tokens)

    def _fold(self, code_point: int) -> list[tuple[_CharClass, bytes]]:
        if chr(code_point) in (SPECIAL, END):
            return [(_CharClass.BREAK, b" ")]
        text = self.vocabulary.normalize(chr(code_point))
        return [(self._kind_of(char), char.encode()) for char in text]

    def _kind_of(self, char: str) -> _CharClass:
        """Classify a character by probing how the tokenizer splits it next to known characters."""
        split_words = self.vocabulary.split
        if not split_words(char):
            return _CharClass.BREAK
        for probe, char_class in (
            ("a", _CharClass.LETTER),
            (".", _CharClass.MARK),
            ("0", _CharClass.DIGIT),
        ):
            if len(split_words(probe + char)) == 1:
                return char_class
        return _CharClass.SPACE if len(split_words(2 * char)) == 1 else _CharClass.LONE

    def _claim_slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by linear probing; return their slots and the newly filled slots."""
        table, mask = self._keys, len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - mask.bit_length()
        ).view(np.int64)
        unresolved = np.flatnonzero(table[slots] != keys)
        new_slots = [slots[:0]]
        while len(unresolved):
            to_insert = unresolved[table[slots[unresolved]] == _EMPTY_SLOT]
            table[slots[to_insert]] = keys[to_insert]
            new_slots.append(slots[to_insert])
            unresolved = unresolved[table[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = slots[unresolved] + 1 & mask
        return slots, np.unique(np.concatenate(new_slots))

    def _grow(self, extra_capacity: int) -> None:
        occupied = self._keys != _EMPTY_SLOT
        keys = self._keys[occupied]
        transitions = self._outcomes[occupied]
        n_slots = 2 ** (2 * (len(keys) + extra_capacity)).bit_length()
        self._keys, self._outcomes = np.full((n_slots, 2), _EMPTY_SLOT).T
        slots, _ = self._claim_slots(keys)
        self._outcomes[slots] = transitions

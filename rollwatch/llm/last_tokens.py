"""Byte-pair encoding using dynamic programming over the prefixes of a piece of text.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*,
i.e. encodes to the same two tokens in isolation (see Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). Of all tokens that could end a prefix, only one is therefore compatible with
the last token of the preceding prefix. The DP *table* stores that token for every prefix, and
backtracking recovers the encoding. No entry depends on later bytes, so appending changes none.
"""

import math
from base64 import b64decode
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from os.path import commonprefix
from pathlib import Path

_BYTES = 256
_PAIR_CACHE_SIZE = 2**17
_PREFIX_CACHE_SIZE = 2**17
_PREFIX_BYTES = 7


class MergeRanks:
    """A byte-level BPE vocabulary in which each token's id is also its merge rank.

    Raises ``ValueError`` unless single bytes rank first and all other tokens merge earlier ones.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(ranks.get(bytes([byte]), _BYTES) >= _BYTES for byte in range(_BYTES)):
            raise ValueError(
                f"The first {_BYTES} ranks must be those of the single bytes"
            )
        self._rank_of = dict(ranks)
        self._longest = max(map(len, ranks))
        self.spellings: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token_bytes, rank in ranks.items():
            self.spellings[rank] = token_bytes
        self._parts: dict[int, tuple[int, int]] = {}
        for rank in sorted(ranks.values())[_BYTES:]:
            self._parts[rank] = self._last_merge(rank)

    @classmethod
    def read(cls, path: str) -> "MergeRanks":
        """Load ranks from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {b64decode(encoded_token): int(rank) for encoded_token, rank in lines}
        )

    def table(self, piece: bytes) -> list[int]:
        """Build the table for ``piece`` from a cached prefix table, as many pieces share prefixes."""
        return self.extend(list(self._remembered_starts(piece[:_PREFIX_BYTES])), piece)

    def extend(
        self, table: list[int], piece: bytes, stop: int | None = None
    ) -> list[int]:
        """Extend a prefix table in place to ``stop`` bytes (default: all of ``piece``); return it."""
        get_rank = self._rank_of.get
        is_compatible = self._remembered_pairs
        for end in range(len(table) + 1, (len(piece) if stop is None else stop) + 1):
            start = end - 1
            token = get_rank(piece[start:end])
            while start and (
                token is None or not is_compatible(table[start - 1], token)
            ):
                start -= 1
                token = get_rank(piece[start:end])
            table.append(token)
        return table

    def revise(self, old_table: list[int], old_piece: bytes, piece: bytes) -> list[int]:
        """Return the table for ``piece``, recomputing only near where it differs from ``old_piece``.

        An entry's lookback is bounded by the maximum token length in bytes. Once that many
        consecutive entries after the edit match the old table, all later entries match too.
        """
        table = old_table[: len(commonprefix([old_piece, piece]))]
        edit_end = len(piece) - len(commonprefix([old_piece[::-1], piece[::-1]]))
        for stop in range(
            max(edit_end, len(table)) + self._longest, len(piece), self._longest
        ):
            self.extend(table, piece, stop)
            old_stop = stop + len(old_piece) - len(piece)
            if (
                table[-self._longest :]
                == old_table[old_stop - self._longest : old_stop]
            ):
                return table + old_table[old_stop:]
        return self.extend(table, piece)

    def tokens(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a table to recover its tokens. Also accepts concatenated tables."""
        tokens, end = [], len(table)
        while end:
            tokens.append(token := table[end - 1])
            end -= len(self.spellings[token])
        return tokens[::-1]

    @cached_property
    def _remembered_starts(self) -> Callable[[bytes], tuple[int, ...]]:
        @lru_cache(_PREFIX_CACHE_SIZE)
        def build_table(prefix: bytes) -> tuple[int, ...]:
            return (
                tuple(self.extend(list(build_table(prefix[:-1])), prefix))
                if prefix
                else ()
            )

        return build_table

    @cached_property
    def _remembered_pairs(self) -> Callable[[int, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge below ``rank_limit`` crosses the boundary between the tokens.

        Merges adjacent to the boundary are undone in reverse order. For equal ranks, the left
        merge was applied first.
        """
        while (
            self._rank_of.get(self.spellings[left] + self.spellings[right], math.inf)
            >= rank_limit
        ):
            if left < _BYTES and right < _BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _last_merge(self, rank: int) -> tuple[int, int]:
        token_bytes = self.spellings[rank]
        get_rank = self._rank_of.get
        for split in range(1, len(token_bytes)):
            left = get_rank(token_bytes[:split], rank)
            right = get_rank(token_bytes[split:], rank)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                return left, right
        raise ValueError(f"No merge of earlier tokens makes {token_bytes!r}")

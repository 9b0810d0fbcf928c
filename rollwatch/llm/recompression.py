"""A run-length grammar built by recompression, with longest common extension (LCE) queries.

Two steps alternate until one symbol remains (Jeż, "Recompression: a simple and powerful technique
for word equations", 2016). Block compression replaces each run of equal symbols with a new symbol.
Pair compression hashes each symbol to left or right and replaces each adjacent left-right pair.
Equal substrings are therefore parsed identically except near their boundaries, so comparing them
takes time logarithmic in their length (I, "Longest common extensions with recompression", 2017).
The hash affects only the shape of the grammar; query results are always exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollwatch.llm.batches import run_start_mask


class _DirectionalParse(NamedTuple):
    """Lookup arrays for traversing the parse in one direction.

    ``top`` is the largest symbol starting at each position, and ``repeats`` counts its consecutive
    occurrences from there within its parent. ``child`` is each rule's first child in this direction.
    """

    step: int
    top: np.ndarray
    repeats: np.ndarray
    child: np.ndarray


class Grammar:
    """A grammar for ``terminals``: small non-negative integers, with the first and last unique.

    Symbols from ``n_letters`` up are nonterminals. Each expands to ``copies`` repetitions of
    ``first``, or to ``first`` followed by ``last`` when ``copies`` is 1. A nonterminal's id is
    greater than its children's, and its full expansion has ``length`` terminals.
    """

    def __init__(self, terminals: np.ndarray):
        symbols = terminals.astype(np.int32)
        starts = np.arange(len(terminals), dtype=np.int32)
        self.n_letters = self.n_symbols = int(symbols.max()) + 1
        rules = np.ones((4, self.n_letters + len(symbols)), np.int32)
        self.first, self.last, self.copies, self.length = rules
        self._forward = _DirectionalParse(
            1, symbols.copy(), np.ones_like(symbols), self.first
        )
        self._backward = _DirectionalParse(
            -1, symbols.copy(), np.ones_like(symbols), self.last
        )
        rng = np.random.default_rng(0)
        while len(symbols) > 1:
            symbols, starts = self._compress_blocks(symbols, starts)
            symbols, starts = self._compress_pairs(symbols, starts, rng)
        self.root = int(symbols[0])

    def agreement_from(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        return self._extensions(self._forward, np.stack([positions, other_positions]))

    def agreement_before(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the common suffix ending just before each pair of positions."""
        return self._extensions(
            self._backward, np.stack([positions, other_positions]) - 1
        )

    def _extensions(
        self, parse: _DirectionalParse, positions: np.ndarray
    ) -> np.ndarray:
        """Run vectorized LCE queries: skip equal symbols, otherwise expand the higher id."""
        lengths = np.zeros(positions.shape[1], np.int64)
        queries = np.arange(positions.shape[1])
        symbols = parse.top[positions]
        repeats = parse.repeats[positions]
        while len(queries):
            is_match = symbols[0] == symbols[1]
            max_symbol = symbols.max(0)
            n_matched = is_match * self.length[max_symbol] * repeats.min(0)
            lengths[queries] += n_matched
            positions = positions + parse.step * n_matched
            repeats = np.where(symbols == max_symbol, self.copies[max_symbol], repeats)
            symbols = np.where(symbols == max_symbol, parse.child[max_symbol], symbols)
            is_active = is_match | (max_symbol >= self.n_letters)
            repeats = np.where(is_match, parse.repeats[positions], repeats).compress(
                is_active, 1
            )
            symbols = np.where(is_match, parse.top[positions], symbols).compress(
                is_active, 1
            )
            queries = queries[is_active]
            positions = positions.compress(is_active, 1)
        return lengths

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Each adjacent pair within a block is identified by the index of its left symbol.
        pair_idx = np.flatnonzero(symbols[:-1] == symbols[1:])
        (first_pairs,) = np.nonzero(run_start_mask(pair_idx - np.arange(len(pair_idx))))
        block_idx = pair_idx[first_pairs]
        n_pairs = np.diff(first_pairs, append=len(pair_idx))
        n_before = pair_idx - np.repeat(block_idx, n_pairs) + 1
        self._forward.repeats[starts[pair_idx + 1]] = (
            np.repeat(n_pairs + 1, n_pairs) - n_before
        )
        self._backward.repeats[starts[pair_idx + 1] - 1] = n_before
        new_symbols, rules, children, copies = self._new_symbols(
            symbols[block_idx], n_pairs + 1
        )
        self.first[rules] = self.last[rules] = children
        self.copies[rules], self.length[rules] = copies, copies * self.length[children]
        return self._substitute(symbols, starts, block_idx, new_symbols, pair_idx + 1)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        factor, offset = rng.integers(2**32, size=2, dtype=np.uint32)
        is_left = symbols.view(np.uint32) * factor + offset >= 2**31
        pair_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        new_symbols, rules, lefts, rights = self._new_symbols(
            symbols[pair_idx], symbols[pair_idx + 1]
        )
        self.first[rules], self.last[rules] = lefts, rights
        self.length[rules] = self.length[lefts] + self.length[rights]
        return self._substitute(symbols, starts, pair_idx, new_symbols, pair_idx + 1)

    def _new_symbols(self, lefts: np.ndarray, rights: np.ndarray) -> tuple:
        """Allocate a new symbol for each distinct pair of integers.

        Return each input pair's symbol, the slice of new symbols, and their left and right values.
        """
        encoded = pa.array(lefts.astype(np.int64) << 32 | rights).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        rules = slice(self.n_symbols, self.n_symbols + len(pairs))
        self.n_symbols = rules.stop
        return (
            encoded.indices.to_numpy() + rules.start,
            rules,
            pairs >> 32,
            pairs & 2**32 - 1,
        )

    def _substitute(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        replace_idx: np.ndarray,
        new_symbols: np.ndarray,
        drop_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = starts[replace_idx]
        symbols[replace_idx] = self._forward.top[positions] = new_symbols
        self._backward.top[positions + self.length[new_symbols] - 1] = new_symbols
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[drop_idx] = False
        (keep_idx,) = np.nonzero(keep_mask)
        return symbols[keep_idx], starts[keep_idx]

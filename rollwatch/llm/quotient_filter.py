"""Exact n-gram counts using counting quotient filters over invertibly hashed keys.

An n-gram's word ids are packed into one key, and a permutation distributes the keys uniformly.
The *quotient* of a permuted key is implied by its storage position, and all other bits are stored
as the *remainder*. N-grams therefore never collide, and each can be recovered (Pandey, Bender,
Johnson and Patro, "A general-purpose counting filter: making every bit count", 2017).

Filters are bulk-loaded from sorted keys and immutable, so they need no empty slots. They return
their keys in sorted order, which allows merging them and partitioning them by key prefix.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from rollwatch.llm.batches import pack_numbers, run_start_mask, unpack_numbers

# The SplitMix64 multipliers: two odd constants with well-mixed bits.
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_LANE_BITS = 64
_MIN_HEAD_BITS = 32


class KeyCounts(NamedTuple):
    """Keys and their counts. Each key consists of a head and a tail of up to 64 bits each."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray


class Permutation:
    """An invertible, uniform hash from n-grams (``order`` ids of ``id_bits`` each) to keys."""

    def __init__(self, order: int, id_bits: int):
        self._order, self._id_bits = order, id_bits
        self._in_head = min(order, _LANE_BITS // id_bits)
        if order > 2 * self._in_head:
            raise ValueError(f"{order} ids of {id_bits} bits do not fit into a key")
        self.head_bits = max(_MIN_HEAD_BITS, self._in_head * id_bits)

    def keys(self, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Encode n-grams, given as one id array per position, into key heads and tails."""
        heads, tails = (np.zeros(len(columns[0]), np.uint64) for _ in range(2))
        for pos, ids in enumerate(columns):
            lane = heads if pos < self._in_head else tails
            lane |= ids.astype(np.uint64) << self._shift(pos)
        heads ^= self._digest(tails)
        return self._scrambled(heads, *_HASH_MULTIPLIERS), tails

    def ngrams(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Decode keys into one row of ids per n-gram. This is the inverse of ``keys``."""
        inverses = (
            pow(factor, -1, 2**_LANE_BITS) for factor in reversed(_HASH_MULTIPLIERS)
        )
        lanes = self._scrambled(heads, *inverses) ^ self._digest(tails), tails
        ids = [
            lanes[pos // self._in_head] >> self._shift(pos)
            for pos in range(self._order)
        ]
        return (np.column_stack(ids) & 2**self._id_bits - 1).astype(np.int64)

    def _shift(self, pos: int) -> int:
        return pos % self._in_head * self._id_bits

    def _digest(self, tails: np.ndarray) -> np.ndarray:
        return tails * _HASH_MULTIPLIERS[0] >> _LANE_BITS - self.head_bits

    def _scrambled(
        self, heads: np.ndarray, first_factor: int, second_factor: int
    ) -> np.ndarray:
        # XORing the upper half into the lower half is its own inverse.
        mask = 2**self.head_bits - 1
        heads = heads * first_factor & mask
        heads ^= heads >> (self.head_bits + 1) // 2
        return heads * second_factor & mask


class QuotientFilter(NamedTuple):
    """Counts for keys whose heads consist of ``prefix``, a quotient and ``low_bits`` low bits.

    Keys with the same quotient occupy a run of slots. The ``occupied`` bitmap has one bit per
    quotient and ``run_ends`` one per slot: the k-th occupied quotient maps to the k-th run.
    Remainders are stored in ``lows`` and ``tails``. ``counters`` stores each count minus 1 in a
    variable-length encoding, alternating between a bitmap of the entries that have another byte
    and those bytes. A count of 1 takes a single bit.
    """

    prefix: int
    quotient_bits: int
    low_bits: int
    occupied: bytes
    run_ends: bytes
    lows: bytes
    tails: bytes
    counters: list[bytes]

    @classmethod
    def build(cls, entries: KeyCounts, suffix_bits: int) -> "QuotientFilter":
        """Build from sorted, distinct keys whose heads differ only in the low ``suffix_bits``."""
        heads, tails, counts = entries
        quotient_bits = min(len(heads).bit_length(), suffix_bits)
        low_bits = suffix_bits - quotient_bits
        quotients = (heads >> low_bits & 2**quotient_bits - 1).view(np.int64)
        occupied = np.zeros(2**quotient_bits, bool)
        occupied[quotients] = True
        slots = (
            occupied,
            np.roll(run_start_mask(quotients), -1),
            heads & 2**low_bits - 1,
            tails,
        )
        counters, remaining = [], counts - 1
        while (has_more := remaining > 0).any():
            remaining = remaining[has_more]
            counters += [pack_numbers(has_more), pack_numbers(remaining & 255)]
            remaining >>= 8
        prefix = int(heads[0]) >> suffix_bits
        return cls(prefix, quotient_bits, low_bits, *map(pack_numbers, slots), counters)

    def entries(self) -> KeyCounts:
        """Return all keys in ascending order, with their counts."""
        quotients = np.flatnonzero(unpack_numbers(self.occupied, np.bool_))
        run_ends = np.flatnonzero(unpack_numbers(self.run_ends, np.bool_))
        highs = (
            quotients.view(np.uint64) | self.prefix << self.quotient_bits
        ) << self.low_bits
        heads = np.repeat(highs, np.diff(run_ends, prepend=-1))
        heads |= unpack_numbers(self.lows, np.uint64)
        counts = np.ones(len(heads), np.int64)
        active_slots = np.arange(len(heads))
        for byte_idx, (has_more, count_bytes) in enumerate(batched(self.counters, 2)):
            active_slots = active_slots[unpack_numbers(has_more, np.bool_)]
            counts[active_slots] += unpack_numbers(count_bytes) << 8 * byte_idx
        return KeyCounts(heads, unpack_numbers(self.tails, np.uint64), counts)


def count_keys(heads: np.ndarray, tails: np.ndarray) -> KeyCounts:
    """Return the distinct keys in ascending order, with their occurrence counts."""
    return _sum_by_key(
        KeyCounts(heads, tails, np.ones(len(heads), np.int8)), "quicksort"
    )


def merge_filters(filters: Iterable[QuotientFilter]) -> KeyCounts:
    """Sum the counts by key across all filters, returning the keys in ascending order."""
    columns = zip(*(quotient_filter.entries() for quotient_filter in filters))
    # The stable sort detects each filter's presorted run, so it only has to merge them.
    return _sum_by_key(KeyCounts(*map(np.concatenate, columns)), "stable")


def split_into_filters(
    entries: KeyCounts, suffix_bits: int
) -> Iterator[QuotientFilter]:
    """Partition sorted entries by head prefix (above ``suffix_bits``) into one filter each."""
    (starts,) = np.nonzero(run_start_mask(entries.heads >> suffix_bits))
    for start, stop in pairwise([*starts, len(entries.heads)]):
        yield QuotientFilter.build(
            KeyCounts(*(column[start:stop] for column in entries)), suffix_bits
        )


def _sum_by_key(entries: KeyCounts, sort_kind: str) -> KeyCounts:
    order = np.argsort(entries.heads, kind=sort_kind)
    heads, tails, counts = (column[order] for column in entries)
    is_new_head = run_start_mask(heads)
    # Head collisions are rare, so only the colliding groups are sorted by tail.
    if (collisions := ~is_new_head & run_start_mask(tails)).any():
        group_ids = np.cumsum(is_new_head)
        (indices,) = np.nonzero(np.isin(group_ids, group_ids[collisions], kind="table"))
        order = indices[np.lexsort([tails[indices], heads[indices]])]
        tails[indices], counts[indices] = tails[order], counts[order]
    (starts,) = np.nonzero(is_new_head | run_start_mask(tails))
    return KeyCounts(
        heads[starts], tails[starts], np.add.reduceat(counts, starts, dtype=np.int64)
    )

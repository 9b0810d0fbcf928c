"""Deep-shallow suffix sorting for the buckets within a single task.

Implements the method of Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004. Suffixes are grouped by their leading bytes, and multikey
quicksort separates those that differ early. Suffixes still tied at the shallow depth probably
share a long prefix. Each tied group goes into a blind trie, which inserts a suffix with one
full comparison. All groups advance in lockstep, so every step is a vectorized numpy operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollwatch.llm.batches import run_start_mask

_RADIX_BYTES = 4
_KEY_BYTES = 8
_SHALLOW_DEPTH = 20
_COMPARISONS_PER_BATCH = 1024
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket, then by their first ``depth`` bytes.

    The data is zero-padded at the end. Returns the indices into ``starts`` in sorted order and the
    longest common prefix (LCP) array: the number of bytes each suffix shares with its predecessor,
    or -1 for the first suffix in a bucket.
    """
    data = np.concatenate([data, np.zeros(depth + _KEY_BYTES, np.uint8)])
    keys = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=1)
    radix_depth = min(_RADIX_BYTES, depth)
    radix_keys = buckets.astype(np.uint64) << 32 | keys[starts] >> 8 * (
        _KEY_BYTES - radix_depth
    )
    order = np.argsort(radix_keys)
    is_group_start = run_start_mask(radix_keys[order])
    _multikey_quicksort(
        keys, starts, order, is_group_start, radix_depth, min(_SHALLOW_DEPTH, depth)
    )
    tied = np.flatnonzero(~_is_singleton(is_group_start))
    tries = _BlindTries(data, starts[order[tied]], is_group_start[tied], depth)
    _regroup(order, is_group_start, tied, tries.ranks())
    lcp_bits = _common_prefix_bits(
        data, starts[order], starts[np.roll(order, 1)], depth
    )
    return order, np.where(run_start_mask(buckets[order]), -1, lcp_bits // 8)


def _common_prefix_bits(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length in bits for each pair of suffixes, up to ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)
    mismatch_offsets = np.empty(len(left_starts), np.int64)
    for batch_start in range(0, len(left_starts), _COMPARISONS_PER_BATCH):
        batch = slice(batch_start, batch_start + _COMPARISONS_PER_BATCH)
        mismatch_offsets[batch] = (
            prefixes[left_starts[batch]] != prefixes[right_starts[batch]]
        ).argmax(1)
    diff_bits = (
        data[left_starts + mismatch_offsets] ^ data[right_starts + mismatch_offsets]
    )
    return np.where(
        diff_bits, 8 * mismatch_offsets + _LEADING_ZEROS[diff_bits], 8 * depth
    )


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)


def _regroup(
    order: np.ndarray,
    is_group_start: np.ndarray,
    positions: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Group the suffixes at ``positions`` by label in place, and return the permutation applied."""
    permutation = np.argsort(labels, kind="stable")
    order[positions] = order[positions[permutation]]
    is_group_start[positions] = run_start_mask(labels[permutation])
    return permutation


def _multikey_quicksort(
    keys: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    start_depth: int,
    max_depth: int,
) -> None:
    """Partition each group three ways around a pivot; only the equal part advances to the next key."""
    positions = np.arange(len(order))
    depths = np.full(len(order), start_depth)
    while True:
        is_active = ~_is_singleton(is_group_start[positions]) & (
            depths + _KEY_BYTES <= max_depth
        )
        positions = positions[is_active]
        depths = depths[is_active]
        if not len(positions):
            return
        group_starts = np.flatnonzero(is_group_start[positions])
        group_sizes = np.diff(group_starts, append=len(positions))
        key = keys[starts[order[positions]] + depths]
        pivot = np.repeat(key[group_starts + group_sizes // 2], group_sizes)
        labels = (
            np.repeat(3 * group_starts, group_sizes) + (key >= pivot) + (key > pivot)
        )
        depths += _KEY_BYTES * (key == pivot)
        depths = depths[_regroup(order, is_group_start, positions, labels)]


class _BlindTries:
    """One binary blind trie per group of ``starts``, with groups delimited by ``is_group_start``.

    A node stores only the index of the bit on which its two subtrees differ. Suffix i creates at
    most one node, whose links are slots 2i and 2i + 1. The first suffix of a group creates none,
    so its slot holds the root. A link is a node index, or ~i for the leaf of suffix i.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        depth: int,
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        self._heads = np.flatnonzero(is_group_start)
        self._roots = 2 * self._heads[np.cumsum(is_group_start) - 1]
        self._bits = np.unpackbits(data)
        self._branch_bit = np.zeros(len(starts), np.int64)
        self._links = np.zeros(2 * len(starts), np.int64)
        self._links[2 * self._heads] = ~self._heads
        self._leaf = np.arange(len(starts))
        # Random insertion order keeps the number of rounds logarithmic in the group size.
        pending = np.random.default_rng(0).permutation(np.flatnonzero(~is_group_start))
        while len(pending):
            pending = self._insert_wave(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each suffix's leaf; equal suffixes share a leaf."""
        links = self._links
        levels = []
        slots = 2 * self._heads
        while len(slots := slots[links[slots] >= 0]):
            left = 2 * links[slots]
            levels.append((slots, left))
            slots = np.concatenate([left, left + 1])
        leaf_counts = np.ones_like(links)
        first_rank = np.zeros_like(links)
        for slots, left in reversed(levels):
            leaf_counts[slots] = leaf_counts[left] + leaf_counts[left + 1]
        first_rank[2 * self._heads] = self._heads
        for slots, left in levels:
            first_rank[left] = first_rank[slots]
            first_rank[left + 1] = first_rank[slots] + leaf_counts[left]
        ranks = np.zeros_like(self._leaf)
        slots = np.flatnonzero(links < 0)
        ranks[~links[slots]] = first_rank[slots]
        return ranks[self._leaf]

    def _insert_wave(self, suffixes: np.ndarray) -> np.ndarray:
        """Run one insertion round, adding at most one node per link, and return the suffixes to retry."""
        n_bits = np.full(len(suffixes), 8 * self._depth)
        leaves = ~self._links[self._descend(suffixes, n_bits)]
        branch_bit = _common_prefix_bits(
            self._data, self._starts[suffixes], self._starts[leaves], self._depth
        )
        is_new = branch_bit < n_bits
        self._leaf[suffixes[~is_new]] = leaves[~is_new]
        suffixes = suffixes[is_new]
        branch_bit = branch_bit[is_new]
        slots, selected = np.unique(
            self._descend(suffixes, branch_bit), return_index=True
        )
        nodes = suffixes[selected]
        branch_bit = branch_bit[selected]
        side = self._bits[8 * self._starts[nodes] + branch_bit]
        self._branch_bit[nodes] = branch_bit
        self._links[2 * nodes + side] = ~nodes
        self._links[2 * nodes + 1 - side] = self._links[slots]
        self._links[slots] = nodes
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Descend to a leaf or the first node at or after ``stop_bit``, testing only branch bits."""
        slots = self._roots[suffixes]
        first_bit = 8 * self._starts[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[slots[active]]
            branch_bit = self._branch_bit[nodes]
            can_descend = (nodes >= 0) & (branch_bit < stop_bit[active])
            active = active[can_descend]
            slots[active] = (
                2 * nodes[can_descend]
                + self._bits[first_bit[active] + branch_bit[can_descend]]
            )
        return slots

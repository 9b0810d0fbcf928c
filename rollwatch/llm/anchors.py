"""Minimizer anchors that map identical substrings to the same bucket regardless of position.

A window's anchor is its minimizer: the k-mer with the lowest hash among the ``num_kmers``
overlapping k-mers that cover it. It depends only on the window's bytes, and adjacent windows
usually share it, so they can be shuffled together as a single run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollwatch.llm.batches import concat_ranges, run_start_mask

_RUN_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "offset": pa.int32(),
        "length": pa.int32(),
        "recurs": pa.bool_(),
    }
)
_POSITION_BITS = 24
_WINDOWS_PER_CHUNK = 2**15
# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_kmers: int
) -> pa.Array:
    """Group the windows of the texts delimited by ``offsets`` into runs that share an anchor.

    A run covers ``length`` bytes from ``offset``, stays within one text and has at most
    ``window_size`` windows. It can contain duplicate windows only if its anchor ``recurs`` in it.
    """
    runs = [pa.array([], _RUN_TYPE)]
    for chunk_offset, chunk in _iter_chunks(data, window_size):
        anchors, positions = _window_anchors(chunk, window_size, num_kmers)
        valid_starts = np.clip(offsets[:-1] - chunk_offset, 0, len(anchors))
        valid_stops = np.clip(
            offsets[1:] - chunk_offset - window_size + 1, valid_starts, len(anchors)
        )
        boundaries = np.unique(
            np.concatenate(
                [np.flatnonzero(run_start_mask(anchors)), valid_starts, valid_stops]
            )
        )
        starts = boundaries[:-1]
        window_counts = np.diff(boundaries)
        is_within_text = (
            starts < valid_stops[np.searchsorted(valid_starts, starts, "right") - 1]
        )
        starts, window_counts = _split_long_runs(
            starts[is_within_text], window_counts[is_within_text], window_size
        )
        columns = (
            anchors[starts],
            (chunk_offset + starts).astype(np.int32),
            (window_counts + window_size - 1).astype(np.int32),
            positions[starts] != positions[starts + window_counts - 1],
        )
        runs.append(pa.StructArray.from_arrays(columns, fields=list(_RUN_TYPE)))
    return pa.concat_arrays(runs)


def find_anchor_positions(
    data: np.ndarray, window_size: int, num_kmers: int
) -> np.ndarray:
    """Return the start offset of the anchor for each window in ``data``."""
    chunks = _iter_chunks(data, window_size)
    positions = [
        chunk_offset + _window_anchors(chunk, window_size, num_kmers)[1]
        for chunk_offset, chunk in chunks
    ]
    return np.concatenate(positions)


def _iter_chunks(
    data: np.ndarray, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        yield offset, data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1]


def _window_anchors(
    data: np.ndarray, window_size: int, num_kmers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor, breaking ties by leftmost position."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(window_size - num_kmers + 1):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        hashes = mixed + hashes[step:]
    hashes *= _HASH_MULTIPLIER
    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(num_kmers):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    positions = min_keys.view(np.int64) & 2**_POSITION_BITS - 1
    return hashes.view(np.int64)[positions], positions


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a sliding window from 1 to ``width`` by repeated doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _split_long_runs(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs longer than ``max_length``, since periodic text keeps one anchor throughout."""
    part_counts = -(-lengths // max_length)
    part_offsets = max_length * concat_ranges(np.zeros_like(part_counts), part_counts)
    return np.repeat(starts, part_counts) + part_offsets, np.minimum(
        np.repeat(lengths, part_counts) - part_offsets, max_length
    )

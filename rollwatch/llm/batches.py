"""Helpers for running NumPy code on size-bounded slices of Arrow batches in Spark tasks."""

import struct
from collections.abc import Buffer, Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollwatch.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

# Fixed per-row overhead, so that slices of empty texts are also bounded in size.
_ROW_BYTES = 64
_COUNT_AND_WIDTH = struct.Struct("<IB")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_slices(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``; an oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch[start:stop]
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return tokens.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Bit-pack non-negative integers at the bit width of the largest value.

    The output is a header followed by byte planes, then bit planes for the remaining bits.
    """
    bit_width = int(numbers.max(initial=0)).bit_length()
    itemsize = 4 if bit_width <= 32 else 8
    planes = (
        np.ascontiguousarray(numbers, f"<u{itemsize}")
        .view(np.uint8)
        .reshape(-1, itemsize)
        .T
    )
    parts = [np.ascontiguousarray(plane) for plane in planes[: -(-bit_width // 8)]]
    if bit_width % 8:
        parts[-1:] = [np.packbits(parts[-1] & 1 << bit) for bit in range(bit_width % 8)]
    return b"".join([_COUNT_AND_WIDTH.pack(len(numbers), bit_width), *parts])


def unpack_numbers(packed: Buffer, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of ``pack_numbers``. ``dtype`` must be wide enough to hold the values."""
    count, bit_width = _COUNT_AND_WIDTH.unpack_from(packed)
    data = np.frombuffer(packed, np.uint8)[_COUNT_AND_WIDTH.size :]
    full_bytes = bit_width // 8
    numbers = np.zeros(count, np.dtype(dtype).newbyteorder("<"))
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    for byte_index in range(full_bytes):
        planes[byte_index] = data[byte_index * count : (byte_index + 1) * count]
    if bit_width % 8:
        bit_planes = enumerate(data[full_bytes * count :].reshape(bit_width % 8, -1))
        planes[full_bytes] = sum(
            np.unpackbits(plane, count=count) << bit for bit, plane in bit_planes
        )
    return numbers

"""Split texts into similarly sized *shards*, each dictionary-encoded with its own vocabulary.

A row's hash determines its shard and its position in that shard, and the corpus size determines the
number of shards. Sharding is therefore independent of input partitioning and order. A shard (the
``lot`` column) is stored as a few *chunks* (the ``piece`` column) of complete texts, with each text
terminated by code 0.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64, zeroifnull

from rollwatch.llm.batches import (
    Batches,
    list_array,
    map_batches,
    pack_numbers,
    split_words,
    text_slices,
    unpack_numbers,
)
from rollwatch.llm.log_bilinear import END_TOKEN
from rollwatch.llm.numbering import ROW_OFFSET_BITS
from rollwatch.sources.workspace import MaterializedTable, materialize

_SLICE_BYTES = 2**23
_LABEL_BYTES = 16
_SHARDS_SCHEMA = (
    "lot long, piece long, doc_ids array<long>, held_out array<boolean>, codes binary, "
    "words array<struct<code: int, word: string, uses: int>>"
)

Message = dict[str, pa.Scalar]


def shard_texts(texts: DataFrame, shard_bytes: int) -> MaterializedTable:
    """Shard rows of ``doc_id``, ``text`` and ``held_out``, and materialize one row per chunk.

    Each chunk also stores part of its shard's vocabulary in ``words``, with training counts in
    ``uses``. A shard skewed by many duplicates of one row overflows into additional shards.
    """
    (total_bytes,) = texts.agg(
        zeroifnull(F.sum(octet_length("text") + _LABEL_BYTES))
    ).first()
    n_shards = max(1, math.ceil(total_bytes / shard_bytes))
    partitioned = (
        texts.withColumn("chance", xxhash64(*texts.columns))
        .repartitionById(n_shards, pmod("chance", n_shards).cast("int"))
        .sortWithinPartitions("chance")
    )
    return materialize(
        map_batches(
            partitioned,
            partial(_dictionary_encode_shards, 1.25 * shard_bytes),
            _SHARDS_SCHEMA,
        ),
        "lots",
    )


def training_codes(codes: np.ndarray, held_out: pa.Array) -> np.ndarray:
    """Return a chunk's codes, excluding those of held-out texts."""
    lengths = np.diff(np.flatnonzero(codes == END_TOKEN), prepend=-1)
    return codes[np.repeat(~held_out.to_numpy(zero_copy_only=False), lengths)]


def group_messages(
    batches: Batches, *keys: str
) -> Iterator[tuple[list[int], Iterator[Message]]]:
    """Lazily group consecutive rows by ``keys``."""
    rows = (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    return groupby(rows, lambda row: [row[key].as_py() for key in keys])


def build_message(**values: int | bytes | np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch.

    NumPy arrays of non-negative integers are packed into binary, and Arrow arrays become lists.
    """

    def to_column(value: int | bytes | np.ndarray | pa.Array) -> list | pa.Array:
        if isinstance(value, pa.Array):
            return list_array(value, [0, len(value)])
        return [pack_numbers(value) if isinstance(value, np.ndarray) else value]

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def unpack_field(row: Message, name: str) -> np.ndarray:
    """Unpack the integer array that ``build_message`` stored in field ``name``."""
    return unpack_numbers(row[name].as_buffer())


class _EncodedChunk(NamedTuple):
    """A chunk of texts, stored as packed ``codes`` into the chunk-local dictionary ``words``."""

    labels: pa.RecordBatch
    words: pa.Array
    codes: bytes
    offsets: np.ndarray


def _dictionary_encode_shards(max_bytes: float, batches: Batches) -> Batches:
    shard_id = TaskContext.get().partitionId() << ROW_OFFSET_BITS
    chunks = []
    buffered_bytes = 0
    for rows in text_slices(batches, _SLICE_BYTES):
        words, offsets = split_words(pc.ascii_lower(rows["text"]))
        # Copy the labels, because a view would keep the whole batch's texts in memory.
        labels = rows.select(["doc_id", "held_out"]).take(np.arange(len(rows)))
        encoded = words.dictionary_encode()
        codes = pack_numbers(encoded.indices.to_numpy())
        chunks.append(_EncodedChunk(labels, encoded.dictionary, codes, offsets))
        buffered_bytes += pc.sum(
            pc.binary_length(rows["text"])
        ).as_py() + _LABEL_BYTES * len(rows)
        if buffered_bytes >= max_bytes:
            yield from _dictionary_encode_shard(shard_id, chunks)
            shard_id, buffered_bytes = shard_id + 1, 0
    if chunks:
        yield from _dictionary_encode_shard(shard_id, chunks)
    pa.default_memory_pool().release_unused()


def _dictionary_encode_shard(shard_id: int, chunks: list[_EncodedChunk]) -> Batches:
    """Re-encode ``chunks`` with a shard-wide dictionary, emptying the list in place.

    The end token is the empty word, which cannot occur in any text.
    """
    end_word = pa.array([""], chunks[0].words.type)
    merged = pa.chunked_array(
        [end_word, *(chunk.words for chunk in chunks)]
    ).dictionary_encode()
    dictionary = merged.chunks[-1].dictionary
    code_mapping = np.concatenate([chunk.indices for chunk in merged.chunks])[1:]
    pa.default_memory_pool().release_unused()
    train_counts = np.zeros(len(dictionary), np.int32)
    encoded_chunks = []
    while chunks:
        labels, words, local_codes, offsets = chunks.pop(0)
        codes = np.insert(
            code_mapping[unpack_numbers(local_codes)], offsets[1:], END_TOKEN
        )
        code_mapping = code_mapping[len(words) :]
        train_counts += np.bincount(
            training_codes(codes, labels["held_out"]), minlength=len(train_counts)
        )
        encoded_chunks.append(
            {"doc_ids": labels[0], "held_out": labels[1], "codes": pack_numbers(codes)}
        )
    all_codes = np.arange(len(train_counts), dtype=np.int32)
    entries = pa.StructArray.from_arrays(
        [all_codes, dictionary, train_counts], ["code", "word", "uses"]
    )
    for chunk_id, entry_indices in enumerate(
        np.array_split(all_codes, len(encoded_chunks))
    ):
        yield build_message(
            lot=shard_id,
            piece=chunk_id,
            **encoded_chunks[chunk_id],
            words=entries.take(entry_indices)
        )

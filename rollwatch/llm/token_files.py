"""Read and write token ids as compressed, byte- or bit-shuffled binary shards.

Each shard is split into chunks with a fixed number of 32-bit ids. A chunk is transposed into
byte or bit planes, and each plane is one zstandard frame. High-order planes are nearly constant
and compress to almost nothing, and each of the others gets its own entropy coding.

A token folder contains ``shards/<task>-<number>.bin`` files of concatenated frames, and the Parquet
table ``index`` with one row per shard: its start offset in the global token stream, the byte offset
of every frame, and the id and length of every document. The index is written last, so a folder
without one is incomplete. Executors access the shards through ``pyarrow.fs``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from rollwatch.llm.batches import (
    Batches,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    text_slices,
)
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.vocabulary import broadcast_tokenizer
from rollwatch.llm.word_memo import library_encoder
from rollwatch.operators.offsets import with_start_offset
from rollwatch.session import get_shuffle_partitions
from rollwatch.sources.files import FileSystem, literal_path, make_unique_name
from rollwatch.sources.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2**23
_IDS_PER_READ = 2**20
_SHARD_INDEX_SCHEMA = (
    "task long, number long, file string, n_ids long, chunk_ids long, plane_bits long, "
    "frame_offsets array<long>, doc_ids array<long>, doc_lengths array<int>"
)

_EncodedBatch = tuple[pa.Array, pa.ListArray]
_get_cached_encoder = lru_cache(maxsize=1)(library_encoder)


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings: ids per chunk, bits per plane (8 or 1) and zstandard compression level.

    A shard holds whole documents, and is closed soon after it reaches ``shard_ids`` ids or
    ``shard_documents`` documents. Only its last chunk may be partial.
    """

    chunk_ids: int = 2**16
    plane_bits: int = 8
    level: int = 3
    shard_ids: int = 2**27
    shard_documents: int = 2**18


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new ``folder``.

    Documents are sorted by ascending ``doc_id`` with nulls last, and ties are broken by a hash of the
    text. A null or empty text is written as just ``eos_id``, and duplicate rows are all written.
    A shard is renamed to its final name only when complete, so tasks are safe to retry.

    Long texts are not truncated, but tokenizing a single multi-megabyte word takes about a hundred
    times its size in memory. Empty input produces an empty index, and other columns are ignored
    regardless of name.
    """
    spark = documents.sparkSession
    filesystem = FileSystem(spark, folder)
    if layout.plane_bits not in (1, 8):
        raise ValueError("A plane is either 1 bit or 8 bits of every id")
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    # Use the source partition as the last sort key so heavily duplicated rows can spread across tasks.
    texts = select_id_and_text(documents, spark_partition_id().alias("origin"))
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    partitioned = texts.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys)
    batch_fn = partial(
        _write_shards, filesystem.absolute(folder), tokenizer_broadcast, eos_id, layout
    )
    shards = materialize(
        map_batches(sorted_texts, batch_fn, _SHARD_INDEX_SCHEMA), "shards"
    ).frame
    shard_offsets = with_start_offset(
        shards.select("task", "number", "n_ids"), "n_ids", [], "task", ["number"]
    )
    shards.join(shard_offsets.drop("n_ids"), ["task", "number"]).write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document.

    With ``start`` and ``stop``, only documents that begin in that range of the token stream are
    returned, and only the chunks that contain them are read.
    """
    index = spark.read.parquet(f"{literal_path(folder)}/index")
    shards = index.filter((col("start") < stop) & (col("start") + col("n_ids") > start))
    batch_fn = partial(
        _read_shards, FileSystem(spark, folder).absolute(folder), start, stop
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    partition_id = (col("task") + col("number")).cast("int")
    return map_batches(
        shards.repartitionById(get_shuffle_partitions(spark), partition_id),
        batch_fn,
        schema,
    )


def split_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Split ids into one row of bytes per plane, lowest first. Bit planes are packed LSB first."""
    planes = (
        ids.astype(_TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, _TOKEN_ID_DTYPE.itemsize)
        .T
    )
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=0, bitorder="little")
        planes = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(planes)


def join_planes(planes: np.ndarray, plane_bits: int, n_ids: int) -> np.ndarray:
    """Reassemble token ids from their planes; the inverse of ``split_planes``."""
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=n_ids, bitorder="little")
        planes = np.packbits(bits, axis=0, bitorder="little")
    return np.stack(planes, axis=1).view(_TOKEN_ID_DTYPE).ravel()


def _resolve_shard_dir(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = f"{folder}/shards".partition(":")
    # Hadoop paths leave spaces and other special characters unescaped, so percent-encode them.
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _write_shards(
    folder: str,
    tokenizer_broadcast: Broadcast,
    eos_id: int,
    layout: ShardLayout,
    batches: Batches,
) -> Batches:
    filesystem, shard_dir = _resolve_shard_dir(folder)
    filesystem.create_dir(shard_dir)
    encoder = _get_cached_encoder(tokenizer_broadcast.value)
    partition_id = TaskContext.get().partitionId()
    slices = text_slices(batches, min(_SLICE_BYTES, layout.shard_ids))
    encoded_batches = (
        (batch["doc_id"], encoder.encode(batch["text"])) for batch in slices
    )
    for shard_number, first_batch in enumerate(encoded_batches):
        name = f"{partition_id:06d}-{shard_number:04d}.bin"
        temp_path = f"{shard_dir}/{make_unique_name('_unfinished')}"
        with filesystem.open_output_stream(temp_path) as sink:
            index_entry = _write_shard(
                sink, chain([first_batch], encoded_batches), eos_id, layout
            )
        filesystem.move(temp_path, f"{shard_dir}/{name}")
        yield pa.record_batch(
            {
                "task": [partition_id],
                "number": [shard_number],
                "file": [name],
                **index_entry,
            }
        )


def _write_shard(
    sink: pa.NativeFile,
    encoded_batches: Iterable[_EncodedBatch],
    eos_id: int,
    layout: ShardLayout,
) -> dict:
    """Write documents until the shard is full, and return its index columns."""
    compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
    frame_sizes, doc_ids, doc_lengths = [], [], []

    def write_chunks(ids: np.ndarray) -> None:
        for chunk_start in range(0, len(ids), layout.chunk_ids):
            planes = split_planes(
                ids[chunk_start : chunk_start + layout.chunk_ids], layout.plane_bits
            )
            frame_sizes.extend(
                sink.write(compressor.compress(plane)) for plane in planes
            )

    buffered = np.empty(0, _TOKEN_ID_DTYPE)
    n_ids = 0
    n_documents = 0
    for batch_doc_ids, token_lists in encoded_batches:
        doc_ends = token_lists.offsets.to_numpy()[1:]
        ids = np.insert(
            token_lists.values.to_numpy().view(_TOKEN_ID_DTYPE), doc_ends, eos_id
        )
        # Copy the document ids, because a slice would keep the whole batch's texts in memory.
        doc_ids.append(pa.concat_arrays([batch_doc_ids]))
        doc_lengths.append(np.diff(doc_ends, prepend=0).astype(np.int32) + 1)
        buffered = np.concatenate([buffered, ids])
        full_chunks, buffered = np.split(
            buffered, [len(buffered) - len(buffered) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
        n_ids = n_ids + len(ids)
        n_documents = n_documents + len(batch_doc_ids)
        if n_ids >= layout.shard_ids or n_documents >= layout.shard_documents:
            break
    write_chunks(buffered)
    return {
        "n_ids": [n_ids],
        "chunk_ids": [layout.chunk_ids],
        "plane_bits": [layout.plane_bits],
        "frame_offsets": list_array(
            lengths_to_offsets(np.array(frame_sizes)), [0, len(frame_sizes) + 1]
        ),
        "doc_ids": list_array(pa.concat_arrays(doc_ids), [0, n_documents]),
        "doc_lengths": list_array(np.concatenate(doc_lengths), [0, n_documents]),
    }


def _read_shards(folder: str, start: int, stop: int, batches: Batches) -> Batches:
    filesystem, shard_dir = _resolve_shard_dir(folder)
    for shard in chain.from_iterable(batch.to_struct_array() for batch in batches):
        shard_start = shard["start"].as_py()
        doc_offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())
        doc_index, doc_stop = np.searchsorted(
            shard_start + doc_offsets[:-1], [start, stop]
        )
        with filesystem.open_input_file(
            f"{shard_dir}/{shard['file'].as_py()}"
        ) as source:
            while doc_index < doc_stop:
                batch_stop = min(
                    doc_stop,
                    np.searchsorted(
                        doc_offsets, doc_offsets[doc_index] + _IDS_PER_READ
                    ),
                )
                batch_offsets = doc_offsets[doc_index : batch_stop + 1]
                ids = _read_ids(source, shard, batch_offsets[0], batch_offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values[doc_index:batch_stop],
                        "start": shard_start + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": binary_array(
                            ids,
                            _TOKEN_ID_DTYPE.itemsize
                            * (batch_offsets - batch_offsets[0]),
                        ),
                    }
                )
                doc_index = batch_stop


def _read_ids(
    source: pa.NativeFile, shard: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    """Read a shard's token ids in ``[start, stop)``, decompressing only the chunks that contain them."""
    n_ids, chunk_size, plane_bits = (
        shard[name].as_py() for name in ("n_ids", "chunk_ids", "plane_bits")
    )
    frame_offsets = shard["frame_offsets"].values
    n_planes = 8 * _TOKEN_ID_DTYPE.itemsize // plane_bits
    chunks = []
    for chunk_index in range(start // chunk_size, (stop - 1) // chunk_size + 1):
        offsets = frame_offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ].to_numpy()
        frames = source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            zstandard.decompress(frames[a:b]) for a, b in pairwise(offsets - offsets[0])
        ]
        planes = np.frombuffer(b"".join(planes), np.uint8).reshape(n_planes, -1)
        chunks.append(
            join_planes(
                planes, plane_bits, min(chunk_size, n_ids - chunk_index * chunk_size)
            )
        )
    return np.concatenate(chunks)[start % chunk_size :][: stop - start]

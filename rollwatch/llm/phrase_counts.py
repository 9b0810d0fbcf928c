"""Exact counts of all frequent phrases in a corpus, using counting quotient filters.

1. Texts are split into bounded-size *shards*, each dictionary-encoded with its own vocabulary.
2. Words are counted per language and frequent ones are assigned ids; a phrase with any other word
   cannot be frequent. Each shard receives only the ids of its own words, avoiding a broadcast.
3. Each shard pre-aggregates its n-grams into filters, one per range of permuted keys, so it emits
   a single counter per phrase regardless of frequency.
4. The filters for each range are merged across shards. A large corpus has many ranges and takes
   several passes, each splitting the key ranges further and merging more shards. Every merge
   therefore handles about the same number of keys, regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollwatch.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    pack_numbers,
    text_slices,
    unpack_numbers,
)
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.numbering import (
    ROW_OFFSET_BITS,
    materialize_with_index,
    partition_and_offset,
)
from rollwatch.llm.quotient_filter import (
    KeyCounts,
    Permutation,
    QuotientFilter,
    count_keys,
    merge_filters,
    split_into_filters,
)
from rollwatch.sources.workspace import materialize

UNKNOWN_LANGUAGE = "und"
# Segment delimiters, which phrases never cross, and the remaining word delimiters.
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_LETTER, _BLANK, _PIECE_END = range(3)
_KIND_OF_BYTE = bytes(
    _PIECE_END if byte in _PIECE_ENDS else _BLANK if byte in _BLANKS else _LETTER
    for byte in range(256)
)
_SLICE_BYTES = 2**20

# Each row holds either a shard's full code sequence or one of its dictionary entries.
_ENCODED_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "codes": pa.binary(),
        "code": pa.int32(),
        "lang": pa.string(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)
_FILTERS_SCHEMA = pa.schema(
    dict.fromkeys(["order", "group", "prefix", "quotient_bits", "low_bits"], pa.int64())
    | dict.fromkeys(["occupied", "run_ends", "lows", "tails"], pa.binary())
    | {"counters": pa.list_(pa.binary())}
)


class ShardingConfig(NamedTuple):
    """Partitioning settings for phrase counting; they do not affect the results.

    A shard has about ``shard_words`` words, and a merge covers the n-grams of about ``merge_words``
    words. Each pass splits a key range on at most ``bits_per_pass`` additional bits.
    """

    shard_words: int = 5 * 2**19
    merge_words: int = 2**21
    bits_per_pass: int = 10


class PhraseCounts(NamedTuple):
    """Materialized word, phrase and total counts.

    ``words`` has ``lang``, ``word``, ``count`` and ``id`` for frequent words; ``phrases`` has ``ids``
    and ``count`` for frequent phrases; ``totals`` has ``lang`` and ``count`` over all words.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> PhraseCounts:
    """Count n-grams of 1 to ``max_words`` words seen at least ``min_count`` times in a language.

    ASCII letters are lowercased. Texts are split into segments on line breaks and ``.,;:!?``, then
    into words on spaces and tabs. Every occurrence within a segment counts, including overlaps.
    """
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = select_id_and_text(documents, lang.alias("lang")).drop("doc_id")
    encoded = map_batches(
        texts,
        lambda batches: _dictionary_encode_shards(batches, sharding),
        from_arrow_schema(_ENCODED_SHARD_SCHEMA),
    )
    encoded = materialize(encoded, "shards")
    local_words = encoded.frame.where(isnotnull("code"))
    total_count = F.sum("count").alias("count")
    counts = materialize(
        local_words.groupBy("lang", "word").agg(total_count), "word_counts"
    )
    totals = materialize(
        counts.frame.groupBy("lang").agg(total_count), "word_totals"
    ).frame
    words, n_ids = materialize_with_index(
        counts.frame.where(col("count") >= min_count), "id"
    )
    counts.discard()

    (n_words,) = totals.agg(zeroifnull(F.sum("count"))).first()
    range_bits = (max(n_words - 1, 0) // sharding.merge_words).bit_length()
    counter = _NgramCounter(max_words, max(n_ids - 1, 1).bit_length(), range_bits)
    id_mappings = local_words.join(words, ["lang", "word"]).select(
        "shard", "code", "id"
    )
    shards = encoded.frame.where(isnull("code")).select("shard", "codes")
    phrases = counter.frequent(shards, id_mappings, min_count, sharding.bits_per_pass)
    phrases = materialize(phrases, "phrase_counts").frame
    encoded.discard()
    return PhraseCounts(words, phrases, totals)


class _NgramCounter:
    """Builds and merges filters until each of the ``2**range_bits`` key ranges is fully merged.

    Shards start in ``2**range_bits`` groups. For each key bit that a pass splits on, the groups
    are merged pairwise.
    """

    def __init__(self, max_words: int, id_bits: int, range_bits: int):
        orders = range(2, max_words + 1)
        self._permutations = {order: Permutation(order, id_bits) for order in orders}
        self._range_bits = range_bits

    def frequent(
        self,
        shards: DataFrame,
        id_mappings: DataFrame,
        min_count: int,
        bits_per_pass: int,
    ) -> DataFrame:
        """Return ``ids`` and ``count`` for n-grams with a total count of at least ``min_count``."""
        n_passes = max(1, math.ceil(self._range_bits / bits_per_pass))
        first_depth, *depths = (
            self._range_bits * (i + 1) // n_passes for i in range(n_passes)
        )
        schema = from_arrow_schema(_FILTERS_SCHEMA)
        merge_keys = ("order", "prefix", "group")
        group = pmod(xxhash64("shard"), 2**self._range_bits)
        # Hash partitioning would cause skew, giving some tasks several shards and others none.
        partition_id = sum(partition_and_offset("shard")).cast("int")
        filters = (
            shards.unionByName(id_mappings, allowMissingColumns=True)
            .withColumn("task", partition_id)
            .repartitionById(max(1, shards.count()), "task")
            .withColumn("group", group)
            .groupBy("task", "shard")
            .applyInArrow(
                lambda shard_rows: self._count(shard_rows, first_depth), schema
            )
        )
        for depth in depths:
            filters = filters.groupBy(*merge_keys).applyInArrow(
                self._refiner(depth), schema
            )
        return filters.groupBy(*merge_keys).applyInArrow(
            lambda filter_rows: self._read_out(filter_rows, min_count),
            "ids array<long>, count long",
        )

    def _count(self, shard_rows: pa.Table, depth: int) -> pa.Table:
        shard = shard_rows.slice(
            pc.index(shard_rows["code"].is_null(), True).as_py(), 1
        )
        id_mapping = shard_rows.select(["code", "id"]).drop_null()
        flagged_codes = unpack_numbers(shard["codes"][0].as_buffer(), np.uint32)
        code_to_id = np.zeros((flagged_codes.max(initial=0) >> 1) + 1, np.uint32)
        has_id = np.zeros(len(code_to_id), bool)
        code_to_id[id_mapping["code"]], has_id[id_mapping["code"]] = (
            id_mapping["id"],
            True,
        )
        ids, is_valid = code_to_id[flagged_codes >> 1], has_id[flagged_codes >> 1]
        extends_ngram = is_valid & (flagged_codes & 1 == 0)
        tables = []
        for order, permutation in self._permutations.items():
            is_valid = is_valid[:-1] & extends_ngram[order - 1 :]
            keys = permutation.keys(
                [ids[i : i + len(is_valid)][is_valid] for i in range(order)]
            )
            tables.append(
                self._cut(count_keys(*keys), order, shard["group"][0].as_py(), depth)
            )
            del keys
        return pa.concat_tables(tables)

    def _refiner(self, depth: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_split(rows: pa.Table) -> pa.Table:
            return self._cut(
                _merge_filter_rows(rows),
                rows["order"][0].as_py(),
                rows["group"][0].as_py(),
                depth,
            )

        return merge_and_split

    def _cut(self, counts: KeyCounts, order: int, group: int, depth: int) -> pa.Table:
        group_keys = {"order": order, "group": group % 2 ** (self._range_bits - depth)}
        filters = split_into_filters(
            counts, self._permutations[order].head_bits - depth
        )
        return pa.Table.from_pylist(
            [group_keys | qf._asdict() for qf in filters], _FILTERS_SCHEMA
        )

    def _read_out(self, filter_rows: pa.Table, min_count: int) -> pa.Table:
        merged = _merge_filter_rows(filter_rows)
        order = filter_rows["order"][0].as_py()
        heads, tails, counts = (column[merged.counts >= min_count] for column in merged)
        ids = self._permutations[order].ngrams(heads, tails).ravel()
        phrases = list_array(ids, np.arange(0, len(ids) + 1, order))
        return pa.table({"ids": phrases, "count": counts})


def _merge_filter_rows(filter_rows: pa.Table) -> KeyCounts:
    rows = filter_rows.select(QuotientFilter._fields).to_pylist()
    return merge_filters(QuotientFilter(**row) for row in rows)


class _TokenizedTexts(NamedTuple):
    """A batch's words and segment-start flags, plus each text's language and word count."""

    words: pa.Array
    opens: np.ndarray
    langs: pa.Array
    sizes: np.ndarray


def _dictionary_encode_shards(batches: Batches, sharding: ShardingConfig) -> Batches:
    shard_id = TaskContext.get().partitionId() << ROW_OFFSET_BITS
    chunks = []
    size = 0
    for batch in text_slices(batches, _SLICE_BYTES):
        chunks.append(chunk := _tokenize(batch))
        # Also account for the memory used by empty texts and very long words.
        size += max(len(chunk.words), len(batch), batch.nbytes // 8)
        if size >= sharding.shard_words:
            yield from _dictionary_encode_shard(shard_id, chunks)
            shard_id, size = shard_id + 1, 0
    if chunks:
        yield from _dictionary_encode_shard(shard_id, chunks)
    pa.default_memory_pool().release_unused()


def _tokenize(batch: pa.RecordBatch) -> _TokenizedTexts:
    data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
    data = np.insert(data, offsets, _PIECE_ENDS[0])
    byte_kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    is_letter = byte_kinds == _LETTER
    starts, stops = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_kinds == _PIECE_END))
    ] = True
    sizes = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    words = binary_array(data[is_letter], lengths_to_offsets(stops - starts))
    # Copy the language column; a view would keep the whole batch's texts in memory.
    return _TokenizedTexts(
        words, is_segment_start[:-1], batch["lang"].take(np.arange(len(batch))), sizes
    )


def _dictionary_encode_shard(
    shard_id: int, chunks: list[_TokenizedTexts]
) -> Iterator[pa.RecordBatch]:
    """Encode and clear ``chunks``. Each word is stored as ``code << 1 | is_segment_start``."""
    vocab, word_codes = _dictionary_encode([chunk.words for chunk in chunks])
    langs, lang_codes = _dictionary_encode([chunk.langs for chunk in chunks])
    is_segment_start, sizes = map(
        np.concatenate, zip(*((chunk.opens, chunk.sizes) for chunk in chunks))
    )
    chunks.clear()
    pairs, codes = _dictionary_encode(
        [np.repeat(lang_codes.astype(np.int64) << 32, sizes) | word_codes]
    )
    pairs = pairs.to_numpy()
    flagged_codes = pack_numbers(codes.view(np.uint32) << 1 | is_segment_start)
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard_id, "codes": flagged_codes}], _ENCODED_SHARD_SCHEMA
    )
    entries = {
        "shard": np.full(len(pairs), shard_id),
        "codes": pa.nulls(len(pairs), pa.binary()),
        "code": np.arange(len(pairs), dtype=np.int32),
        "lang": langs.take(pairs >> 32),
        "word": vocab.take(pairs & 2**32 - 1),
        "count": np.bincount(codes, minlength=len(pairs)),
    }
    yield pa.record_batch(entries).cast(_ENCODED_SHARD_SCHEMA)


def _dictionary_encode(chunks: list) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values across all chunks and each input value's dictionary index."""
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()

"""Near-duplicate detection using SimHash with pigeonhole blocking.

If the 64 bits are split into d + 2 blocks, two fingerprints within Hamming distance d match on
at least two blocks (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling",
2007). Distinct fingerprints are self-joined on every pair of blocks, then filtered by distance.
Oversized buckets are first split recursively on their remaining bits in the same way, which
avoids pairwise comparison of large groups without missing any match.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from rollwatch.llm.batches import Batches, map_batches
from rollwatch.llm.documents import (
    first_row_per_group,
    row_key,
    text_hash,
    row_struct,
    text_or_empty,
)
from rollwatch.operators.bloom import split_by_bloom_filter
from rollwatch.operators.components import connected_components
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BITS = 64
_ALL_BITS = -1
_SEED = 42
# Chunks of this size have few enough shingles that the per-bit counts fit in 16 bits.
_BYTES_AT_ONCE = 2**16
_WORD_END = re.compile(rb"\s|\Z")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its
    ids are null. Only A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    Null texts and texts without words get fingerprint zero, which is matched like any other.
    Long texts are not truncated, and tied bits resolve to 0. Duplicate rows are preserved, empty
    input gives empty output, and extra columns are ignored regardless of their names.
    """
    labeled_df = _with_representatives(documents, shingle_words, max_distance)
    return labeled_df.select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns.

    Components are the same as in ``find_near_duplicates``. Ties on id are broken by text hash, and
    duplicate rows are kept once. Empty input gives empty output, and extra columns may have any
    name. Texts without duplicates skip the shuffle, provided that a Bloom filter of the other
    texts is small enough to broadcast.
    """
    matched_df = _with_representatives(documents, shingle_words, max_distance).filter(
        ~col("is_alone")
    )
    grouped_df = materialize(matched_df, "grouped_rows").frame
    drop_keys_df = (
        grouped_df.filter(col("key") != col("leader")).select("key").distinct()
    )
    # Cast the key to the exact stored type so the join can reuse the window's shuffle.
    key = row_key().cast(drop_keys_df.schema["key"].dataType).alias("key")
    keyed_df = documents.select(row_struct(), key, text_hash())
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df, grouped_df.select("key.text_hash"), "text_hash"
    )
    deduped_df = first_row_per_group(candidates_df, "key", isnull("row.text"))
    deduped_df = deduped_df.join(drop_keys_df, "key", "left_anti")
    return deduped_df.select("row").union(unique_df.select("row")).select("row.*")


def find_close_pairs(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance``.

    Buckets with more than ``bucket_size`` fingerprints are split before the self-join. This
    threshold does not affect the result.
    """
    if not 0 <= max_distance <= _BITS - 2:
        raise ValueError(
            f"Fingerprints of {_BITS} bits cannot link at a distance {max_distance}"
        )
    bucket_cols = ["free", "fixed"]
    # A bucket with fewer free bits than blocks cannot be split, but that also bounds its size.
    can_split = bit_count("free") >= max_distance + 2
    is_oversized = ((col("count") > bucket_size) & can_split).alias("crowded")
    pending_df = fingerprints_df.select(
        "fingerprint", lit(_ALL_BITS).cast("long").alias("free")
    )
    small_bucket_dfs, masks = [], [_ALL_BITS]
    while masks:
        bucketed = materialize(
            _refine_buckets(pending_df, masks, max_distance), "simhash_blocks"
        )
        collisions_df = (
            bucketed.frame.groupBy(*bucket_cols).count().filter(col("count") > 1)
        )
        members_df = lookup_join(
            bucketed.frame,
            collisions_df.select(*bucket_cols, is_oversized),
            bucket_cols,
        )
        members_df = materialize(members_df, "simhash_buckets").frame
        bucketed.discard()
        small_bucket_dfs.append(members_df.filter(~col("crowded")))
        pending_df = members_df.filter("crowded")
        masks = [mask for (mask,) in pending_df.select("free").distinct().collect()]
    members_df = reduce(DataFrame.union, small_bucket_dfs)
    left_df, right_df = (
        members_df.select(*bucket_cols, col("fingerprint").alias(name)) for name in "ab"
    )
    a, b = col("a"), col("b")
    is_close = (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    return left_df.join(right_df, bucket_cols).filter(is_close).select(a, b).distinct()


def _refine_buckets(
    members_df: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per choice of ``free`` blocks that may differ.

    The mask lookup table depends only on the distance: 6, 36 and 216 rows for a distance of 2.
    """
    mask_pairs = [
        (mask, submask)
        for mask in masks
        for submask in _refine_mask(mask, max_distance)
    ]
    mask_table = pa.table(list(np.array(mask_pairs, np.int64).T), ["free", "finer"])
    refined_df = members_df.join(
        broadcast(members_df.sparkSession.createDataFrame(mask_table)), "free"
    )
    fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("finer"))
    return refined_df.select(
        "fingerprint", col("finer").alias("free"), fixed_bits.alias("fixed")
    )


def _refine_mask(mask: int, max_distance: int) -> Iterator[int]:
    bits = np.int64(1) << np.arange(_BITS)
    blocks = np.array_split(bits[bits & mask != 0], max_distance + 2)
    return map(sum, combinations([int(block.sum()) for block in blocks], max_distance))


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``is_alone`` and ``leader`` (the representative's key)."""
    texts_df = documents.select(row_key(), text_or_empty().cast("binary").alias("text"))
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, fingerprint long"
    df = map_batches(texts_df, partial(_fingerprint_batches, shingle_words), schema)
    df = materialize(df, "fingerprints").frame
    distinct_df = df.groupBy("fingerprint").agg(
        _first("key"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "fingerprint_classes").frame
    components_df = connected_components(find_close_pairs(distinct_df, max_distance))
    joined_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    grouped_df = joined_df.filter(isnotnull("component") | (col("copies") > 1))
    grouped_df = grouped_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    grouped_df = materialize(grouped_df, "fingerprint_groups").frame
    representatives_df = grouped_df.groupBy("component").agg(_first("leader"))
    lookup_df = lookup_join(
        grouped_df.select("fingerprint", "component"), representatives_df, ["component"]
    )
    df = lookup_join(df, lookup_df.drop("component"), ["fingerprint"], "left")
    return df.withColumns(
        {"is_alone": isnull("leader"), "leader": coalesce("leader", "key")}
    )


def _first(key: str) -> Column:
    return min_by(key, struct(isnull(f"{key}.doc_id"), key)).alias("leader")


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            _fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in chunks to avoid holding a long text's full word list in memory."""
    words, stop, is_short = [], 0, True
    while stop < len(text):
        start = stop
        stop = _WORD_END.search(text, stop + _BYTES_AT_ONCE).end()
        # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]

"""Exact substring deduplication using sparse suffix arrays built per bucket.

A *window* is any substring of ``min_bytes`` bytes. Equal windows have the same anchor at the same
offset from their start. It is therefore enough to sort the suffixes that start at anchors and the
reversed prefixes that end there (Ayad, Loukides and Pissis, "Text indexing for long patterns:
anchors are all you need", 2023), and each anchor can be processed independently:

1. Store the texts in compressed packs, along with their runs of windows that share an anchor.
2. Count the anchors, and fetch the bytes of a run only if it could contain a duplicate.
3. Sort each bucket with the deep-shallow method. Only this step decides what is a duplicate.
4. Split skewed buckets and sort each part separately. Each part forwards one copy of each window
   to another pass, whose longer anchors are more selective. Eventually a window is its own anchor.
5. Join the duplicate spans back to their packs, then merge and remove them.

Two window lengths share the first sort, in which a longer window uses the anchor of its prefix.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    xxhash64,
)

from rollwatch.llm.anchors import find_anchor_positions, find_anchored_runs
from rollwatch.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_slices,
)
from rollwatch.llm.documents import text_or_empty
from rollwatch.llm.session import moved_to, create_isolated_session
from rollwatch.llm.suffix_sort import sort_suffixes
from rollwatch.operators.joins import lookup_join, repartition_for_fanout
from rollwatch.sources.workspace import materialize

# Each text in a pack is a document, or a document fragment at offset ``start`` of source pack ``home``.
_PACKS_SCHEMA = (
    "pack long, data binary, "
    "texts array<struct<doc_id long, home long, start long, length long>>, "
    "runs array<struct<anchor long, offset int, length int, recurs boolean>>"
)
_RUNS_SCHEMA = (
    "bucket long, n_runs long, home long, start long, length int, text binary"
)
# A row is a duplicate span if ``text`` is null, otherwise a fragment to check in another pass.
_MATCHES_SCHEMA = "window long, home long, start long, stop long, text binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary, "
    "n_passage_bytes long"
)

_PACK_BYTES = 2**18
_SORT_BATCH_BYTES = 2**20
_RUNS_PER_BATCH = 4096
_ANCHORS_PER_WINDOW = 6
_REACH_DIVISOR = 8


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    bucket_size: int = 256,
    passage_bytes: int = 0,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and ``stop``
    byte offsets) and ``kept`` (the remaining bytes) for each row. A span boundary may fall inside a
    character. ``n_passage_bytes`` counts the bytes that would be removed at the lower threshold
    ``passage_bytes``, which defaults to ``min_bytes``.

    Texts are compared as UTF-8, null is treated as empty, and long texts are not truncated. All
    occurrences are removed, including overlapping ones in the same text, so no tie-breaking is
    needed. Duplicate rows count as repeated text. Matches never cross documents, and texts shorter
    than ``min_bytes`` are unchanged. Empty input returns no rows, and other columns are ignored
    regardless of name. ``bucket_size`` is the approximate maximum number of runs sorted together;
    it does not affect the result.
    """
    windows = sorted({passage_bytes or min_bytes, min_bytes})
    if windows[0] < 1 or windows[-1] > min_bytes or bucket_size < 2:
        raise ValueError(
            "Lengths must lie between 1 and min_bytes, and a bucket hold two runs"
        )
    reach = windows[0] - windows[0] // _ANCHORS_PER_WINDOW
    spark = documents.sparkSession
    text = text_or_empty().cast("binary").alias("text")
    texts = moved_to(
        create_isolated_session(spark),
        documents.select(col("doc_id").cast("long"), text),
    )
    packs = _materialize_packs(texts, windows[0], reach)
    spans = reduce(
        DataFrame.union, _find_repeated_spans(packs, windows, reach, bucket_size)
    )
    by_pack = spans.groupBy(col("home").alias("pack"))
    pack_spans = by_pack.agg(
        collect_list(struct("window", "start", "stop")).alias("spans")
    )
    packs_with_spans = moved_to(
        spark, packs.drop("runs").join(pack_spans, "pack", "left")
    )
    return map_batches(
        packs_with_spans, partial(_remove_spans, windows), _RESULT_SCHEMA
    )


def _find_repeated_spans(
    packs: DataFrame, windows: Sequence[int], reach: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans from this pass and any further passes each window length needs.

    ``packs`` must be anchored for ``windows[0]``, the shortest length.
    """
    runs = repartition_for_fanout(
        _find_shared_runs(packs, bucket_size, windows[-1] - windows[0]), "bucket"
    )
    # Batch similarly sized buckets together, because the largest determines a batch's sort time.
    runs = runs.sortWithinPartitions("n_runs", "bucket")
    batch_fn = partial(_find_repeats, windows, reach, bucket_size)
    matches = materialize(map_batches(runs, batch_fn, _MATCHES_SCHEMA), "repeats").frame
    yield matches.filter(isnull("text"))
    reach = max(1, reach // _REACH_DIVISOR)
    for window in windows:
        fragments = matches.filter(isnotnull("text") & (col("window") == window))
        if not fragments.isEmpty():
            yield from _find_repeated_spans(
                _materialize_packs(fragments, window, reach),
                [window],
                reach,
                bucket_size,
            )


def _materialize_packs(texts: DataFrame, window: int, reach: int) -> DataFrame:
    return materialize(
        map_batches(texts, partial(_pack_batches, window, reach), _PACKS_SCHEMA),
        "packs",
    ).frame


def _pack_batches(window: int, reach: int, batches: Batches) -> Batches:
    pack_ids = count(TaskContext.get().partitionId() << 32)
    for pack_id, batch in zip(pack_ids, text_slices(batches, _PACK_BYTES)):
        data, offsets = flatten_bytes(batch["text"])
        if "doc_id" in batch.column_names:
            source_columns = batch["doc_id"], np.full(len(batch), pack_id), offsets[:-1]
        else:
            source_columns = (
                pa.nulls(len(batch), pa.int64()),
                batch["home"],
                batch["start"],
            )
        texts = pa.StructArray.from_arrays(
            [*source_columns, np.diff(offsets)], ["doc_id", "home", "start", "length"]
        )
        runs = find_anchored_runs(data, offsets, window, reach)
        yield pa.record_batch(
            {
                "pack": [pack_id],
                "data": [zstandard.compress(data)],
                "texts": list_array(texts, [0, len(texts)]),
                "runs": list_array(runs, [0, len(runs)]),
            }
        )


def _unpack_batches(batches: Batches, column: str) -> Iterator[tuple]:
    """Yield each pack's decompressed bytes, text metadata, text offsets and joined ``column`` list."""
    for batch in batches:
        for data, texts, joined in zip(batch["data"], batch["texts"], batch[column]):
            data = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
            offsets = lengths_to_offsets(texts.values.field("length").to_numpy())
            yield data, texts.values, offsets, joined.values


def _find_shared_runs(
    packs: DataFrame, bucket_size: int, lookahead_bytes: int
) -> DataFrame:
    """Return all runs whose anchor occurs more than once, each assigned to a bucket.

    A run's ``text`` extends up to ``lookahead_bytes`` past its ``length``, as far as the source allows.
    """
    runs = packs.select("pack", inline("runs"))
    anchor_stats = runs.groupBy("anchor").agg(
        F.count("*").alias("n_runs"), bool_or("recurs").alias("recurs")
    )
    shared_anchors = anchor_stats.filter((col("n_runs") > 1) | col("recurs")).drop(
        "recurs"
    )
    salt = pmod(xxhash64("pack", "offset"), ceil(col("n_runs") / bucket_size))
    request = struct(
        xxhash64("anchor", salt).alias("bucket"), "n_runs", "offset", "length"
    )
    by_pack = lookup_join(runs, shared_anchors, ["anchor"]).groupBy("pack")
    requests = by_pack.agg(collect_list(request).alias("wanted"))
    batch_fn = partial(_fetch_runs, lookahead_bytes)
    return map_batches(
        packs.drop("runs").join(requests, "pack"), batch_fn, _RUNS_SCHEMA
    )


def _fetch_runs(lookahead_bytes: int, batches: Batches) -> Batches:
    for data, texts, offsets, requests in _unpack_batches(batches, "wanted"):
        source_packs = texts.field("home").to_numpy()
        starts = texts.field("start").to_numpy()
        for batch_start in range(0, len(requests), _RUNS_PER_BATCH):
            request_batch = requests[batch_start : batch_start + _RUNS_PER_BATCH]
            bucket, n_runs, offset, length = (
                field.to_numpy() for field in request_batch.flatten()
            )
            text_index = np.searchsorted(offsets, offset, "right") - 1
            fetch_length = np.minimum(
                length + lookahead_bytes, offsets[text_index + 1] - offset
            )
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "n_runs": n_runs,
                    "home": source_packs[text_index],
                    "start": starts[text_index] + offset - offsets[text_index],
                    "length": length,
                    "text": _substrings(data, offset, fetch_length),
                }
            )


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view, stops = memoryview(data), starts + lengths
    parts = [view[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    return binary_array(b"".join(parts), lengths_to_offsets(lengths))


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup sorted rows into small batches that end on bucket boundaries."""
    buffered = None
    for batch in text_slices(batches, _SORT_BATCH_BYTES):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_bucket_start = np.flatnonzero(
            run_start_mask(buffered["bucket"].to_numpy())
        )[-1]
        if last_bucket_start:
            yield buffered[:last_bucket_start]
            buffered = buffered[last_bucket_start:]
    if buffered is not None:
        yield buffered


def _find_repeats(
    windows: Sequence[int], reach: int, bucket_size: int, batches: Batches
) -> Batches:
    for runs in _rebatch_by_bucket(batches):
        in_split_bucket = runs["n_runs"].to_numpy() > bucket_size
        for window, (has_duplicate, is_first) in zip(
            windows, _compare_windows(runs, windows, reach)
        ):
            yield _build_match_batch(runs, has_duplicate, window, with_text=False)
            if in_split_bucket.any():
                is_first &= np.repeat(in_split_bucket, pc.binary_length(runs["text"]))
                yield _build_match_batch(runs, is_first, window, with_text=True)


def _compare_windows(
    runs: pa.RecordBatch, windows: Sequence[int], reach: int
) -> np.ndarray:
    """Return duplicate and first-occurrence masks over window start offsets, for each window length.

    Two windows with the same anchor offset are equal if both the suffixes and the reversed prefixes
    at their anchors fall in the same longest common prefix (LCP) interval of sufficient depth.
    """
    data, offsets = flatten_bytes(runs["text"])
    starts = concat_ranges(offsets[:-1], runs["length"].to_numpy() - windows[0] + 1)
    anchors = find_anchor_positions(data, windows[0], reach)[starts]
    (first_window,) = np.nonzero(run_start_mask(anchors))
    anchors = anchors[first_window]
    last_window = np.append(first_window[1:], len(starts)) - 1
    min_offset = anchors - starts[last_window]
    max_offset = anchors - starts[first_window]
    run_index = np.searchsorted(offsets, anchors, "right") - 1
    buckets = np.cumsum(run_start_mask(runs["bucket"].to_numpy()))[run_index]
    suffix_order, suffix_lcp = sort_suffixes(data, anchors, buckets, windows[-1])
    prefix_order, prefix_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, buckets, reach
    )
    suffix_rank = np.argsort(suffix_order)
    prefix_rank = np.argsort(prefix_order)
    remaining_bytes = offsets[run_index + 1] - anchors
    masks = np.zeros((len(windows), 2, len(data)), bool)
    for anchor_offset in range(reach):
        (candidates,) = np.nonzero(
            (min_offset <= anchor_offset) & (anchor_offset <= max_offset)
        )
        prefix_interval = np.cumsum(prefix_lcp < anchor_offset)
        for window, (has_duplicate, is_first) in zip(windows, masks):
            candidates = candidates[
                remaining_bytes[candidates] >= window - anchor_offset
            ]
            suffix_interval = np.cumsum(suffix_lcp < window - anchor_offset)[
                suffix_rank[candidates]
            ]
            groups = np.unique_all(
                prefix_interval[prefix_rank[candidates]] * len(anchors)
                + suffix_interval
            )
            starts = anchors[candidates] - anchor_offset
            has_duplicate[starts] = groups.counts[groups.inverse_indices] > 1
            is_first[starts[groups.indices]] = True
    return masks


def _build_match_batch(
    runs: pa.RecordBatch, start_mask: np.ndarray, window: int, with_text: bool
) -> pa.RecordBatch:
    """Build one row per span of consecutive windows whose start offsets are set in ``start_mask``."""
    data, offsets = flatten_bytes(runs["text"])
    is_continuation = start_mask & np.roll(start_mask, 1)
    is_continuation[offsets[:-1]] = False
    span_starts = np.flatnonzero(start_mask & ~is_continuation)
    lengths = (
        np.flatnonzero(start_mask & ~np.roll(is_continuation, -1))
        - span_starts
        + window
    )
    run_index = np.searchsorted(offsets, span_starts, "right") - 1
    start = runs["start"].to_numpy()[run_index] + span_starts - offsets[run_index]
    text = (
        _substrings(data, span_starts, lengths)
        if with_text
        else pa.nulls(len(run_index), pa.binary())
    )
    span = {
        "home": runs["home"].take(run_index),
        "start": start,
        "stop": start + lengths,
    }
    return pa.record_batch(
        {"window": np.full(len(run_index), window), **span, "text": text}
    )


def _remove_spans(windows: Sequence[int], batches: Batches) -> Batches:
    for data, texts, offsets, spans in _unpack_batches(batches, "spans"):
        coverage = {window: np.zeros(len(data), bool) for window in windows}
        if spans is not None:
            for window, start, stop in zip(
                *(field.to_pylist() for field in spans.flatten())
            ):
                coverage[window][start:stop] = True
        is_removed = coverage[windows[-1]]
        passage_positions = np.flatnonzero(coverage[windows[0]])
        bounds = np.union1d(np.flatnonzero(run_start_mask(is_removed)), offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        stops = bounds[1:][is_removed[bounds[:-1]]]
        first_span = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(first_span))
        merged_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        output_offsets = offsets - lengths_to_offsets(stops - starts)[first_span]
        yield pa.record_batch(
            {
                "doc_id": texts.field("doc_id"),
                "n_bytes": texts.field("length"),
                "spans": list_array(merged_spans, first_span),
                "kept": binary_array(data[~is_removed], output_offsets),
                "n_passage_bytes": np.diff(np.searchsorted(passage_positions, offsets)),
            }
        )

"""Detection of periodic repetition, which is common in generated and scraped text.

A *run* is a maximal periodic span of words, taken with its smallest period. A run of period q
matches itself at a shift of q words for a known minimum length. For each period it is therefore
enough to probe a grid of positions with that stride, giving about n log n candidates for a text
of n words. Each is extended in both directions with longest common extension (LCE) queries on
the text's recompression grammar. This needs no suffix array and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
)

from rollwatch.llm.batches import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    text_slices,
)
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.recompression import Grammar

_RUN_FIELDS = ["start", "length", "period"]
_RUNS_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, "
    "n_dropped long, collapsed string"
)
_SLICE_BYTES = 2**20
_CANDIDATES_AT_ONCE = 2**17


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_words`` words and ``min_repeats`` periods to be reported."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice")


def find_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and text with repetitions collapsed.

    A run has ``start`` (a 0-based word index), ``length`` and ``period``. Runs may overlap and are
    sorted by start, then period. A word is dropped if it lies in any run past that run's first
    period; ``n_dropped`` counts these words, and ``collapsed`` joins the rest with spaces.

    Words are split on ASCII whitespace and compared exactly. A null or blank text has no runs and
    collapses to ``''``. Long texts are searched in full, for every period, using about 100 bytes
    of memory per word. Duplicate rows and null ids each produce their own row, empty input gives
    empty output, and other columns are ignored regardless of name.
    """
    return map_batches(
        select_id_and_text(documents),
        partial(_find_runs_in_batches, thresholds),
        _RUNS_SCHEMA,
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize ``find_runs`` output as the longest run, counts, and digests of the runs and text.

    Ties are broken by smallest start, then smallest period. If there are no runs, ``start``,
    ``length``, ``period`` and ``exponent_milli`` (length / period, in thousandths) are null.
    """

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[name] for name in _RUN_FIELDS)), lit("\n"))

    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def _find_runs_in_batches(thresholds: RunThresholds, batches: Batches) -> Batches:
    for batch in text_slices(batches, _SLICE_BYTES):
        words, offsets = split_words(batch["text"])
        start, stop, period = find_runs_in_codes(
            words.dictionary_encode().indices.to_numpy(), offsets, thresholds
        )
        run_offsets = np.searchsorted(start, offsets)
        relative_start = start - np.repeat(offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [relative_start, stop - start, period], _RUN_FIELDS
        )
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        np.add.at(coverage_deltas, start + period, 1)
        np.add.at(coverage_deltas, stop, -1)
        keep_mask = coverage_deltas.cumsum(dtype=np.int32)[:-1] == 0
        n_dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        retained_words = list_array(words.filter(keep_mask), offsets - n_dropped_before)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": list_array(runs, run_offsets),
                "n_dropped": np.diff(n_dropped_before),
                "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
            }
        )


def find_runs_in_codes(
    codes: np.ndarray, offsets: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Return run starts, stops and periods, in order, for the texts delimited by ``offsets``."""
    # All texts share one grammar. Unique sentinels stop extensions at text boundaries.
    symbols = np.insert(codes + len(offsets), offsets, np.arange(len(offsets)))
    text_starts = offsets[:-1] + np.arange(1, len(offsets))
    grammar = Grammar(symbols)
    run_chunks = [np.empty((3, 0), np.int64)]
    for positions, periods, strides in _iter_candidates(
        symbols, text_starts, np.diff(offsets), thresholds
    ):
        left_lce = grammar.agreement_before(positions, positions + periods)
        right_lce = grammar.agreement_from(positions, positions + periods)
        # Report each run only from its first grid position to avoid duplicates.
        is_run = (left_lce + right_lce >= strides) & (left_lce < strides)
        run_chunks.append(
            np.stack([positions - left_lce, positions + periods + right_lce, periods])[
                :, is_run
            ]
        )
    runs = np.concatenate(run_chunks, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    # Deduplicate: multiples of the smallest period match the same span.
    runs = runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]
    runs[:2] -= np.searchsorted(text_starts, runs[0], "right")
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _iter_candidates(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    lengths: np.ndarray,
    thresholds: RunThresholds,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of grid positions, across all texts, whose symbol recurs one period later.

    Each position comes with its period and grid stride, the minimum self-match length of a run.
    """
    n_periods = lengths // thresholds.min_repeats
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    strides = (
        np.maximum(thresholds.min_words, thresholds.min_repeats * periods) - periods
    )
    n_positions = (np.repeat(lengths, n_periods) - periods) // strides
    origins = np.repeat(text_starts - 1, n_periods)
    (batch_starts,) = np.nonzero(
        run_start_mask(lengths_to_offsets(n_positions)[:-1] // _CANDIDATES_AT_ONCE)
    )
    for grids in np.split(np.arange(len(periods)), batch_starts)[1:]:
        grid_ids = np.repeat(grids, n_positions[grids])
        positions = origins[grid_ids] + strides[grid_ids] * concat_ranges(
            np.ones_like(grids), n_positions[grids]
        )
        (matches,) = np.nonzero(
            symbols[positions] == symbols[positions + periods[grid_ids]]
        )
        yield positions[matches], periods[grid_ids[matches]], strides[grid_ids[matches]]

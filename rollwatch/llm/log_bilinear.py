"""A log-bilinear language model (Mnih and Hinton, 2007) over integer token IDs.

The context embeddings are projected linearly to a predicted vector, and each candidate is scored by
its dot product with that vector. Tokens are sorted by descending frequency and split into *bands*
that form a hierarchical softmax: the first band is one class of 32 tokens, the second a class of 32
such classes, and so on. A probability is thus a product of small softmaxes and needs only part of
the model; frequent tokens have short paths regardless of vocabulary size. Training avoids softmaxes
by using noise-contrastive estimation (NCE; Mnih and Teh, 2012) to distinguish the true band,
classes and token from noise sampled by frequency. Scores are relative to those frequencies, so an
untrained model equals the unigram model.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np
from numpy.random import Generator

from rollwatch.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

END_TOKEN = 0

_CLASS_SIZE = 32
_MAX_CLASS_SIZE = 40
_NOISE_SAMPLES = 8
_SAMPLE_GROUP_SIZE = 1 + _NOISE_SAMPLES
_HALF_LOG_NOISE = np.float32(np.log(_NOISE_SAMPLES) / 2)
_TOKENS_PER_BAND_AND_STEP = 2048
_SPAN = 31
_POSITION_BITS = 18
_SCORING_BATCH_TOKENS = 2**_POSITION_BITS
_SOFTMAX_BATCH_SIZE = 2**12
_MAX_TILE_SIZE = 512
_LEARNING_RATE = np.float32(0.25)
_INITIAL_ACCUMULATOR = 0.02
_WEIGHT_EPSILON = np.float32(1e-20)

# Row IDs and their records. Blocks are streamed, so only one at a time is duplicated in memory.
ParameterBlock = tuple[np.ndarray, np.ndarray]


class TokenBand(NamedTuple):
    """A range of ``tokens`` arranged in a tree of classes with branching factor ``width``.

    ``levels`` holds each level's first row and number of tokens per row, from the top down.
    """

    tokens: range
    width: int
    levels: list[tuple[int, int]]

    def paths(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return, for each of ``tokens`` in this band, its index into ``rows`` at every level."""
        paths = np.empty((len(tokens), len(self.levels)), np.int32)
        for indices, (first_row, span) in zip(paths.T, self.levels):
            indices[:] = np.searchsorted(
                rows, first_row + (tokens - self.tokens.start) // span
            )
        return paths


class ParameterLayout:
    """Assigns row IDs to the parameters of a model with ``n_tokens`` tokens.

    The layout starts with one row per band, followed by the bands' levels (each padded to whole
    classes), the input embeddings, and finally the mixing matrices of the linear projection.

    Each row is stored as a ``record``: its vector, the Adagrad sum of squared gradients, and a
    weight that holds the candidate's frequency.
    """

    def __init__(self, n_tokens: int, dimensions: int, context: int):
        if dimensions % 2:
            raise ValueError("The vectors need an even number of dimensions")
        self.n_tokens = n_tokens
        self.dimensions = dimensions
        self.context = context
        self.record = np.dtype(
            [("vector", "f2", dimensions), ("squares", "f4"), ("weight", "f4")]
        )
        self.bands: list[TokenBand] = []
        n_assigned = 0
        while n_tokens - n_assigned > _MAX_CLASS_SIZE ** (depth := len(self.bands) + 1):
            self.bands.append(
                TokenBand(
                    range(n_assigned, n_assigned + _CLASS_SIZE**depth), _CLASS_SIZE, []
                )
            )
            n_assigned += _CLASS_SIZE**depth
        last_width = math.floor((n_tokens - n_assigned) ** (1 / depth)) + 1
        self.bands.append(TokenBand(range(n_assigned, n_tokens), last_width, []))
        row = len(self.bands)
        for band_index, (tokens, width, levels) in enumerate(self.bands):
            for span in (width**power for power in range(band_index, -1, -1)):
                levels.append((row, span))
                row += -(-len(tokens) // (span * width)) * width
        self.first_input_row = row
        self.first_mixing_row = row + n_tokens
        self.n_rows = self.first_mixing_row + context * dimensions

    def by_band(self, tokens: np.ndarray) -> Iterator[tuple[TokenBand, slice]]:
        """Pair each band with its slice of the sorted ``tokens``."""
        bounds = np.searchsorted(
            tokens, [0, *(band.tokens.stop for band in self.bands)]
        )
        return zip(self.bands, (slice(*pair) for pair in pairwise(bounds.tolist())))

    def rows_to_train(self, tokens: np.ndarray) -> np.ndarray:
        """Return the sorted IDs of the rows read and updated when training on ``tokens``."""
        return self._rows(tokens, whole_classes=False)

    def rows_to_score(self, tokens: np.ndarray) -> np.ndarray:
        """Return ``rows_to_train`` plus all rows that share a softmax with them."""
        return self._rows(tokens, whole_classes=True)

    def untrained(self, rows: np.ndarray, rng: Generator) -> np.ndarray:
        """Initialize the records for ``rows``, leaving their weights at zero."""
        records = np.zeros(len(rows), self.record)
        records["squares"] = _INITIAL_ACCUMULATOR
        is_mixing = rows >= self.first_mixing_row
        is_input = (rows >= self.first_input_row) & ~is_mixing
        records["vector"][is_input] = rng.normal(
            0, 0.1, (is_input.sum(), self.dimensions)
        )
        axes = (rows[is_mixing] - self.first_mixing_row) % self.dimensions
        records["vector"][is_mixing] = np.eye(self.dimensions)[axes] / self.context
        return records

    def _rows(self, tokens: np.ndarray, whole_classes: bool) -> np.ndarray:
        tokens = _unique_sorted(np.sort(tokens).astype(np.int64))
        rows = [np.arange(len(self.bands))]
        for band, band_slice in self.by_band(tokens):
            size = band.width if whole_classes else 1
            offsets = tokens[band_slice] - band.tokens.start
            for first_row, span in band.levels:
                starts = first_row + _unique_sorted(offsets // (span * size)) * size
                rows.append((starts[:, None] + np.arange(size)).ravel())
        rows.append(self.first_input_row + tokens)
        return np.concatenate([*rows, np.arange(self.first_mixing_row, self.n_rows)])


class _PartialModel:
    """Indexes the sorted subset of model ``rows`` that a set of texts needs.

    Texts are given as codes, which are indices into ``tokens``; code 0 terminates a text. A token's
    *rank* is its index among the distinct tokens, and therefore also among the input embeddings.
    """

    def __init__(self, layout: ParameterLayout, tokens: np.ndarray, rows: np.ndarray):
        self._layout = layout
        unique_tokens, ranks = np.unique(tokens.astype(np.int64), return_inverse=True)
        self._rank_of = ranks.astype(np.int32)
        self._first_input, self._first_mixing = np.searchsorted(
            rows, [layout.first_input_row, layout.first_mixing_row]
        )
        # For each band: its slice of ranks, and the row indices on the path to each rank.
        self._bands = [
            (band_slice, band.paths(unique_tokens[band_slice], rows))
            for band, band_slice in layout.by_band(unique_tokens)
        ]

    def _padded(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ranks with a full ``END_TOKEN`` context before each text, and a non-padding mask."""
        context, (ends,) = self._layout.context, np.nonzero(codes == END_TOKEN)
        pad_positions = np.append(
            np.zeros(context, int), np.repeat(ends + 1, context - 1)
        )
        token_mask = np.insert(np.ones(len(codes), bool), pad_positions, False)
        return np.insert(self._rank_of[codes], pad_positions, END_TOKEN), token_mask


class Scorer(_PartialModel):
    """Computes probabilities from the ``FIELDS`` of ``rows_to_score``, loaded from ``blocks``."""

    FIELDS = ("vector", "weight")

    def __init__(
        self,
        layout: ParameterLayout,
        tokens: np.ndarray,
        blocks: Iterable[ParameterBlock],
    ):
        super().__init__(layout, tokens, rows := layout.rows_to_score(tokens))
        output_vectors = np.empty((self._first_input, layout.dimensions), np.float32)
        weights = np.empty(self._first_input, np.float32)
        self._inputs = np.empty(
            (len(rows) - self._first_input, layout.dimensions), np.float16
        )
        for block_rows, records in blocks:
            indices = np.searchsorted(rows, block_rows)
            split = np.searchsorted(block_rows, layout.first_input_row)
            output_vectors[indices[:split]] = records["vector"][:split]
            weights[indices[:split]] = records["weight"][:split]
            self._inputs[indices[split:] - self._first_input] = records["vector"][
                split:
            ]
        output_vectors[:, -1] += np.log(np.maximum(weights, _WEIGHT_EPSILON))
        self._mixing = self._inputs[self._first_mixing - self._first_input :].astype(
            np.float32
        )
        leaf_rows = np.concatenate([paths[:, -1] for _, paths in self._bands])
        self._token_weights = weights[leaf_rows][self._rank_of]
        self._band_vectors = output_vectors[: len(layout.bands)]
        level_starts = [
            first_row for band in layout.bands for first_row, _ in band.levels
        ]
        level_bounds = pairwise(
            np.searchsorted(rows, [*level_starts, layout.first_input_row])
        )
        # For each band and level: the index of its first row, and its vectors grouped by class.
        self._levels = [
            [
                (
                    start,
                    output_vectors[start:stop].reshape(
                        -1, band.width, layout.dimensions
                    ),
                )
                for _, (start, stop) in zip(band.levels, level_bounds)
            ]
            for band in layout.bands
        ]

    def token_weights(self) -> np.ndarray:
        """Return the token weight for each code."""
        return self._token_weights

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, normalised over the vocabulary."""
        (ranks, token_mask), context = self._padded(codes), self._layout.context
        result = np.empty(len(ranks) - context)
        for batch in _parts(len(result), _SCORING_BATCH_TOKENS):
            window = ranks[batch.start : batch.stop + context].astype(np.int64)
            sorted_keys = np.sort(
                window[context:] << _POSITION_BITS | np.arange(len(window) - context)
            )
            sort_order = sorted_keys & _SCORING_BATCH_TOKENS - 1
            predicted = self._predictions(window).take(sort_order, 0)
            result[batch][sort_order] = self._sums_over_paths(
                predicted, sorted_keys >> _POSITION_BITS
            )
        return result[token_mask[context:]]

    def _predictions(self, ranks: np.ndarray) -> np.ndarray:
        context = self._layout.context
        predicted = np.empty(
            (len(ranks) - context, self._layout.dimensions), np.float32
        )
        for batch in _parts(len(predicted), _SOFTMAX_BATCH_SIZE):
            embeddings = self._inputs.take(
                ranks[batch.start : batch.stop + context], 0
            ).astype(np.float32)
            predicted[batch] = _predict(embeddings, self._mixing)
        return predicted

    def _sums_over_paths(self, predicted: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        bounds = np.searchsorted(
            ranks, [0, *(band_slice.stop for band_slice, _ in self._bands)]
        )
        band_logits = self._band_vectors @ predicted.T
        log_probs = np.concatenate(
            [row[slice(*pair)] for row, pair in zip(band_logits, pairwise(bounds))]
        )
        log_probs -= _log_sum_exp(band_logits.T)
        for (band_slice, paths), levels, (start, stop) in zip(
            self._bands, self._levels, pairwise(bounds)
        ):
            target_paths = paths.take(ranks[start:stop] - band_slice.start, 0).T
            for (first_row, classes), rows in zip(
                levels, target_paths if start < stop else ()
            ):
                log_probs[start:stop] += _log_softmax(
                    classes, predicted[start:stop], rows - first_row
                )
        return log_probs


class Trainer(_PartialModel):
    """Trains a local copy of ``rows_to_train``, loading their ``FIELDS`` from ``blocks``."""

    FIELDS = ("vector", "squares")

    def __init__(
        self,
        layout: ParameterLayout,
        tokens: np.ndarray,
        blocks: Iterable[ParameterBlock],
    ):
        self.rows = layout.rows_to_train(tokens)
        super().__init__(layout, tokens, self.rows)
        self._vectors = np.empty((len(self.rows), layout.dimensions), np.float32)
        self._mixing = self._vectors[self._first_mixing :]
        # Interleaved for cache locality: each step reads both fields for the same scattered rows.
        row_state = np.empty(len(self.rows), [("squares", "f4"), ("number", "i4")])
        self._squares = row_state["squares"]
        self._number = row_state["number"]
        for block_rows, records in blocks:
            indices = np.searchsorted(self.rows, block_rows)
            self._vectors[indices], self._squares[indices] = (
                records["vector"],
                records["squares"],
            )
        self._step_size = _TOKENS_PER_BAND_AND_STEP * len(layout.bands)
        max_rows = (self._step_size + _SAMPLE_GROUP_SIZE) * (
            layout.context + len(layout.bands)
        )
        self._cells = np.arange(max_rows * layout.dimensions // 2).reshape(max_rows, -1)

    def records(self, uses: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a lookup from indices in ``rows`` to records, weighted by per-code ``uses``."""

        def get_records(indices: np.ndarray) -> np.ndarray:
            records = np.empty(len(indices), self._layout.record)
            records["vector"] = self._vectors.take(indices, 0)
            records["squares"], records["weight"] = (
                self._squares[indices],
                weights[indices],
            )
            return records

        uses, weights = np.bincount(self._rank_of, uses), np.zeros(
            len(self.rows), np.float32
        )
        for band_index, (band_slice, paths) in enumerate(self._bands):
            weights[band_index] = uses[band_slice].sum()
            for indices in paths.T:
                weights += np.bincount(indices, uses[band_slice], len(weights))
        weights[self._first_input : self._first_mixing] = uses
        weights[self._first_mixing :] = uses.sum()
        return get_records

    def train(self, codes: np.ndarray, rng: Generator) -> None:
        """Run one Adagrad pass over complete texts, each terminated by ``END_TOKEN``.

        Each mini-batch stacks short, shuffled spans as columns. A token's embedding is thus read
        and updated once for all targets that follow it, while adjacent targets stay uncorrelated.
        """
        (ranks, token_mask), context = self._padded(codes), self._layout.context
        starts = rng.permutation(np.arange(0, len(ranks) - context, _SPAN))
        ranks, token_mask = (np.pad(array, (0, _SPAN)) for array in (ranks, token_mask))
        for batch in _parts(len(starts), self._step_size // _SPAN):
            positions = np.arange(context + _SPAN)[:, None] + starts[batch]
            spans = ranks[positions]
            self._step(
                spans + self._first_input,
                np.where(token_mask[positions], spans, -1)[context:],
            )

    def _step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Train one step to predict ranks ``targets`` (-1 is ignored) from context rows ``inputs``."""
        embeddings = self._vectors.take(inputs, 0)
        ranks = targets.ravel()
        predicted = _predict(embeddings, self._mixing)
        in_band = np.array(
            [
                (band_slice.start <= ranks) & (ranks < band_slice.stop)
                for band_slice, _ in self._bands
            ]
        )
        gradient = self._contrast_bands(predicted, in_band.astype(np.float32))
        for (band_slice, paths), members in zip(
            self._bands, map(np.flatnonzero, in_band)
        ):
            if len(members):
                # Pad the last group by wrapping around to the start.
                padded = np.resize(
                    members, len(members) + -len(members) % _SAMPLE_GROUP_SIZE
                )
                rows = paths.take(ranks[padded] - band_slice.start, 0).astype(np.int64)
                path_gradient = self._contrast(predicted.take(padded, 0), rows)
                _add_to_rows(gradient, members, path_gradient[: len(members)])
        gradient[:, -1] = 0
        input_gradient = np.zeros_like(embeddings)
        for lagged, matrix in _contexts(input_gradient, self._mixing):
            lagged += gradient @ matrix.T
        self._ascend(inputs.ravel(), input_gradient)
        mixing_gradient = np.vstack(
            [vectors.T @ gradient for vectors, _ in _contexts(embeddings, self._mixing)]
        )
        self._move(
            np.arange(self._first_mixing, len(self.rows)),
            mixing_gradient,
            _LEARNING_RATE / 8,
        )

    def _contrast(self, predicted: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Apply an NCE update to each target path's rows and return the gradient of ``predicted``.

        Targets are in random order, and each serves as a negative sample for the rest of its group.
        This balances every row's positive and negative updates, which independent sampling achieves
        only for frequent rows. The probability that a row is the true target is sigmoid(score -
        log(noise samples)), computed as (1 + tanh(x / 2)) / 2 to avoid overflow.
        """
        half_predicted = predicted.reshape(-1, _SAMPLE_GROUP_SIZE, predicted.shape[1])
        half_predicted *= 0.5
        candidates = self._vectors.take(targets.reshape(len(half_predicted), -1), 0)
        errors = half_predicted @ candidates.mT
        errors -= _HALF_LOG_NOISE
        signed_labels = (
            2 * np.eye(_SAMPLE_GROUP_SIZE, dtype=np.float32).repeat(targets.shape[1], 1)
            - 1
        )
        np.subtract(signed_labels, np.tanh(errors, out=errors), out=errors)
        self._ascend(targets.ravel(), errors.mT @ half_predicted)
        return 0.5 * np.matmul(errors, candidates, out=half_predicted).reshape(
            predicted.shape
        )

    def _contrast_bands(self, predicted: np.ndarray, in_band: np.ndarray) -> np.ndarray:
        """Like ``_contrast``, but for the bands, which are few enough to use expected noise counts."""
        vectors = self._vectors[: len(in_band)]
        probs = 0.5 + 0.5 * np.tanh(0.5 * vectors @ predicted.T - _HALF_LOG_NOISE)
        noise = in_band.sum(1, keepdims=True) * (_NOISE_SAMPLES / max(in_band.sum(), 1))
        errors = in_band - (in_band + noise * in_band.sum(0)) * probs
        gradient = errors.T @ vectors
        self._move(np.arange(len(in_band)), errors @ predicted, _LEARNING_RATE)
        return gradient

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the gradients of duplicate ``rows`` and apply one gradient ascent update per row."""
        position_by_row = self._number
        positions = np.arange(len(rows), dtype=np.int32)
        # Deduplicate rows: only one write per row survives, and that is its canonical position.
        position_by_row[rows] = positions
        canonical = position_by_row[rows]
        unique = np.flatnonzero(canonical == positions)
        duplicates = np.flatnonzero(canonical != positions)
        # Scatter-add is fast only on flat arrays; the complex view adds two floats at a time.
        sums = gradients.reshape(len(rows), -1).view(np.complex64)
        flat_indices = self._cells.take(canonical[duplicates], 0)
        np.add.at(sums.ravel(), flat_indices.ravel(), sums.take(duplicates, 0).ravel())
        self._move(rows[unique], sums.take(unique, 0).view(np.float32), _LEARNING_RATE)

    def _move(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: np.float32
    ) -> None:
        squares = (
            self._squares[rows]
            + np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        )
        self._squares[rows] = squares
        gradients *= (learning_rate / np.sqrt(squares))[:, None]
        _add_to_rows(self._vectors, rows, gradients)


def _add_to_rows(vectors: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Compute ``vectors[rows] += updates`` for distinct rows, copying each vector as one element."""
    row_dtype = f"V{vectors.strides[0]}"
    updates += vectors.take(rows, 0)
    vectors.view(row_dtype).put(rows, updates.view(row_dtype))


def _contexts(
    vectors: np.ndarray, mixing: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each lag's shifted ``vectors`` and mixing matrix, for positions with a full context."""
    matrices = mixing.reshape(-1, mixing.shape[1], mixing.shape[1])
    for lag, matrix in enumerate(matrices, start=1):
        yield vectors[len(matrices) - lag : -lag].reshape(-1, len(matrix)), matrix


def _predict(embeddings: np.ndarray, mixing: np.ndarray) -> np.ndarray:
    predicted = reduce(
        iadd, (lagged @ matrix for lagged, matrix in _contexts(embeddings, mixing))
    )
    # Fix the last coordinate at 1 so that each candidate's last coordinate acts as its bias.
    predicted[:, -1] = 1
    return predicted


def _log_softmax(
    classes: np.ndarray, predicted: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the log probability of each of the sorted ``rows`` within its class.

    Most classes occur only a few times, so predictions are packed into fixed-size tiles,
    one class per tile, and the tiles are multiplied in batches.
    """
    width = classes.shape[1]
    class_ids, members = np.divmod(rows, width)
    run_starts = np.flatnonzero(run_start_mask(class_ids))
    run_lengths = np.diff(run_starts, append=len(rows))
    tile_size = min(round((len(rows) / len(run_starts)) ** 0.5), _MAX_TILE_SIZE)
    n_tiles = -(-run_lengths // tile_size)
    tile_classes = np.repeat(class_ids[run_starts], n_tiles)
    slots = concat_ranges(lengths_to_offsets(n_tiles)[:-1] * tile_size, run_lengths)
    tiles = np.zeros((len(tile_classes), tile_size), np.int64)
    tiles.ravel()[slots] = np.arange(len(rows))
    result = np.empty(tiles.shape, np.float32)
    for batch in _parts(len(tiles), _SOFTMAX_BATCH_SIZE // tile_size):
        candidates = classes.take(tile_classes[batch], 0)
        logits = (predicted.take(tiles[batch], 0) @ candidates.mT).reshape(-1, width)
        target_logits = logits.take(
            np.arange(0, logits.size, width) + members[tiles[batch].ravel()]
        )
        result[batch] = (target_logits - _log_sum_exp(logits)).reshape(-1, tile_size)
    return result.ravel()[slots]


def _log_sum_exp(logits: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        log_sums = np.log(np.einsum("ij->i", np.exp(logits)))
    # The numerically stable version is much slower, so use it only where float32 may over/underflow.
    (unstable_rows,) = np.nonzero(~(np.abs(log_sums) < 80))
    log_sums[unstable_rows] = np.logaddexp.reduce(logits[unstable_rows], 1)
    return log_sums


def _unique_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[run_start_mask(sorted_values)]


def _parts(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))

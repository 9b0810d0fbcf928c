"""Token counting with a finite-state transducer that processes all chunks of a text in parallel.

Texts are split into fixed-size chunks, regardless of word boundaries. A chunk's *state map*
gives the exit state and token count for each possible entry state. These maps compose
associatively, so a parallel prefix scan turns them into the cumulative count at the end of
every chunk (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
Token ids are never produced.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.normalizers import NFC

from rollwatch.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from rollwatch.llm.count_transducer import END, SPECIAL, START_STATE, CountTransducer
from rollwatch.llm.documents import select_id_and_text, text_or_empty
from rollwatch.llm.vocabulary import Vocabulary, broadcast_tokenizer

_SLICE_BYTES = 2**21
_CHUNK_CODE_POINTS = 128
_CHUNKS_AT_ONCE = 2**15
_LOOKBACK_CODE_POINTS = 16
# NFC leaves Latin-1 characters unchanged unless they combine with a following character.
_COMPOSABLE = re.compile(r"[\x00-\xff]?[^\x00-\xff]+")


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the ``tokenizers`` library.

    Special tokens are not added, but each one that appears literally in a text counts as one token.
    Null and empty texts have no tokens, nor do blank texts if the tokenizer drops whitespace.
    Duplicate rows are counted separately, and no shuffle is needed. Long texts are counted in chunks
    without truncation. Null ids are preserved, empty input returns no rows, and other columns are
    ignored regardless of name.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = select_id_and_text(
        documents, octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_batches(
        texts, partial(_count_tokens_in_batches, tokenizer_broadcast), schema
    )


def count_tokens_per_text(
    transducer: CountTransducer, texts: list[str], chunk_size: int = _CHUNK_CODE_POINTS
) -> np.ndarray:
    """Count the tokens in each text. ``chunk_size`` (in code points) does not affect the result."""
    symbols = [_to_symbols(text, transducer.vocabulary) for text in texts]
    n_chunks = np.fromiter(map(len, symbols), np.int64) // chunk_size + 1
    cumulative_counts = [np.zeros(1, np.int64)]
    state = START_STATE
    for chunks in _iter_chunk_tables(symbols, n_chunks, chunk_size):
        state, counts = _prefix_scan(
            *_build_state_maps(transducer, chunks, transducer.make_room(state))
        )
        cumulative_counts.append(cumulative_counts[-1][-1] + counts)
    return np.diff(np.concatenate(cumulative_counts)[lengths_to_offsets(n_chunks)])


def _iter_chunk_tables(
    texts: list[str], n_chunks: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield 2D arrays of chunks, padding each text's last chunk with ``END`` to reset the state."""
    stream = "".join(map(str.ljust, texts, n_chunks * chunk_size))
    lengths = np.repeat(np.fromiter(map(len, texts), np.int64), n_chunks)
    remaining = lengths - chunk_size * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    for start in range(0, len(remaining), _CHUNKS_AT_ONCE):
        stop = start + _CHUNKS_AT_ONCE
        encoded = stream[start * chunk_size : stop * chunk_size].encode(
            "utf-32-le", "surrogatepass"
        )
        chunks = np.frombuffer(encoded, "<u4").reshape(-1, chunk_size)
        yield np.where(
            np.arange(chunk_size) < remaining[start:stop, None], chunks, ord(END)
        )


def _to_symbols(text: str, vocabulary: Vocabulary) -> str:
    """Replace each special token with one symbol, and normalize to NFC if the tokenizer does."""
    parts = vocabulary.split_specials(text)[::2]
    if vocabulary.composes and len(text.encode("latin-1", "ignore")) < len(text):
        normalize = NFC().normalize_str
        parts = [
            _COMPOSABLE.sub(lambda match: normalize(match[0]), part) for part in parts
        ]
    return SPECIAL.join(parts)


def _run_transducer(
    transducer: CountTransducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(chunks), np.int64)
    for code_points in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, code_points)
        counts += emitted
    return states, counts


def _build_state_maps(
    transducer: CountTransducer, chunks: np.ndarray, initial_state: int
) -> np.ndarray:
    """Return entry states, exit states and counts, with a row per chunk and a column per entry state.

    A chunk's first entry state is predicted from the few preceding symbols, and is almost always
    correct. More are added until every exit state of a chunk is an entry state of the next. Chunks
    with the same lookback get new entry states together, so long runs are handled efficiently.
    """
    lookbacks = np.ascontiguousarray(chunks[:-1, -_LOOKBACK_CODE_POINTS:])
    predicted_states, _ = _run_transducer(
        transducer, lookbacks, np.full(len(lookbacks), START_STATE)
    )
    entry_states = np.append(initial_state, predicted_states)
    state_maps = np.stack(
        [entry_states, *_run_transducer(transducer, chunks, entry_states)]
    )[:, :, None]
    context_ids = _factorize_rows(lookbacks)
    while True:
        entry_states, exit_states, _ = state_maps
        is_missing = (exit_states[:-1, :, None] != entry_states[1:, None, :]).all(2)
        (unmatched,) = np.nonzero(is_missing.any(1))
        if not len(unmatched):
            return state_maps
        state_by_context = np.full(len(context_ids), -1)
        state_by_context[context_ids[unmatched]] = exit_states[
            unmatched, is_missing[unmatched].argmax(1)
        ]
        (predecessors,) = np.nonzero(state_by_context[context_ids] >= 0)
        entry_states = state_by_context[context_ids[predecessors]]
        column = state_maps[:, :, 0].copy()
        column[:, predecessors + 1] = entry_states, *_run_transducer(
            transducer, chunks[predecessors + 1], entry_states
        )
        state_maps = np.dstack([state_maps, column])


def _factorize_rows(table: np.ndarray) -> np.ndarray:
    """Return an integer code for each row; equal rows share a code."""
    row_type = pa.binary(table.itemsize * table.shape[1])
    rows = pa.Array.from_buffers(row_type, len(table), [None, pa.py_buffer(table)])
    return rows.dictionary_encode().indices.to_numpy()


def _prefix_scan(
    entry_states: np.ndarray, exit_states: np.ndarray, counts: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the final state and the cumulative count after each chunk.

    The scan starts from the first chunk's first entry state. Each step composes every state map
    with the one that ends where it starts, doubling the number of chunks it covers.
    """
    transitions = (exit_states[:-1, :, None] == entry_states[1:, None, :]).argmax(2)
    transitions = np.vstack([transitions, np.arange(entry_states.shape[1])])
    for stride in (2**power for power in range((len(counts) - 1).bit_length())):
        entry_indices = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, 1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_indices, 1
        )
    return int(exit_states[-1, transitions[-1, 0]]), counts[:, 0]


@lru_cache(maxsize=1)
def _get_cached_transducer(tokenizer_json: str) -> CountTransducer:
    return CountTransducer(Vocabulary(tokenizer_json))


def _count_tokens_in_batches(
    tokenizer_broadcast: Broadcast, batches: Batches
) -> Batches:
    transducer = _get_cached_transducer(tokenizer_broadcast.value)
    for batch in text_slices(batches, _SLICE_BYTES):
        counts = count_tokens_per_text(transducer, batch["text"].to_pylist())
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

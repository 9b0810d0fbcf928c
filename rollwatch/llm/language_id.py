"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a unit TF-IDF vector of hashed character bigrams and trigrams. Spherical
k-means fits several centroids per language to cover different styles or scripts. The centroid
with the highest cosine similarity determines the language. A text is rejected if its distance to
that centroid is well above the nearest-centroid distance of almost all the language's training texts.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    log1p,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from rollwatch.errors import ConvergenceWarning
from rollwatch.functions.windows import preceding_sum
from rollwatch.llm.batches import Batches, map_batches, text_slices
from rollwatch.llm.documents import select_id_and_text, text_or_empty
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize

UNDETERMINED = "und"

_VECTORS_SCHEMA = "lang string, lot long, features array<int>, weights array<float>"
_CENTROIDS_SCHEMA = (
    "lang string, number long, centroid array<float>, radius double, settled boolean"
)
_SLICE_BYTES = 2**21
_POINTS_AT_ONCE = 2**18
_BINS_PER_LOG_UNIT = 12
_SPACE = ord(" ")
# Odd multipliers for bit mixing: the first two primes of the 32-bit xxHash.
_HASH_MULTIPLIERS = np.uint32(2654435761), np.uint32(2246822519)

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CentroidSettings:
    """Model hyperparameters. A model uses ``4 * centroids * 2**feature_bits`` bytes per language.

    Centroids and radii are fitted on at most ``sample_size`` distinct texts per language. The
    radius is the ``coverage`` quantile of their distances, plus ``slack`` times the remaining gap
    to 1. Exceeding ``max_languages`` labels raises an error, which bounds the broadcast size.
    A ``ConvergenceWarning`` is issued if k-means has not converged after ``max_steps``.
    """

    feature_bits: int = 15
    centroids: int = 4
    sample_size: int = 1000
    coverage: float = 0.99
    slack: float = 0.25
    max_languages: int = 500
    max_steps: int = 1000


class LanguageIdModel(NamedTuple):
    """Fitted IDF weights and centroids, with a language and radius per ``centroids`` column."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_languages(
    training_df: DataFrame, settings: CentroidSettings = CentroidSettings()
) -> LanguageIdModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Document frequencies use all remaining rows, while centroids use a sample selected by text
    hash. Duplicate rows each count toward the frequencies but are sampled at most once. Empty
    input yields a model with no languages.
    """
    text = make_valid_utf8(text_or_empty())
    valid_df = training_df.filter(isnotnull("lang") & text.rlike(r"\p{L}"))
    valid_df = valid_df.select(col("lang").cast("string"), text.alias("text"))
    idf = _inverse_document_frequencies(valid_df, settings.feature_bits)

    hashed_df = valid_df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    sample_keys = materialize(
        _smallest_hashes_per_language(hashed_df, settings.sample_size),
        "language_sample",
    )
    if sample_keys.frame.filter(col("place") == 1).count() > settings.max_languages:
        raise ValueError(
            f"The labels name more than {settings.max_languages} languages"
        )
    sample = lookup_join(
        hashed_df,
        sample_keys.frame,
        ["lang", "lot"],
        "left_semi",
        byte_size=sample_keys.byte_size,
    )
    # Vectorize before grouping: unlike texts, vectors have bounded size, which bounds each group.
    centroids = (
        map_batches(
            sample.dropDuplicates(["lang", "lot"]),
            partial(_vectorize, idf),
            _VECTORS_SCHEMA,
        )
        .groupBy("lang")
        .applyInArrow(lambda group: _fit_language(group, settings), _CENTROIDS_SCHEMA)
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    if unconverged := set(
        centroids.filter(~centroids["settled"].to_numpy())["lang"].to_pylist()
    ):
        warnings.warn(
            f"The clusters of {sorted(unconverged)} were still moving",
            ConvergenceWarning,
            2,
        )
    values = centroids["centroid"].combine_chunks().flatten().to_numpy()
    matrix = np.ascontiguousarray(values.reshape(-1, len(idf)).T)
    return LanguageIdModel(
        idf, matrix, centroids["lang"].to_pylist(), centroids["radius"].to_numpy()
    )


def predict_languages(documents: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each row.

    Predictions use only the text. Rejected texts are still assigned their nearest language, with
    ties broken alphabetically. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and is rejected. Long texts are not truncated.
    Duplicate rows and null ids are preserved, empty input yields no rows, and other columns are
    ignored regardless of name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_batches(
        select_id_and_text(documents),
        partial(_predict_batches, broadcast_model),
        schema,
    )


def _smallest_hashes_per_language(rows: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` smallest distinct ``lot`` hashes per language, with 1-based ``place``.

    A log-scale histogram locates the cutoff, so few extra rows need to be sorted.
    """
    hashes = materialize(rows.select("lang", "lot").distinct(), "language_lots").frame
    binned = hashes.withColumn("band", floor(log1p("lot") * _BINS_PER_LOG_UNIT))
    preceding_count = preceding_sum("count", Window.partitionBy("lang").orderBy("band"))
    histogram = (
        binned.groupBy("lang", "band")
        .count()
        .select("lang", "band", preceding_count.alias("earlier"))
    )
    candidates = lookup_join(
        binned, histogram.filter(col("earlier") < count), ["lang", "band"], "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return candidates.select("lang", "lot", row_number.alias("place")).filter(
        col("place") <= count
    )


def _count_ngrams(text: str, n_features: int) -> _SparseVector:
    """Count the hashed character bigrams and trigrams of a text, treating non-letters as spaces."""
    chunks = _hash_ngrams(text, n_features)
    if len(text) < _POINTS_AT_ONCE:
        return np.unique(np.concatenate(list(chunks)), return_counts=True)
    counts = sum(np.bincount(features, minlength=n_features) for features in chunks)
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _hash_ngrams(text: str, n_features: int) -> Iterator[np.ndarray]:
    """Yield the feature index of every bigram and trigram, in chunks of bounded size."""
    lowercased = f"{text.lower()} "
    overlap = np.array([_SPACE], np.uint32)
    for start in range(0, len(lowercased), _POINTS_AT_ONCE):
        code_points = np.frombuffer(
            lowercased[start : start + _POINTS_AT_ONCE].encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[0] |= overlap[-1] != _SPACE
        code_points = np.concatenate(
            [overlap, np.where(is_letter, code_points, _SPACE)[keep_mask]]
        )
        bigrams = (
            code_points[:-1] * _HASH_MULTIPLIERS[0] + code_points[1:]
        ) * _HASH_MULTIPLIERS[1]
        trigrams = (bigrams[:-1] + code_points[2:]) * _HASH_MULTIPLIERS[0]
        hashes = np.concatenate([bigrams[len(overlap) - 1 :], trigrams])
        yield (hashes >> 33 - n_features.bit_length()).view(np.int32)
        overlap = code_points[-2:]


def _unit_vector(text: str, idf: np.ndarray) -> _SparseVector:
    features, counts = _count_ngrams(text, len(idf))
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _inverse_document_frequencies(texts: DataFrame, feature_bits: int) -> np.ndarray:
    n_features = 2**feature_bits

    def count_documents(batches: Batches) -> Batches:
        # The extra last slot holds the total document count.
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py(), n_features)[0]] += 1
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "documents": doc_freqs[seen_features]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_documents, "feature long, documents long"
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_freqs = np.zeros(n_features + 1)
    doc_freqs[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _vectorize(idf: np.ndarray, batches: Batches) -> Batches:
    for batch in text_slices(batches, _SLICE_BYTES):
        features, weights = zip(
            *(_unit_vector(text, idf) for text in batch["text"].to_pylist())
        )
        columns = {"features": pa.array(features), "weights": pa.array(weights)}
        yield pa.record_batch({"lang": batch["lang"], "lot": batch["lot"], **columns})


def _fit_language(sample: pa.Table, settings: CentroidSettings) -> pa.Table:
    """Run spherical k-means for one language, seeded with the texts with the smallest hashes."""
    rows = zip(*sample.sort_by("lot").select(["features", "weights"]).columns)
    vectors = [tuple(column.values.to_numpy() for column in row) for row in rows]
    assignments = np.arange(min(settings.centroids, len(vectors)))
    for _ in range(settings.max_steps):
        sums = np.zeros((2**settings.feature_bits, assignments.max() + 1), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        assignments, prev_assignments = similarities.argmax(1), assignments
        if converged := np.array_equal(assignments, prev_assignments):
            break
    radius = float(np.quantile(1 - similarities.max(1), settings.coverage))
    cluster_ids = range(centroids.shape[1])
    return pa.table(
        {
            "lang": sample["lang"][: len(cluster_ids)],
            "number": cluster_ids,
            "centroid": pa.array(list(centroids.T), pa.list_(pa.float32())),
            "radius": [radius + settings.slack * (1 - radius) for _ in cluster_ids],
            "settled": [converged] * len(cluster_ids),
        }
    )


def _cosine_similarities(vector: _SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, 0)


def _predict_batches(model: Broadcast, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        predictions = (_predict(text.as_py(), model.value) for text in batch["text"])
        yield pa.record_batch(
            [batch["doc_id"], *map(pa.array, zip(*predictions))],
            ["doc_id", "lang_pred", "score", "rejected"],
        )


def _predict(text: str, model: LanguageIdModel) -> tuple[str, float, bool]:
    vector = _unit_vector(text, model.idf)
    if not len(vector[0]) or not model.languages:
        return UNDETERMINED, 0.0, True
    similarities = _cosine_similarities(vector, model.centroids)
    nearest = similarities.argmax()
    score = min(1.0, float(similarities[nearest]))
    return model.languages[nearest], score, bool(1 - score > model.radii[nearest])

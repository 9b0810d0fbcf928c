import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rollwatch.errors import ConvergenceWarning
from rollwatch.llm import language_id
from rollwatch.llm.language_id import CentroidSettings, fit_languages, predict_languages
from rollwatch.llm.queries import language_predictions
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)

TO_CYRILLIC = str.maketrans("etaoinshrdlué", "етаоинсхрдлуэ")
TO_GREEK = str.maketrans("etaoinshrdlué", "εταοινσηρδλυω")


def count_hashed_ngrams(text: str | None) -> Counter:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    code_points = list(map(ord, " ".join(["", *words, ""])))
    mult1, mult2 = map(int, language_id._HASH_MULTIPLIERS)
    bigrams = [
        (c1 * mult1 + c2) * mult2 for c1, c2 in zip(code_points, code_points[1:])
    ]
    trigrams = [(bigram + c3) * mult1 for bigram, c3 in zip(bigrams, code_points[2:])]
    return Counter(hashed % 2**32 >> 17 for hashed in bigrams + trigrams)


def brute_force_language_id(rows, settings: CentroidSettings) -> list[tuple]:
    """Return (language, cosine, rejected) for each row, using dense vectors and plain k-means."""
    counts = {text: count_hashed_ngrams(text) for _, text, *_ in rows}
    labelled = [
        (text, lang) for _, text, lang, _ in rows if lang is not None and counts[text]
    ]
    doc_freqs = Counter(feature for text, _ in labelled for feature in counts[text])

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def vectorize(text: str) -> np.ndarray:
        vector = np.zeros(2**15)
        for feature, count in counts[text].items():
            idf = 1 + math.log((1 + len(labelled)) / (1 + doc_freqs[feature]))
            vector[feature] = (1 + math.log(count)) * idf
        return normalize(vector)

    centroids = []
    for lang in sorted({lang for _, lang in labelled}):
        texts = {text for text, label in labelled if label == lang}
        texts = sorted(texts, key=lambda text: xxh64_intdigest(text.encode(), 42))
        sample = np.array([vectorize(text) for text in texts[: settings.sample_size]])
        means, previous = sample[: settings.centroids], None
        while not np.array_equal(nearest := (sample @ means.T).argmax(1), previous):
            means = np.array(
                [normalize(sample[nearest == n].sum(0)) for n in sorted(set(nearest))]
            )
            previous = nearest
        radius = np.quantile(1 - (sample @ means.T).max(1), settings.coverage)
        centroids += [
            (mean, lang, radius + settings.slack * (1 - radius)) for mean in means
        ]

    def predict(text: str | None) -> tuple:
        if not counts[text]:
            return "und", 0.0, True
        vector = vectorize(text)
        mean, lang, radius = max(centroids, key=lambda centroid: centroid[0] @ vector)
        return lang, mean @ vector, 1 - mean @ vector > radius

    return [predict(text) for _, text, *_ in rows]


def test_sample_and_edge_case_rows_match_brute_force(spark, mixed_rows):
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(mixed_rows)]
    docs_df = make_documents_df(spark, rows)
    settings = CentroidSettings(sample_size=25)
    predictions = (
        predict_languages(docs_df, fit_languages(docs_df, settings))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in predictions] == [
        (lang, pytest.approx(cosine, abs=1e-4), rejected)
        for lang, cosine, rejected in brute_force_language_id(rows, settings)
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, make_random_text(1, 50), lang) for lang in ("nl", "af", "fy")]
    )
    assert_rows(
        predict_languages(docs_df, fit_languages(docs_df)).select("lang_pred"),
        [("af",)] * 3,
    )


def test_warns_when_clustering_does_not_converge(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, make_random_text(doc_id, 50), "en") for doc_id in range(9)]
    )
    with pytest.warns(ConvergenceWarning, match="en"):
        fit_languages(docs_df, CentroidSettings(max_steps=1))


def test_predicts_held_out_documents_accurately(spark, sample_data):
    labels = {
        doc_id: lang for doc_id, _, lang, _ in load_sample_rows(sample_data, "sf0.01")
    }
    predictions = language_predictions(spark, str(sample_data / "sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.03


def test_texts_without_letters_are_undetermined_and_unseen_languages_rejected(
    spark, sample_data
):
    rows = load_sample_rows(sample_data)
    model = fit_languages(make_documents_df(spark, rows))
    texts = [
        None,
        "",
        "12 + ½ ?",
        make_random_text(1, 200).translate(TO_GREEK),
        rows[0][1],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    )
    *non_alphabetic, unseen, known = (
        predict_languages(docs_df, model).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in non_alphabetic] == [("und", 0.0, True)] * 3
    assert unseen.rejected and unseen.lang_pred in model.languages
    assert known.lang_pred == rows[0][2] and not known.rejected


def test_language_with_two_scripts_gets_centroids_for_both(spark):
    scripts = [("two", {}), ("two", TO_CYRILLIC), ("one", TO_GREEK)] * 25
    rows = [
        (n, make_random_text(n, 400).translate(script), lang)
        for n, (lang, script) in enumerate(scripts)
    ]
    model = fit_languages(
        make_documents_df(spark, rows[3:]), CentroidSettings(sample_size=20)
    )
    predictions = (
        predict_languages(make_documents_df(spark, rows[:3]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["two", "two", "one"]
    assert min(row.score for row in predictions) > 0.9 * predictions[2].score


def test_fit_and_predict_handle_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    predictions_df = predict_languages(docs_df, fit_languages(docs_df))
    expected = [
        (row[0], "en" if (row[1] or "").strip() else "und")
        for row in make_edge_case_rows()
    ]
    assert_rows(
        predictions_df.filter("score BETWEEN 0 AND 1").select("doc_id", "lang_pred"),
        expected,
    )


def test_fit_rejects_too_many_languages(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "text", str(doc_id)) for doc_id in range(3)]
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(docs_df, CentroidSettings(max_languages=2))


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(make_documents_df(spark, []))
    assert_rows(
        predict_languages(make_documents_df(spark, [(1, "text")]), model),
        [(1, "und", 0.0, True)],
    )
    assert predict_languages(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("points_at_once", [1, 2, 3, 50])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, points_at_once):
    def count_ngrams(text: str) -> dict[int, int]:
        return dict(zip(*language_id._count_ngrams(text, 2**15)))

    texts = [*EDGE_CASE_TEXTS, "a", "Ab, c"]
    expected = list(map(count_ngrams, texts))
    assert sum(expected[-1].values()) == len([" a", "ab", "b ", " c", "c "]) * 2 - 1
    monkeypatch.setattr(language_id, "_POINTS_AT_ONCE", points_at_once)
    assert list(map(count_ngrams, texts)) == expected

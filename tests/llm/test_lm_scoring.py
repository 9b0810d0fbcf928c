import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, lit
from xxhash import xxh64_digest

from rollwatch.llm import lm_scoring, stripes
from rollwatch.llm.batches import unpack_numbers
from rollwatch.llm.documents import in_fold
from rollwatch.llm.lm_scoring import (
    ModelConfig,
    score_documents,
    score_with_model,
    train_model,
)
from rollwatch.llm.log_bilinear import END_TOKEN, ParameterLayout, Scorer, Trainer
from rollwatch.llm.queries import language_model_scores
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    split_words,
)


def compute_unigram_scores(rows) -> list[tuple]:
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2,
            split_words(lower_ascii(text)),
        )
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized_docs
        if not held_out
        for token in [*words, None]
    )
    total, scores = counts.total(), []
    for doc_id, held_out, words in tokenized_docs:
        train_counts = [counts[token] for token in [*words, None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        scores.append(
            (
                doc_id,
                held_out,
                len(train_counts),
                len(train_counts) - train_counts.count(0),
                total,
                score,
            )
        )
    return scores


class DenseModel:
    """Driver-side copy of a trained model that computes the full token distribution at each step."""

    def __init__(self, model):
        self.layout = model.striping.layout
        self.hashed = model.counts.hashed
        self.words = {row.word: row for row in model.counts.words.collect()}
        records = np.empty(self.layout.n_rows, self.layout.record)
        for stripe, payload in model.stripes.collect():
            records[stripe :: model.striping.count] = np.frombuffer(
                payload, self.layout.record
            )
        self.vectors = records["vector"].astype(float)
        self.weights = np.zeros(self.layout.n_tokens)
        self.weights[self.hashed] = 1
        for word, row in self.words.items():
            self.weights[self.token(word)] += row["count"] + 1

    def token(self, word: str) -> int:
        word_hash = int.from_bytes(xxh64_digest(word.encode(), 42), signed=True)
        vocab_token = self.words[word].token if word in self.words else None
        return (
            END_TOKEN
            if word == ""
            else vocab_token or self.hashed[word_hash % len(self.hashed)]
        )

    def distribution(self, context: list[int]) -> np.ndarray:
        embeddings = self.vectors[
            [self.layout.first_input_row + token for token in context]
        ].ravel()
        predicted = np.append(
            (embeddings @ self.vectors[self.layout.first_mixing_row :])[:-1], 1
        )
        exp_logits = np.exp(self.vectors @ predicted)
        band_masses = []
        token_masses = []
        for band_index, (tokens, width, levels) in enumerate(self.layout.bands):
            weights = self.weights[tokens.start : tokens.stop]
            probs = 1
            for first_row, span in levels:
                nodes = np.arange(len(tokens)) // span
                mass = (
                    np.bincount(nodes, weights)
                    * exp_logits[first_row : first_row + nodes[-1] + 1]
                )
                classes = np.arange(len(mass)) // width
                probs *= (mass / np.bincount(classes, mass)[classes])[nodes]
            band_masses.append(weights.sum() * exp_logits[band_index])
            token_masses.append(band_masses[-1] * probs)
        return np.concatenate(token_masses) / sum(band_masses)

    def score(self, text: str | None) -> float:
        context = [END_TOKEN] * self.layout.context
        score = 0
        for word in [*split_words(lower_ascii(text)), ""]:
            probs = self.distribution(context)
            token = self.token(word)
            assert math.isclose(probs.sum(), 1)
            count = self.words[word]["count"] if word in self.words else 0
            score += math.log10(probs[token] * (count + 1) / self.weights[token])
            context = [token, *context[:-1]]
        return score


def test_query_matches_unigram_reference_and_outperforms_it_on_held_out_docs(
    spark, sample_data
):
    scores_df = language_model_scores(spark, str(sample_data / "sf0.01"))
    assert_rows(
        scores_df.drop("score"),
        compute_unigram_scores(load_sample_rows(sample_data, "sf0.01")),
    )
    held_out = scores_df.filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.05
    assert all(row.score < 0 for row in held_out)


def test_edge_case_scores_match_for_broadcast_and_shuffle_joins(
    spark, shuffling_spark, mixed_rows
):
    shuffle_df, broadcast_df = (
        score_documents(make_documents_df(session, mixed_rows), in_fold(2, 7))
        for session in (shuffling_spark, spark)
    )
    assert_rows(shuffle_df.drop("score"), compute_unigram_scores(mixed_rows))
    assert_rows(shuffle_df, broadcast_df.collect())


def test_scores_match_dense_softmax_reference(spark, mixed_rows):
    rows = mixed_rows[:150]
    docs_df = make_documents_df(spark, rows)
    unseen_rows = [*mixed_rows[150:153], (7, make_random_text(77, 30)), (None, None)]
    model = train_model(docs_df)
    short_rows = [row for row in make_edge_case_rows() if row[0] != -4]
    train_scores_df = score_documents(docs_df, lit(False)).filter(
        "nvl(doc_id, 0) NOT BETWEEN 1000 AND 9999"
    )
    dense_model = DenseModel(model)
    assert len(model.striping.layout.bands) >= 3
    for scores_df, input_rows in [
        (train_scores_df.filter("n_tokens < 60000"), short_rows),
        (score_with_model(make_documents_df(spark, unseen_rows), model), unseen_rows),
    ]:
        actual = sorted((row.doc_id or 0, row.score) for row in scores_df.collect())
        expected = sorted(
            (doc_id or 0, dense_model.score(text)) for doc_id, text, *_ in input_rows
        )
        assert actual == [
            (doc_id, pytest.approx(score, rel=1e-5)) for doc_id, score in expected
        ]


def test_scores_are_independent_of_row_order_and_partitioning(spark, mixed_rows):
    model_config = ModelConfig(lot_bytes=2**17, averagings=2)
    original_conf = spark.conf.getAll
    first, *others = (
        score_documents(
            make_documents_df(spark, rows).repartition(n_partitions),
            in_fold(2, 7),
            model_config,
        ).collect()
        for rows, n_partitions in [
            (mixed_rows, 1),
            (mixed_rows[::-1], 24),
            (mixed_rows, 60),
        ]
    )
    assert all(Counter(other) == Counter(first) for other in others)
    assert spark.conf.getAll == original_conf


def test_batches_receive_only_required_columns_and_record_fields(spark, monkeypatch):
    original_with_model_rows = lm_scoring._with_model_rows
    calls = []

    def spy_with_model_rows(*args):
        result_df = original_with_model_rows(*args)
        (payload_row,) = result_df.filter(isnotnull("records")).collect()
        record_bytes = len(payload_row.records) / len(
            unpack_numbers(payload_row.places)
        )
        calls.append(
            ({"doc_ids", "counts", "uses"} & set(result_df.columns), record_bytes)
        )
        return result_df

    monkeypatch.setattr(lm_scoring, "_with_model_rows", spy_with_model_rows)
    rows = [(1, "a b a"), (1, "a b a"), (None, "b c"), (2, None), (3, "")]
    scores_df = score_documents(make_documents_df(spark, rows), in_fold(2, 7))
    assert_rows(scores_df.drop("score"), compute_unigram_scores(rows))
    expected_record_bytes = 2 * ModelConfig().dimensions + 4
    assert calls == [
        ({"uses"}, expected_record_bytes),
        ({"doc_ids", "counts"}, expected_record_bytes),
    ]


def test_learns_word_order_across_multiple_batch_groups(spark, monkeypatch):
    monkeypatch.setattr(stripes, "_LEAST_GROUP", 2)
    words = [f"w{i}" for i in range(30)] * 40
    rows = [(doc_id, " ".join(words * 10)) for doc_id in range(60)]
    rows += [
        (-1, " ".join(words)),
        (-2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    model_config = ModelConfig(lot_bytes=150_000)
    scores_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 0, model_config
    )
    shuffled, ordered = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_rare_word_scores_depend_on_context(spark):
    pairs = [f"a{i} b{i}" for i in range(10_000)]
    mismatched_pairs = [f"a{i} b{9000 + (i + 500) % 1000}" for i in range(9000, 10_000)]
    singletons = [f"once{i}" for i in range(800)]
    rows = [
        (seed, " ".join(random.Random(seed).sample(pairs, len(pairs))))
        for seed in range(30)
    ]
    rows += [
        (30, " ".join(singletons)),
        (-1, " ".join(pairs[9000:])),
        (-2, " ".join(mismatched_pairs)),
    ]
    rows += [(-3, " ".join(singletons)), (-4, " ".join(reversed(singletons)))]
    scores_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 0
    ).filter("held_out")
    totals = dict(scores_df.groupBy("doc_id").sum("score").collect())
    assert (totals[-1] - totals[-2]) / len(mismatched_pairs) > math.log10(2)
    assert abs(totals[-3] - totals[-4]) > 0.01


def test_probabilities_sum_to_one_and_ignore_previous_documents():
    rng = np.random.default_rng(0)
    layout = ParameterLayout(300, dimensions=8, context=3)
    tokens = np.arange(300)
    records = layout.untrained(np.arange(layout.n_rows), rng)
    rows = layout.rows_to_train(tokens)
    trainer = Trainer(layout, tokens, [(rows, records[rows])])
    trainer.train(rng.zipf(1.3, 20_000) % 300, rng)
    records[rows] = trainer.records(uses=1000 // (1 + tokens))(np.arange(len(rows)))
    model = Scorer(layout, tokens, [(np.arange(layout.n_rows), records)])
    sequences = np.array([[5, 9, token, END_TOKEN] for token in range(300)])
    scores = model.log_probabilities(sequences.ravel()).reshape(sequences.shape)
    assert np.exp(scores[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(scores[:, :2], scores[0, :2], atol=1e-5)


@pytest.mark.parametrize("spread", [0.5, 5])
def test_partial_model_scores_match_full_model(spread):
    rng = np.random.default_rng(0)
    layout = ParameterLayout(40_000, dimensions=8, context=2)
    records = np.ones(layout.n_rows, layout.record)
    records["vector"] = rng.normal(0, spread, records["vector"].shape)
    tokens = np.array([END_TOKEN, 39_999, 7, 20_000, 7])
    codes = rng.integers(0, 5, 200)
    rows = layout.rows_to_score(tokens)
    partial_scorer = Scorer(
        layout,
        tokens,
        [(subset, records[subset]) for subset in (rows[::2], rows[1::2])],
    )
    full_scorer = Scorer(
        layout, np.arange(layout.n_tokens), [(np.arange(layout.n_rows), records)]
    )
    assert len(rows) < 400
    expected = full_scorer.log_probabilities(tokens[codes])
    assert np.isfinite(expected).all()
    assert np.allclose(partial_scorer.log_probabilities(codes), expected, atol=1e-4)


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert_rows(
        scores_df.drop("score"), [(1, True, 3, 0, 0, 0.0), (2, True, 1, 0, 0, 0.0)]
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents_df(spark, []), lit(False)).isEmpty()

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from gridstats.llm.lm_scoring import score_documents, train_language_model
from gridstats.llm.log_bilinear import NOISE_SAMPLES, LogBilinear
from gridstats.llm.ragged import Ragged
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    split_on_space,
    with_conflicting_columns,
)


def generate_counting_text(rng):
    """Generate consecutive number tokens from a random start, predictable only from context."""
    start = rng.randrange(40)
    return " ".join(f"n{(start + step) % 40}" for step in range(60))


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(7)
    return [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 500),
        *(generate_counting_text(rng) for _ in range(1500)),
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    documents_df = with_conflicting_columns(documents_from_texts(spark, training_texts))
    return train_language_model(documents_df, vocabulary=42, listed_words=50)


@pytest.fixture
def network():
    network = LogBilinear(
        1000 / np.arange(1, 61), boundary=3, context=2, dimensions=6, seed=0
    )
    network.parameters[:] = np.random.default_rng(0).normal(
        0, 0.5, len(network.parameters)
    )
    return network


def test_conditional_probabilities_sum_to_one(network):
    tokens = np.array([[17, 5, token] for token in range(60)])
    log_probs = network.log_probabilities(
        Ragged(tokens.ravel(), 3 * np.arange(61))
    ).reshape(60, 3)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :2], log_probs[0, :2], atol=1e-5)


def test_noise_samples_follow_unigram_distribution(network):
    rng = np.random.default_rng(2)
    tokens = rng.choice(60, size=100_000, p=network.unigram)
    candidates = network.draw_candidates(tokens, rng) - 60
    noise_tokens = candidates[:, 2]
    noise_classes = candidates[:, -1] - 60
    assert np.array_equal(network.classes[noise_tokens], network.classes[tokens])
    assert np.bincount(noise_tokens) / 100_000 == pytest.approx(
        network.unigram, abs=0.005
    )
    assert np.bincount(noise_classes) / 100_000 == pytest.approx(
        network.class_shares, abs=0.005
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(60, size=(30, 2))
    candidates = network.draw_candidates(rng.integers(60, size=30), rng)

    def compute_loss(parameters):
        weights = parameters.reshape(-1, 6)
        predictions = weights[12:][contexts].reshape(30, -1) @ weights[:12]
        predictions[:, -1] = 1
        logits = (weights[12:][candidates] * predictions[:, None]).sum(axis=2) - np.log(
            NOISE_SAMPLES
        )
        return (
            np.logaddexp(0, -logits[:, :2]).sum() + np.logaddexp(0, logits[:, 2:]).sum()
        )

    matrix_grads, embedding_indices, embedding_grads = network.gradients(
        contexts, candidates
    )
    grads = np.zeros((len(network.parameters) // 6, 6))
    grads[:12], grads[12 + embedding_indices] = matrix_grads, embedding_grads
    step = rng.normal(0, 1e-6, len(network.parameters))
    loss_delta = (
        compute_loss(network.parameters + step)
        - compute_loss(network.parameters - step)
    ) / 2
    assert grads.ravel() @ step == pytest.approx(loss_delta, rel=1e-3)


def test_counts_and_base_scores_match_brute_force(
    spark, as_on_a_cluster, model, training_texts
):
    counts = Counter(
        token for text in training_texts for token in [*split_on_space(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        tokens = [*split_on_space(text), None]
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), base_score

    rows = [
        *enumerate([*training_texts[:20], LONG_TEXT, "x" * 500]),
        (None, "n1 new"),
        (4, "one"),
    ]
    actual = score_documents(
        with_conflicting_columns(documents_from_rows(spark, rows)), model
    ).collect()
    expected = sorted((build_expected_row(*row) for row in rows), key=repr)
    for row, (*exact_fields, base_score) in zip(
        sorted(map(tuple, actual), key=repr), expected, strict=True
    ):
        assert row[:4] == (*exact_fields, pytest.approx(base_score, rel=1e-10))
        assert -math.inf < row[4] < 0


def test_model_learns_word_order(spark, model):
    words = generate_counting_text(random.Random(8)).split()
    texts = [" ".join(words), " ".join(random.Random(9).sample(words, len(words)))]
    ordered, shuffled = sorted(
        score_documents(documents_from_texts(spark, texts), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = train_language_model(documents_from_texts(spark, []))
    [row] = score_documents(documents_from_texts(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(510), rel=1e-5)
    assert score_documents(documents_from_texts(spark, []), model).count() == 0

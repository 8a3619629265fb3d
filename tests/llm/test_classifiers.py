"""Toxicity and quality classifier tests. All texts are synthetic; the "insults" are nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridstats.llm.quality import (
    STATISTICS,
    FourierFeatures,
    compute_document_statistics,
    fit_isotonic_regression,
    score_quality,
    train_quality,
)
from gridstats.llm.ragged import Ragged
from gridstats.llm.toxicity import minimise_risk, score_toxicity, train_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)

INSULTS = ["blorg", "Znarf", "grubbik", "grubbon", "grubbat"]


def add_insults(rng, text):
    words = text.split()
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def corrupt_text(rng, text):
    words = text.split()
    return rng.choice(["### ".join(words), text.upper(), " ".join(words[:3] * 30)])


def collect_scores(scored_df):
    return np.array([row.score for row in scored_df.sort("doc_id").collect()])


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train on a corpus that is 20% toxic, with only a third of the toxic texts labelled positive."""
    rng = random.Random(10)
    texts = [generate_prose(rng, rng.randint(10, 200)) for _ in range(1500)]
    texts = [
        add_insults(rng, text) if i % 5 == 0 else text for i, text in enumerate(texts)
    ]
    documents_df = documents_from_rows(
        spark, [*enumerate(texts), (None, "blorg"), (0, texts[0]), (2000, None)]
    )
    positives_df = documents_df.where("doc_id % 15 = 0 OR doc_id IS NULL")
    return train_toxicity(
        with_conflicting_columns(documents_df),
        positives_df,
        prior=0.2,
        max_unlabelled=1200,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    """Train a quality classifier with 10% label noise."""
    rng = random.Random(11)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(1500)]
    texts = [
        corrupt_text(rng, text) if i % 3 == 0 else text for i, text in enumerate(texts)
    ]
    label_rows = [(i, int((i % 3 > 0) != (rng.random() < 0.1))) for i in range(1500)]
    label_rows += [label_rows[0], (None, 1), (1, None), (2, 7), (1500, 0), (9999, 1)]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
    )
    return train_quality(
        with_conflicting_columns(documents_from_texts(spark, [*texts, None])), labels_df
    )


def test_toxicity_is_learned_without_negative_labels(spark, toxicity_model):
    rng = random.Random(12)
    clean_texts = [generate_prose(rng, rng.randint(5, 2000)) for _ in range(100)]
    texts = clean_texts + [add_insults(rng, text) for text in clean_texts]
    scores = collect_scores(
        score_toxicity(documents_from_texts(spark, texts), toxicity_model)
    )
    assert scores[:100].max() < 0.3 and scores[100:].min() > 0.7


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " BLORG!"]),
        (None, ""),
        (0, None),
    ]
    scores = collect_scores(
        score_toxicity(
            with_conflicting_columns(documents_from_rows(spark, rows)), toxicity_model
        )
    )
    assert len(scores) == len(rows) and scores[-1] > 0.7
    assert np.allclose(scores[:-1], scores[0]) and scores[0] < 0.1


@pytest.mark.parametrize("adds_odds", [True, False])
def test_negative_class_risk_stays_non_negative(adds_odds):
    # Each labelled positive has a unique feature, which encourages overfitting.
    features = Ragged(np.arange(50), np.append(np.arange(51), 50))
    positive_counts = np.append(np.ones(50), 0)
    unlabelled_counts = np.append(np.zeros(50), 500)
    scores = minimise_risk(
        features, positive_counts, unlabelled_counts, 0.3, 50, adds_odds
    ).predict(features)
    assert scores[-1] - 0.3 * scores[:-1].mean() > -0.02


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_toxicity_score_defaults_to_prior_without_positive_labels(spark, texts):
    documents_df = documents_from_texts(spark, texts)
    model = train_toxicity(documents_df, documents_df.limit(0), prior=0.25)
    assert collect_scores(score_toxicity(documents_df, model)) == pytest.approx(
        [0.25] * len(texts)
    )


def test_document_statistics_match_hand_computed_values():
    statistics = compute_document_statistics(
        Ragged.from_texts(["", "a a a a.\nAB#1\nAB#1"])
    )
    ratios = dict(zip(STATISTICS, statistics[1] ** 2))
    assert not statistics[0].any()
    assert ratios["upper_case"] == pytest.approx(4 / 18)
    assert ratios["symbols"] == pytest.approx(2 / 18)
    assert ratios["doubled_words"] == ratios["repeated_words"] == pytest.approx(3 / 6)
    assert ratios["repeated_lines"] == pytest.approx(1 / 3)
    assert ratios["unfinished_lines"] == pytest.approx(2 / 3)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).uniform(-2, 2, (20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0, seed=0)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.03


def test_isotonic_regression_pools_violators():
    fitted = fit_isotonic_regression(
        np.array([0.0, 1, 0, 3, 1]), np.array([1.0, 1, 3, 4, 1])
    )
    assert fitted == pytest.approx([0, 0.25, 0.25, 0.75, 1])


def test_quality_model_is_accurate_and_calibrated_on_unseen_texts(spark, quality_model):
    rng = random.Random(13)
    clean_texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(200)]
    texts = clean_texts + [corrupt_text(rng, text) for text in clean_texts]
    scores = collect_scores(
        score_quality(documents_from_texts(spark, texts), quality_model)
    )
    assert (scores[:200] > 0.5).mean() > 0.97 and (scores[200:] < 0.5).mean() > 0.97
    assert scores[:200].mean() == pytest.approx(0.9, abs=0.05)
    assert scores[200:].mean() == pytest.approx(0.1, abs=0.05)


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    rows = [(None, None), *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (99, LONG_TEXT)]
    scores = collect_scores(
        score_quality(
            with_conflicting_columns(documents_from_rows(spark, rows)), quality_model
        )
    )
    assert len(scores) == len(rows) and ((scores >= 0) & (scores <= 1)).all()
    assert not scores[:5].any() and scores[-1] == pytest.approx(scores[-2])


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_quality_score_defaults_to_half_without_labels(spark, texts):
    documents_df = documents_from_texts(spark, texts)
    model = train_quality(
        documents_df, spark.createDataFrame([], "doc_id BIGINT, quality INT")
    )
    assert collect_scores(score_quality(documents_df, model)).tolist() == [0.5] * len(
        texts
    )

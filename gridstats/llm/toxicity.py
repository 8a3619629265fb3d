"""Toxicity classification with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

No negative labels are needed. Unlabelled texts are a mixture with a known fraction of toxic texts,
the class prior, so the negative risk is the risk on unlabelled texts minus the prior times the risk
on positive (confirmed toxic) ones. Overfitting drives this estimate below zero, in which case
training switches to gradient ascent on it.

Two classifiers are trained on binary word and prefix features, and either can flag a text. One is
additive in odds, so each feature must be predictive on its own and a single insult is enough. The
other is additive in log-odds, so weak signals combine. Weights are sparse and non-negative, so no
amount of surrounding non-toxic text can lower the score of an insult.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.numbers import double
from gridstats.llm.frames import (
    Batches,
    bounded_sample,
    column,
    map_batches,
    map_texts,
    materialise,
    iter_text_blocks,
)
from gridstats.llm.ragged import (
    LETTERS_AND_DIGITS,
    NOT_WHITESPACE,
    Ragged,
    count_pairs,
    lengths_to_offsets,
    mix64,
)
from gridstats.operators.relational import summarise

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: the z-score of a feature's rate in positive versus unlabelled texts,
# and the ratio of its rate in positive texts to its estimated rate in negative ones.
MIN_EXCESS = 2.5
MIN_LIFT = 4
TRAINING_STEPS = 400
TEXTS_PER_STEP = 4096
# L1 penalty, in misclassified positives per unit of weight. It guards against memorising single
# texts, so it decays for features whose support exceeds both 10% of the positives and FEW_TEXTS.
WEIGHT_PENALTY = 0.1
FEW_TEXTS = 3
# Positives are upweighted when there are fewer than this, as a single unlabelled toxic text would
# otherwise outweigh them.
AMPLE_TEXTS = 200
# Keep probability for feature dropout on positives in the additive-odds classifier. Dropout makes
# it learn all predictive words rather than just enough of them to fit the examples.
SHOWN_SHARE = 0.2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _lowercase_words(words: Ragged) -> Ragged:
    """Lowercase words using Unicode case mapping."""
    line = words.with_last(ord(" ")).values.tobytes().decode(errors="replace").lower()
    return Ragged.from_texts([line]).words(NOT_WHITESPACE).spelling


def _word_features(words: Ragged) -> Ragged:
    """Return 64-bit feature keys for each word and its prefixes."""
    starts = words.offsets[:-1]
    lengths = words.lengths
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(words.values, (0, 8)), 8)
    head, tail = (
        windows[pos].view("<u8")[:, 0]
        for pos in (starts, starts + (lengths - 8).clip(0))
    )
    unused_bits = (8 * (8 - lengths).clip(0)).view(np.uint64)
    word_keys = mix64(mix64(head << unused_bits) + lengths.view(np.uint64)) ^ (
        tail << unused_bits
    )
    prefix_keys = [head & np.uint64(256**size - 1) for size in PREFIX_BYTES]
    is_valid = lengths[:, None] >= np.array([0, *PREFIX_BYTES])
    keys = np.column_stack([word_keys, *prefix_keys]).view(np.int64)
    return Ragged(keys[is_valid], lengths_to_offsets(is_valid.sum(axis=1)))


def extract_features(
    texts: Ragged, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, Ragged]:
    """Return the vocabulary (by default all observed keys) and each text's feature indices."""
    words = texts.lower().words(LETTERS_AND_DIGITS)
    distinct_words, codes = words.spelling.distinct()
    keys = _word_features(_lowercase_words(distinct_words))
    vocabulary = pc.unique(keys.values).to_numpy() if vocabulary is None else vocabulary
    indices = pc.fill_null(
        pc.index_in(keys.values, value_set=pa.array(vocabulary)), -1
    ).to_numpy()
    word_features = Ragged(indices, keys.offsets).where(indices >= 0)
    has_features = (word_features.lengths > 0)[codes]
    rows, codes, _ = count_pairs(words.owners()[has_features], codes[has_features])
    matched_features = word_features.take(codes)
    rows, indices, _ = count_pairs(
        rows[matched_features.owners()], matched_features.values
    )
    return vocabulary, Ragged(indices, np.searchsorted(rows, np.arange(len(texts) + 1)))


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float
    adds_odds: bool

    def evidence(self, present: Ragged) -> np.ndarray:
        """Return each feature set's contribution to the log-odds."""
        terms = np.expm1(self.weights) if self.adds_odds else self.weights
        totals = Ragged(terms[present.values], present.offsets).sums()
        return np.log1p(totals) if self.adds_odds else totals

    def predict(self, present: Ragged) -> np.ndarray:
        return sigmoid(self.bias + self.evidence(present))

    def flagged_mass(
        self, present: Ragged, sample_weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the weighted sum of scores and its gradient (model weights first, bias last)."""
        evidence = self.evidence(present)
        rows = present.owners()
        scores = sigmoid(self.bias + evidence)
        logit_grad = sample_weights * scores * (1 - scores)
        evidence_grad = (
            np.exp(self.weights[present.values] - evidence[rows])
            if self.adds_odds
            else 1
        )
        weight_grad = np.bincount(
            present.values, logit_grad[rows] * evidence_grad, len(self.weights)
        )
        return sample_weights @ scores, np.append(weight_grad, logit_grad.sum())


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    classifiers: Sequence[Classifier]

    def predict(self, texts: Ragged) -> np.ndarray:
        _, present = extract_features(texts, self.features)
        return 1 - np.prod(
            [1 - clf.predict(present) for clf in self.classifiers], axis=0
        )


def _init_classifier(
    prior: float, features: int, adds_odds: bool = False
) -> Classifier:
    prior = min(max(prior, 1e-12), 1 - 1e-12)
    return Classifier(np.zeros(features), math.log(prior / (1 - prior)), adds_odds)


def minimise_risk(
    present: Ragged,
    confirmed: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    features: int,
    adds_odds: bool,
    seed: int = 0,
) -> Classifier:
    """Fit a classifier by minimising the non-negative PU risk under the sigmoid loss.

    Each row of `present` is a feature set; `confirmed` and `unlabelled` hold its text counts.
    """
    keep_prob = SHOWN_SHARE if adds_odds else 1
    rng = np.random.default_rng(seed)
    base_penalty = WEIGHT_PENALTY * keep_prob * prior / confirmed.sum()
    support = np.bincount(present.values, confirmed[present.owners()], features)
    support_threshold = max(FEW_TEXTS, confirmed.sum() / 10)
    penalties = (
        base_penalty * (support_threshold / support.clip(support_threshold)) ** 2
    )
    class_weight = np.clip(AMPLE_TEXTS / confirmed.sum(), 1, 1 / keep_prob)
    model = _init_classifier(prior, features, adds_odds)
    momentum = np.zeros(features + 1)

    def sample_batch_weights(counts: np.ndarray) -> np.ndarray:
        """Sample a mini-batch of texts and return each row's fraction of it."""
        batch_size = min(counts.sum(), TEXTS_PER_STEP)
        return (
            rng.multivariate_hypergeometric(counts.astype(np.int64), int(batch_size))
            / batch_size
        )

    for step in range(TRAINING_STEPS):
        positive_weights = prior * sample_batch_weights(confirmed)
        unlabelled_weights = sample_batch_weights(unlabelled)
        rows = np.flatnonzero(positive_weights + unlabelled_weights)
        batch = present.take(rows)
        negative_risk, risk_grad = model.flagged_mass(
            batch, (unlabelled_weights - positive_weights)[rows]
        )
        if negative_risk < 0:
            risk_grad = -risk_grad
        else:
            dropout_batch = batch.where(rng.random(len(batch.values)) < keep_prob)
            risk_grad -= (
                class_weight
                * model.flagged_mass(dropout_batch, positive_weights[rows])[1]
            )
        gradient = risk_grad[:-1] + penalties
        gradient[(model.weights == 0) & (gradient > 0)] = 0
        # The sigmoid loss saturates, so normalise by the largest remaining gradient component.
        direction = gradient / max(np.abs(gradient).max(initial=0), 10 * base_penalty)
        momentum = 0.8 * momentum + 0.2 * np.append(
            direction, 0.02 * np.sign(risk_grad[-1])
        )
        update = (1 - step / TRAINING_STEPS) * momentum
        model.weights, model.bias = (
            np.maximum(model.weights - update[:-1], 0),
            model.bias - update[-1],
        )
    return model


def _select_features(
    examples: DataFrame, confirmed: int, unlabelled: int, prior: float, limit: int
) -> np.ndarray:
    """Select up to `limit` features that are most significantly overrepresented in positives."""

    def count_features(batches: Batches) -> Batches:
        for texts, batch in iter_text_blocks(batches):
            keys, present = extract_features(texts)
            rows = present.owners()
            counts = [
                np.bincount(present.values, batch[label].to_numpy()[rows], len(keys))
                for label in ("confirmed", "unlabelled")
            ]
            columns = [keys, *np.array(counts, np.int32)]
            yield pa.record_batch(columns, ["feature", "confirmed", "unlabelled"])

    # After the arcsine transform, a proportion's standard error depends only on the sample size.
    std_error = double(math.sqrt(1 / confirmed + 1 / unlabelled) / 2)
    ranked_df = (
        summarise(
            map_batches(
                examples,
                count_features,
                "feature BIGINT, confirmed INT, unlabelled INT",
            ),
            ["feature"],
            "sum(confirmed) AS support",
            f"sum(confirmed) / {confirmed} AS of_toxic",
            f"sum(unlabelled) / {unlabelled} AS of_all",
        )
        .withColumn(
            "of_harmless", (F.col("of_all") - prior * F.col("of_toxic")) / (1 - prior)
        )
        .withColumn(
            "excess",
            F.expr(f"(asin(sqrt(of_toxic)) - asin(sqrt(of_all))) / {std_error}"),
        )
        .where(
            f"excess >= {MIN_EXCESS} AND of_toxic >= {MIN_LIFT} * of_harmless AND support >= 2"
        )
        .orderBy(F.desc("excess"), "feature")
    )
    return np.sort(ranked_df.limit(limit).toArrow()["feature"].to_numpy())


def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    key_col: str = "doc_id",
    text_col: str = "text",
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
    max_features: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model with the keys in `confirmed` as positives and all documents as unlabelled.

    `prior` is the fraction of toxic texts in `documents`. Training samples at most `max_confirmed`
    positive and `max_unlabelled` unlabelled documents and uses their full text. Only their feature
    sets, over at most `max_features` features, are collected to the driver. Null keys are skipped,
    duplicate keys count once, and null texts are treated as empty. With no positives, or a prior of
    0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    baseline_model = ToxicityModel(np.zeros(0, np.int64), [_init_classifier(prior, 0)])
    texts = documents.select(
        column(key_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    ids = texts.select("id").where("id IS NOT NULL")
    toxic_ids = (
        confirmed.select(column(key_col).alias("id"))
        .distinct()
        .join(ids, "id", "left_semi")
    )
    labels = bounded_sample(toxic_ids, "id", max_confirmed, seed).selectExpr(
        "id", "1 AS confirmed"
    )
    labels = labels.union(
        bounded_sample(ids, "id", max_unlabelled, seed).selectExpr("id", "0")
    )
    examples = materialise(
        texts.join(F.broadcast(labels), "id")
        .groupBy("id")
        .agg(
            F.max("text").alias("text"),
            F.max("confirmed").alias("confirmed"),
            (1 - F.min("confirmed")).alias("unlabelled"),
        )
        .drop("id"),
        "toxicity-examples",
    )
    sample_sizes = examples.selectExpr("sum(confirmed)", "sum(unlabelled)").first()
    if not all(sample_sizes) or prior in (0, 1):
        return baseline_model
    features = _select_features(examples, *sample_sizes, prior, max_features)
    if not len(features):
        return baseline_model

    def extract_feature_sets(block: Ragged) -> list[pa.Array]:
        return [extract_features(block, features)[1].to_lists()]

    feature_set_counts = (
        map_texts(
            examples,
            "text",
            extract_feature_sets,
            "present ARRAY<INT>",
            ["confirmed", "unlabelled"],
        )
        .groupBy("present")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("unlabelled").alias("unlabelled"),
        )
        .withColumn("order", F.xxhash64("present"))
        .toArrow()
        .sort_by("order")
    )
    present = Ragged.from_lists(feature_set_counts["present"].combine_chunks())
    counts = [
        feature_set_counts[label].to_numpy() for label in ("confirmed", "unlabelled")
    ]
    fit = partial(minimise_risk, present, *counts, prior, len(features), seed=seed)
    return ToxicityModel(features, [fit(adds_odds=True), fit(adds_odds=False)])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    score: str = "score",
) -> DataFrame:
    """Return the `keep` columns (all by default) plus a toxicity `score` between 0 and 1.

    The score replaces any existing column of the same name. Each row is scored independently on its
    full text. Null and empty texts get the model's lowest score.
    """
    return map_texts(
        documents,
        text_col,
        lambda texts: [model.predict(texts)],
        f"{score} DOUBLE",
        keep,
    )

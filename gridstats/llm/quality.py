"""Text quality classifier using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so training reduces
to a small linear system whose normal equations are summed across partitions. Isotonic regression
then calibrates ridge scores to probabilities. It is fitted on leave-one-out scores, which have a
closed form for ridge regression, so no holdout set is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import (
    Batches,
    bounded_sample,
    column,
    map_texts,
    sum_partition_vectors,
)
from gridstats.llm.ragged import (
    NOT_WHITESPACE,
    WHITESPACE,
    Ragged,
    byte_class,
    count_pairs,
    mix64,
)
from gridstats.workspace import checkpoint_with_count

SENTENCE_MARKS = b".!?"
CLAUSE_MARKS = b",;:'\"()-"
SYMBOLS = bytes(
    sorted(set(string.punctuation.encode()) - set(SENTENCE_MARKS + CLAUSE_MARKS))
)
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "line_breaks": b"\n",
    "sentence_marks": SENTENCE_MARKS,
    "clause_marks": CLAUSE_MARKS,
    "symbols": SYMBOLS,
}
STATISTICS = (
    *BYTE_CLASSES,
    "one_byte_words",
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    "byte_entropy",
    "log_word_length",
    "log_words",
)
NOT_LINE_BREAK = byte_class(set(range(256)) - set(b"\r\n"))

# Clip standardised statistics so that outliers score like the most extreme training examples.
CLIP = 3.0
CALIBRATION_BINS = 2048
EXAMPLES_PER_TASK = 10_000
_ROWS_PER_BATCH = 2048


def compute_document_statistics(texts: Ragged) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All statistics are vocabulary-independent."""
    num_texts = len(texts)
    words = texts.words(NOT_WHITESPACE)
    lines = texts.words(NOT_LINE_BREAK)
    byte_counts = np.bincount(
        texts.owners() << 8 | texts.values, minlength=256 * num_texts
    )
    byte_ratios = byte_counts.reshape(num_texts, 256) / texts.lengths.clip(1)[:, None]
    ratios = [
        byte_ratios[:, list(members)].sum(axis=1) for members in BYTE_CLASSES.values()
    ]

    def count_duplicates(row_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        rows, _, counts = count_pairs(row_ids, codes)
        return np.bincount(rows, counts - 1, num_texts)

    lengths = words.spelling.lengths
    row_ids = words.owners()
    codes = words.spelling.distinct()[1]
    rows, _, counts = count_pairs(row_ids, codes)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, rows, counts - 1)
    repeats_previous = (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
    hashes = mix64(codes.view(np.uint64))
    same_text = row_ids[2:] == row_ids[:-2]
    trigrams = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:] >> np.uint64(24)
    word_counts = [
        *(
            words.sum_per_text(mask)
            for mask in (lengths == 1, lengths <= 3, lengths > 15)
        ),
        max_repeats,
        np.bincount(row_ids[1:][repeats_previous], minlength=num_texts),
        np.bincount(rows, counts - 1, num_texts),
        count_duplicates(row_ids[2:][same_text], trigrams[same_text].view(np.int64)),
    ]
    last_bytes = lines.spelling.values[lines.spelling.offsets[1:] - 1]
    line_counts = [
        count_duplicates(lines.owners(), lines.spelling.distinct()[1]),
        lines.sum_per_text(~np.isin(last_bytes, list(SENTENCE_MARKS))),
    ]
    ratios += [count / words.counts.clip(1) for count in word_counts]
    ratios += [count / lines.counts.clip(1) for count in line_counts]
    entropy = -(byte_ratios * np.log(np.where(byte_ratios > 0, byte_ratios, 1))).sum(
        axis=1
    )
    mean_word_length = words.sum_per_text(lengths) / words.counts.clip(1)
    return np.column_stack(
        [*np.sqrt(ratios), entropy, np.log1p(mean_word_length), np.log1p(words.counts)]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map with an intercept term.

    The dot product of two feature vectors approximates `1 + exp(-distance**2 / (2 * bandwidth**2))`.
    """

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        count: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(means), count)
        )
        return cls(means, stddevs, frequencies)

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.means) / self.spreads).clip(
            -CLIP, CLIP
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


def fit_isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `totals / weights` using pool adjacent violators (PAVA)."""
    pools = []
    for pool in np.column_stack([totals, weights, np.ones(len(weights))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, weights, pool_sizes = np.array(pools).T
    return np.repeat(totals / weights, pool_sizes.astype(np.int64))


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    coefficients: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: Ragged) -> np.ndarray:
        statistics = compute_document_statistics(texts)
        batches = np.split(
            statistics, range(_ROWS_PER_BATCH, len(texts), _ROWS_PER_BATCH)
        )
        raw_scores = np.concatenate(
            [self.features(batch) @ self.coefficients for batch in batches]
        )
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return np.interp(raw_scores, self.knots, self.probabilities) * has_words


def _iter_example_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            statistics = (
                rows["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
            yield statistics, rows["label"].to_numpy()


def _fit_scaler(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    exprs = [
        f"{f}(statistics[{i}])"
        for f in ("avg", "stddev_pop")
        for i in range(len(STATISTICS))
    ]
    moments = np.array(examples.selectExpr(*exprs).first(), np.float64)
    means, stddevs = np.nan_to_num(moments).reshape(2, -1)
    return means, stddevs.clip(0.02)


def _fit_ridge(
    examples: DataFrame, feature_map: FourierFeatures, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge coefficients and the inverse of the regularised Gram matrix."""
    num_features = len(feature_map)
    # The Gram matrix is symmetric, so tasks send only its upper triangle and the right-hand side.
    upper = np.triu(np.ones((num_features, num_features + 1), bool))

    def accumulate_equations(batches: Batches) -> np.ndarray:
        total = np.zeros((num_features, num_features + 1))
        for statistics, labels in _iter_example_batches(batches):
            features = feature_map(statistics)
            total += features.T @ np.column_stack([features, labels])
        return total[upper]

    equations = np.zeros(upper.shape)
    equations[upper] = sum_partition_vectors(
        examples, accumulate_equations, int(upper.sum())
    )
    gram = equations[:, :-1] + np.triu(equations[:, :-1], 1).T
    gram_inv = np.linalg.inv(gram + penalty * np.eye(num_features))
    return gram_inv @ equations[:, -1], gram_inv


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    coefficients: np.ndarray,
    gram_inv: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the calibration curve: ascending ridge scores and their probabilities of label 1."""

    def build_histogram(batches: Batches) -> np.ndarray:
        total = np.zeros((3, CALIBRATION_BINS))
        for statistics, labels in _iter_example_batches(batches):
            features = feature_map(statistics)
            leverage = ((features @ gram_inv) * features).sum(axis=1)
            loo_scores = (features @ coefficients - leverage * labels) / (1 - leverage)
            bins = np.searchsorted(
                np.linspace(-0.5, 1.5, CALIBRATION_BINS + 1)[1:-1], loo_scores
            )
            total += [
                np.bincount(bins, term, CALIBRATION_BINS)
                for term in (None, loo_scores, labels)
            ]
        return total.ravel()

    totals = sum_partition_vectors(
        examples, build_histogram, 3 * CALIBRATION_BINS
    ).reshape(3, -1)
    counts, score_sums, label_sums = totals[:, totals[0] > 0]
    if not len(counts):
        return np.zeros(1), np.full(1, 0.5)
    return score_sums / counts, fit_isotonic_regression(label_sums, counts)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    num_frequencies: int = 256,
    bandwidth: float = 6.0,
    penalty: float = 0.05,
    max_examples: int = 200_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on documents whose `label` in `labels` is 1 (good) or 0 (bad).

    At most `max_examples` labels are sampled and broadcast, which avoids shuffling the text.
    `bandwidth` is measured in standard deviations of the statistics. Null keys and other label
    values are skipped, labels for duplicate keys are averaged, and null texts are treated as empty.
    With no training examples, every text that contains words scores 0.5.
    """
    targets = (
        labels.select(
            column(key).alias("id"), column(label).cast("double").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts = documents.select(column(key).alias("id"), column(text).alias("text"))
    labelled = texts.join(
        F.broadcast(bounded_sample(targets, "id", max_examples, seed)), "id"
    )

    def compute_stats(batch: Ragged) -> list:
        offsets = np.arange(len(batch) + 1) * len(STATISTICS)
        return [Ragged(compute_document_statistics(batch).ravel(), offsets).to_lists()]

    statistics = map_texts(
        labelled, "text", compute_stats, "statistics ARRAY<DOUBLE>", ["label"]
    )
    # Each task returns a full system of equations, so use large partitions to amortise that cost.
    examples, num_examples = checkpoint_with_count(
        statistics.repartition(max_examples // EXAMPLES_PER_TASK + 1)
    )
    examples = examples.coalesce(num_examples // EXAMPLES_PER_TASK + 1)
    feature_map = FourierFeatures.draw(
        *_fit_scaler(examples), num_frequencies, bandwidth, seed
    )
    coefficients, gram_inv = _fit_ridge(examples, feature_map, penalty)
    calibration = _fit_calibration(examples, feature_map, coefficients, gram_inv)
    return QualityModel(feature_map, coefficients, *calibration)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
    score: str = "score",
) -> DataFrame:
    """Return the `keep` columns (all by default) plus a `score` column ranging from 0 to 1.

    An existing column of that name is replaced. Each row is scored independently on its full text.
    Null texts and texts without words score 0.
    """
    return map_texts(
        documents, text, lambda texts: [model.predict(texts)], f"{score} DOUBLE", keep
    )

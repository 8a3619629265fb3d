"""A class-factored log-bilinear language model, trained by noise-contrastive estimation (NCE).

The embeddings of the preceding tokens are multiplied by per-position matrices and summed into a
prediction; its dot product with an output embedding scores that output (Mnih and Hinton 2007; Mnih
and Teh 2012). The model first predicts the frequency class, then the token within that class
(Baltescu and Blunsom 2015), so exact normalisation takes two small matrix products instead of one
over the whole vocabulary. Scores are offsets to the log-probabilities of the unigram distribution,
which is also the noise distribution.
"""

from __future__ import annotations

import math

import numpy as np

from gridstats.llm.ragged import Ragged, run_starts

BATCH_TOKENS = 2048
NOISE_SAMPLES = 2
LEARNING_RATE = 0.15
MATRIX_LEARNING_RATE = 0.01
_LOGITS_PER_BATCH = 1 << 17
_SAFE_EXPONENT = 60


def alias_table(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the acceptance probabilities and aliases for Walker's alias method.

    To sample, pick an index uniformly and accept it with its probability, else use its alias.
    """
    accept_probs = weights / weights.mean()
    aliases = np.arange(len(weights))
    small, large = (
        np.flatnonzero(mask).tolist() for mask in (accept_probs < 1, accept_probs >= 1)
    )
    while small and large:
        small_index, large_index = small.pop(), large[-1]
        aliases[small_index] = large_index
        accept_probs[large_index] -= 1 - accept_probs[small_index]
        if accept_probs[large_index] < 1:
            small.append(large.pop())
    return accept_probs, aliases


class LogBilinear:
    """A log-bilinear model over token ids sorted by descending `counts`, which must be positive.

    `boundary` is the token that pads the context at the start of a text. `parameters` is a flat
    array holding the position matrices and the input, output and class embeddings.
    """

    def __init__(
        self,
        counts: np.ndarray,
        boundary: int,
        context: int,
        dimensions: int,
        seed: int,
    ):
        if context < 1 or dimensions < 2 or dimensions % 2:
            raise ValueError(
                "a model needs some context and an even number of dimensions"
            )
        self.size, self.boundary = len(counts), boundary
        self.context = context
        self.dimensions = dimensions
        # Balance classes by total square-root frequency, so frequent tokens are in small classes.
        sqrt_counts = np.sqrt(counts)
        max_classes = math.ceil(math.sqrt(self.size) / 2)
        class_starts = run_starts(
            (
                (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * max_classes
            ).astype(np.int64)
        )
        self.class_offsets = np.append(class_starts, self.size)
        self.classes = np.repeat(
            np.arange(len(class_starts)), np.diff(self.class_offsets)
        )
        self.unigram = counts / counts.sum()
        self.class_shares = np.add.reduceat(self.unigram, class_starts)
        # Noise sampling uses one alias table per class, followed by one over the classes.
        accept_probs, aliases = zip(
            *map(alias_table, [*np.split(counts, class_starts[1:]), self.class_shares])
        )
        self.chances = np.concatenate(accept_probs)
        self.aliases = np.concatenate(list(map(np.add, aliases, self.class_offsets)))

        rng = np.random.default_rng(seed)
        matrices = [np.eye(dimensions) / distance for distance in range(1, context + 1)]
        inputs = rng.normal(0, 0.1, (self.size, dimensions))
        outputs = np.zeros((self.size + len(class_starts), dimensions))
        self.parameters = (
            np.vstack([*matrices, inputs, outputs]).astype(np.float32).ravel()
        )

    def unpack(self) -> tuple[np.ndarray, np.ndarray]:
        rows = self.parameters.reshape(-1, self.dimensions)
        return (
            rows[: self.context * self.dimensions],
            rows[self.context * self.dimensions :],
        )

    def contexts(self, texts: Ragged) -> np.ndarray:
        """Return each token's context window of preceding tokens, nearest first."""
        contexts = np.empty((len(texts.values), self.context), np.int64)
        shifted = texts.values
        for distance in range(self.context):
            shifted = np.roll(shifted, 1)
            shifted[texts.offsets[:-1][texts.lengths > 0]] = self.boundary
            contexts[:, distance] = shifted
        return contexts

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings and predictions, which end in 1 for the bias."""
        matrices, embeddings = self.unpack()
        context_embeddings = embeddings.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predictions = context_embeddings @ matrices
        predictions[:, -1] = 1
        return context_embeddings, predictions

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return each token's natural log-probability, normalised over the whole vocabulary."""
        tokens = texts.values
        contexts = self.contexts(texts)
        outputs = self.unpack()[1][self.size :]
        classes = self.classes[tokens].astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        log_probs = np.empty(len(tokens))
        bounds = np.searchsorted(classes[order], np.arange(len(self.class_offsets)))
        for class_id, (low, high) in enumerate(
            zip(self.class_offsets, self.class_offsets[1:])
        ):
            batch_size = _LOGITS_PER_BATCH // (high - low + len(self.class_shares)) + 1
            for start in range(bounds[class_id], bounds[class_id + 1], batch_size):
                batch = order[start : min(start + batch_size, bounds[class_id + 1])]
                _, predictions = self._predict(contexts.take(batch, axis=0))
                class_log_probs = _log_softmax(
                    outputs[self.size :], self.class_shares, predictions, class_id
                )
                log_probs[batch] = class_log_probs + _log_softmax(
                    outputs[low:high],
                    self.unigram[low:high],
                    predictions,
                    tokens[batch] - low,
                )
        return log_probs

    def draw_candidates(
        self, tokens: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return embedding row indices for each token and its class, then their noise samples."""

        def sample_noise(
            start: np.ndarray | int, count: np.ndarray | int
        ) -> np.ndarray:
            draws = rng.random((NOISE_SAMPLES, len(tokens))) * count
            bins = draws.astype(np.int64)
            indices = start + bins
            return np.where(
                draws - bins < self.chances[indices], indices, self.aliases[indices]
            )

        classes = self.classes[tokens]
        noise_tokens = sample_noise(
            self.class_offsets[classes], np.diff(self.class_offsets)[classes]
        )
        noise_classes = sample_noise(self.size, len(self.class_shares))
        return self.size + np.column_stack(
            [tokens, self.size + classes, *noise_tokens, *noise_classes]
        )

    def gradients(
        self, contexts: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return NCE loss gradients as (matrix gradients, embedding rows, embedding gradients)."""
        matrices, embeddings = self.unpack()
        context_embeddings, predictions = self._predict(contexts)
        outputs = embeddings.take(candidates, axis=0)
        logits = np.einsum("bd,bkd->bk", predictions, outputs) - math.log(NOISE_SAMPLES)
        errors = 0.5 + 0.5 * np.tanh(0.5 * logits)
        errors[:, :2] -= 1
        prediction_grads = np.einsum("bk,bkd->bd", errors, outputs)
        prediction_grads[:, -1] = 0

        is_active = np.zeros(len(embeddings), bool)
        is_active[contexts], is_active[candidates] = True, True
        active_rows = np.flatnonzero(is_active)
        grad_indices = np.empty(len(embeddings), np.int64)
        grad_indices[active_rows] = np.arange(len(active_rows))
        grads = np.zeros((len(active_rows), self.dimensions), np.float32)
        # View the gradients as complex numbers to scatter-add two floats at a time.
        packed_grads = grads.view(np.complex64)
        flat_indices = np.arange(packed_grads.size).reshape(packed_grads.shape)
        output_grads = np.einsum("bk,bd->bkd", errors, predictions)
        for rows, row_grads in (
            (contexts, prediction_grads @ matrices.T),
            (candidates, output_grads),
        ):
            targets = flat_indices.take(grad_indices[rows], axis=0).ravel()
            np.add.at(
                packed_grads.ravel(), targets, row_grads.ravel().view(np.complex64)
            )
        return context_embeddings.T @ prediction_grads, active_rows, grads


def _log_softmax(
    outputs: np.ndarray,
    priors: np.ndarray,
    predictions: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    logits = outputs @ predictions.T
    if np.abs(outputs).sum(axis=1).max() * np.abs(predictions).max() > _SAFE_EXPONENT:
        logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predictions))] + np.log(
        priors[targets]
    )
    return target_logits - np.log(
        priors.astype(np.float32) @ np.exp(logits, out=logits)
    )


class Trainer:
    """Updates a model's parameters in place using AdaGrad with one step size per embedding."""

    def __init__(
        self,
        model: LogBilinear,
        rng: np.random.Generator,
        initial_accumulator: float = 1.0,
    ):
        self.model, self.random = model, rng
        matrices, embeddings = model.unpack()
        self.matrix_history = np.full(matrices.shape, initial_accumulator, np.float32)
        self.vector_history = np.full(len(embeddings), initial_accumulator, np.float32)

    def learn(self, texts: Ragged) -> None:
        """Run one training pass over the tokens of `texts`, in random order."""
        model = self.model
        order = self.random.permutation(len(texts.values))
        contexts = model.contexts(texts).take(order, axis=0)
        tokens = texts.values[order]
        matrices, embeddings = model.unpack()
        for start in range(0, len(order), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            candidates = model.draw_candidates(tokens[batch], self.random)
            matrix_grads, active_rows, grads = model.gradients(
                contexts[batch], candidates
            )
            self.matrix_history += matrix_grads**2
            matrices -= (
                MATRIX_LEARNING_RATE * matrix_grads / np.sqrt(self.matrix_history)
            )
            self.vector_history[active_rows] += (
                np.einsum("vd,vd->v", grads, grads) / model.dimensions
            )
            grads *= (LEARNING_RATE / np.sqrt(self.vector_history[active_rows]))[
                :, None
            ]
            embeddings[active_rows] = embeddings.take(active_rows, axis=0) - grads

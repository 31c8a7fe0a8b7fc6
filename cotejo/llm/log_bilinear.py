"""NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007) over token ids.

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A token's score
is its log prior plus the dot product of that vector with its output embedding. Training uses noise-contrastive
estimation (NCE) with noise sampled from the prior (Mnih and Teh, 2012), so it needs no normalisation. Scoring
normalises exactly with a two-level hierarchical softmax: first over token classes, then within the class.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cotejo.llm.batches import lengths_to_offsets, ranges

_TOKENS_PER_STEP = 4096
_TOKENS_PER_NOISE_DRAW = 64
_TOKENS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class ModelConfig:
    """Model sizes and training hyperparameters. ``dimensions`` must be even."""

    classes: int = 128
    class_size: int = 128
    dimensions: int = 16
    context: int = 2
    noise_samples: int = 8
    learning_rate: float = 0.3

    @property
    def tokens(self) -> int:
        """The number of token ids. The next id is reserved for padding before the start of a text."""
        return self.classes * self.class_size

    @property
    def shortlist(self) -> int:
        """The number of token ids that represent a single word. The rest are hash buckets for all other words."""
        return self.tokens // 2

    def tables(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the weights into views: input embeddings, context matrices, and class and token output embeddings."""
        return np.split(
            weights,
            np.cumsum([self.tokens + 1, self.context * self.dimensions, self.classes]),
        )

    def initial_weights(self) -> np.ndarray:
        """Return initial weights. The output embeddings are zero, so the untrained model equals its prior."""
        n_rows = 2 * self.tokens + 1 + self.context * self.dimensions + self.classes
        inputs, mixing, _, _ = self.tables(
            weights := np.zeros((n_rows, self.dimensions), np.float32)
        )
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        mixing[:] = np.tile(np.eye(self.dimensions), (self.context, 1))
        return weights


class LogBilinear:
    """A log-bilinear model with its own copy of ``weights``. ``prior`` holds each token's probability, 0 if unused."""

    def __init__(
        self, config: ModelConfig, prior: np.ndarray, weights: np.ndarray, seed: int = 0
    ) -> None:
        self.shape, self.weights = config, weights.copy()
        self._inputs, self._mixing, self._class_vectors, self._token_vectors = (
            config.tables(self.weights)
        )
        by_class = np.maximum(prior, 1e-30).reshape(config.classes, config.class_size)
        self._class_bias, self._token_bias = (
            np.log(p).astype(np.float32) for p in (by_class.sum(axis=1), by_class)
        )
        self._cumulative = np.cumsum(prior)
        self._random = np.random.default_rng(seed)
        self._squares = np.ones(len(weights), np.float32)

    def contexts(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's preceding context, nearest first, for concatenated texts of the given lengths."""
        positions = ranges(0, lengths)
        lags = range(1, self.shape.context + 1)
        return np.column_stack(
            [
                np.where(positions >= n, np.roll(tokens, n), self.shape.tokens)
                for n in lags
            ]
        )

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one shuffled epoch using noise-contrastive estimation and row-wise AdaGrad."""
        contexts = self.contexts(tokens, lengths)
        order = self._random.permutation(len(tokens))
        order = np.resize(
            order, -(-len(order) // _TOKENS_PER_NOISE_DRAW) * _TOKENS_PER_NOISE_DRAW
        )
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch_idx = order[start : start + _TOKENS_PER_STEP]
            draws = self._random.random(
                (len(batch_idx) // _TOKENS_PER_NOISE_DRAW, self.shape.noise_samples)
            )
            noise = np.searchsorted(
                self._cumulative, draws * self._cumulative[-1], "right"
            )
            grad = self.gradient(
                contexts.take(batch_idx, axis=0), tokens[batch_idx], noise
            )
            self._squares += (squared_norms := np.einsum("ij,ij->i", grad, grad))
            active = np.flatnonzero(squared_norms > 0)
            rates = self.shape.learning_rate / np.sqrt(self._squares[active])
            self.weights[active] = (
                self.weights.take(active, axis=0)
                + grad.take(active, axis=0) * rates[:, None]
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood. Each block of consecutive targets shares a ``noise`` row."""
        grad_inputs, grad_mixing, grad_classes, grad_tokens = self.shape.tables(
            grad := np.zeros_like(self.weights)
        )
        embedded = self._inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = embedded @ self._mixing
        size = self.shape.class_size
        grad_predicted = _nce_backward(
            predicted, targets // size, noise // size, self._class_vectors, grad_classes
        )
        grad_predicted += _nce_backward(
            predicted, targets, noise, self._token_vectors, grad_tokens
        )
        grad_mixing += embedded.T @ grad_predicted
        _scatter_add(grad_inputs, contexts, grad_predicted @ self._mixing.T)
        return grad

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        classes, members = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        vectors = self._token_vectors.reshape(
            self.shape.classes, self.shape.class_size, -1
        )
        result = np.empty(len(targets))
        for class_id, (class_start, class_end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            for start in range(class_start, class_end, _TOKENS_PER_PRODUCT):
                batch_idx = order[start : min(start + _TOKENS_PER_PRODUCT, class_end)]
                embedded = self._inputs.take(
                    contexts.take(batch_idx, axis=0), axis=0
                ).reshape(len(batch_idx), -1)
                predicted = (embedded @ self._mixing).T
                class_logp = _log_softmax(
                    self._class_vectors @ predicted, self._class_bias, class_id
                )
                token_logp = _log_softmax(
                    vectors[class_id] @ predicted,
                    self._token_bias[class_id],
                    members[batch_idx],
                )
                result[batch_idx] = class_logp + token_logp
        return result


def _nce_backward(
    predicted: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
    vectors: np.ndarray,
    grad_vectors: np.ndarray,
) -> np.ndarray:
    """Accumulate the output embedding gradient into ``grad_vectors`` and return the gradient for ``predicted``.

    The prior is both the score bias and the noise distribution, so it cancels out of the odds.
    """
    n_samples = noise.shape[1]
    grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
    target_vectors = vectors.take(targets, axis=0)
    noise_vectors = vectors.take(noise, axis=0)
    target_error = (
        n_samples
        / (
            n_samples
            + np.exp(np.minimum(np.einsum("ij,ij->i", predicted, target_vectors), 50))
        )[:, None]
    )
    noise_error = (
        n_samples / (n_samples + np.exp(np.minimum(grouped @ noise_vectors.mT, 50))) - 1
    )
    _scatter_add(grad_vectors, targets, target_error * predicted)
    _scatter_add(grad_vectors, noise, noise_error.mT @ grouped)
    return target_error * target_vectors + (noise_error @ noise_vectors).reshape(
        predicted.shape
    )


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``table[rows] += values``, accumulating over duplicate row indices.

    ``np.add.at`` is only fast on flat arrays and its cost is per element, so float pairs are viewed as complex numbers.
    """
    n_pairs = table.shape[1] // 2
    flat_idx = (rows.reshape(-1, 1) * n_pairs + np.arange(n_pairs)).ravel()
    np.add.at(
        table.view(np.complex64).reshape(-1),
        flat_idx,
        values.view(np.complex64).reshape(-1),
    )


def _log_softmax(
    logits: np.ndarray, bias: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Add ``bias`` and return the log-softmax of each column of ``logits`` at its target row."""
    logits += bias[:, None]
    logits -= logits.max(axis=0)
    return logits[targets, np.arange(logits.shape[1])] - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )

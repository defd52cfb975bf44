"""A small feed-forward network that predicts a masked symbol from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds ``reach`` context symbols on each side, then applies one hidden layer and a softmax over all ``symbols``.

    The weights are passed in and returned as one flat vector, so that Spark can average them across tasks.
    """

    symbols: int
    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    batch_size: int = 512

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return a weight vector initialized with small random values."""
        size = sum(map(math.prod, self._shapes()))
        return np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the symbol at each of ``positions``, given its context."""
        result = np.empty(len(positions), weights.dtype)
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = positions[start : start + _SCORING_BATCH_SIZE]
            *_, exp_logits = self._forward(weights, sequence, batch)
            result[start : start + len(batch)] = np.log(
                exp_logits[sequence[batch], np.arange(len(batch))]
                / exp_logits.sum(axis=0)
            )
        return result

    def gradient(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood at ``positions``."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers(weights)
        context, inputs, hidden, output_grad = self._forward(
            weights, sequence, positions
        )
        output_grad *= 1 / output_grad.sum(axis=0)
        output_grad[sequence[positions], np.arange(len(positions))] -= 1
        hidden_grad = output_weights.T @ output_grad * (1 - hidden**2)
        embedding_grad = np.zeros(embeddings.size, weights.dtype)
        embedding_indices = (
            np.arange(embeddings.size).reshape(embeddings.shape).take(context, axis=0)
        )
        np.add.at(
            embedding_grad,
            embedding_indices.ravel(),
            (hidden_grad.T @ hidden_weights).ravel(),
        )
        grads = (
            embedding_grad,
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
            output_grad @ hidden.T,
            output_grad.sum(axis=1),
        )
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=weights.dtype
        ) / len(positions)

    def trained(
        self,
        weights: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        rate: float,
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam (Kingma and Ba, 2015) over the shuffled ``positions``."""
        positions = np.random.default_rng(len(positions)).permutation(positions)
        mean = np.zeros_like(weights)
        variance = np.zeros_like(weights)
        for step, start in enumerate(range(0, len(positions), self.batch_size), 1):
            gradient = self.gradient(
                weights, sequence, positions[start : start + self.batch_size]
            )
            mean = 0.9 * mean + 0.1 * gradient
            variance = 0.99 * variance + 0.01 * gradient**2
            weights = weights - rate / (1 - 0.9**step) * mean / (
                np.sqrt(variance / (1 - 0.99**step)) + 1e-6
            )
        return weights

    def _forward(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the contexts, inputs, hidden activations and unnormalized probabilities.

        The first two have one row per position, and the last two have one column per position.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        context = sequence.take(
            positions
            + [[offset] for offset in range(-self.reach, self.reach + 1) if offset]
        ).T
        inputs = embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(hidden_weights @ inputs.T + hidden_bias)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return context, inputs, hidden, np.exp(logits, out=logits)

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for rows, columns in self._shapes():
            layers.append(
                weights[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return layers

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.symbols, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.symbols, self.hidden),
            (self.symbols, 1),
        ]

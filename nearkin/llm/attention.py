"""A small causal self-attention network in NumPy, with backpropagation and an Adam optimizer.

The model takes batches of fixed-length windows of input symbols and predicts a class at every position. One hidden
layer combines each position's embedding with the output of a single attention head with learned relative position bias.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

# Clip attention scores to this magnitude so the softmax is stable without subtracting the maximum.
_SCORE_LIMIT = 30

# Exponentials are computed with exp2, which is much faster than exp.
_LOG2_E = math.log2(math.e)

# Matrix products with up to this many rows use the BLAS code path that does not copy its operands.
_BLOCK_ROWS = 256


class Weights(NamedTuple):
    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    direct: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ModelShape(NamedTuple):
    """Model dimensions: vocabulary size, number of classes, embedding width (must be even) and window length."""

    symbols: int
    classes: int = 32
    width: int = 16
    window: int = 32

    def initial(self, seed: int = 0) -> np.ndarray:
        """Return a randomly initialized flat parameter vector, with attention biased towards nearby positions."""
        size = sum(int(np.prod(shape)) for shape in self._shapes())
        parameters = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        self.weights(parameters).distance_bias[:] = -2 * np.log(
            np.maximum(np.arange(self.window), 1)
        )
        return parameters

    def weights(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter vector into views of the individual weight arrays."""
        parts = np.split(
            parameters, np.cumsum([np.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes()))

    def _shapes(self) -> list[tuple[int, ...]]:
        square = (self.width, self.width)
        output_shapes = [(self.classes, self.width), (self.classes, 1)]
        return [
            (self.symbols, self.width),
            square,
            square,
            square,
            (self.window,),
            square,
            *output_shapes,
        ]


class ForwardPass:
    """Forward pass over a batch of windows, caching the activations needed for backpropagation.

    Attention is causal, so right padding does not affect earlier positions. The first ``context_length`` positions
    are attended to but produce no predictions; gradients are only supported when ``context_length`` is 0.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, context_length: int = 0
    ) -> None:
        self.weights, self.inputs = weights, inputs
        window = inputs.shape[1]
        self.distance = np.subtract.outer(
            np.arange(context_length, window), np.arange(window)
        )
        self.embedded = weights.embedding.take(inputs, axis=0)
        self.by_column = np.ascontiguousarray(self.embedded.mT)
        self.pairing = weights.query @ weights.key.T * _LOG2_E
        query_embeddings = np.ascontiguousarray(self.embedded[:, context_length:])
        self.probes = _blocked_matmul(query_embeddings, self.pairing)

        attention = self.probes @ self.by_column
        np.exp2(
            attention.clip(
                -_SCORE_LIMIT * _LOG2_E, _SCORE_LIMIT * _LOG2_E, out=attention
            ),
            out=attention,
        )
        attention *= np.exp(weights.distance_bias)[self.distance] * (self.distance >= 0)
        # Defer softmax normalization until after the weighted sum, where the rows are narrower.
        self.attention, self.totals = attention, _blocked_matmul(
            attention, np.ones_like(self.embedded[0])
        )
        self.mixed = attention @ self.embedded
        self.mixed /= self.totals

        hidden = _blocked_matmul(query_embeddings, weights.direct)
        hidden += _blocked_matmul(self.mixed, weights.value)
        self.hidden = np.tanh(hidden, out=hidden)
        # The output bias is applied as a factor, exp(bias), when the exponentiated logits are summed or gathered.
        logits = _blocked_matmul(hidden, weights.output.T * _LOG2_E)
        self.odds = np.exp2(logits, out=logits)
        self.factors = np.exp(weights.output_bias)
        self.odds_total = _blocked_matmul(self.odds, self.factors).ravel()

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each position."""
        target_odds = self.odds.take(self._cells(targets)) * self.factors.take(
            targets.ravel()
        )
        return np.log(target_odds / self.odds_total).reshape(targets.shape)

    def gradient(self, targets: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over ``loss_mask``. Overwrites cached activations; call only once."""
        weights, embedded = self.weights, self.embedded
        scale = loss_mask.ravel() / (int(loss_mask.sum()) * self.odds_total)
        scales = np.repeat(scale, embedded.shape[-1]).reshape(embedded.shape)
        # Multiplying these errors by the bias factors and the scale gives the gradient with respect to the logits.
        errors = self.odds
        errors.ravel()[self._cells(targets)] -= self.odds_total / self.factors.take(
            targets.ravel()
        )
        scaled_hidden = self.hidden * scales
        d_output = _sum_outer_products(errors, scaled_hidden) * self.factors
        scales -= np.multiply(scaled_hidden, self.hidden, out=scaled_hidden)
        d_hidden = np.multiply(
            _blocked_matmul(errors, weights.output * self.factors), scales, out=scales
        )

        d_mixed = _blocked_matmul(d_hidden, weights.value.T)
        d_mixed /= self.totals
        d_mixed_base2 = d_mixed * (1 / _LOG2_E)
        d_scores = d_mixed_base2 @ self.by_column
        d_scores -= _blocked_matmul(
            np.multiply(d_mixed_base2, self.mixed, out=d_mixed_base2),
            np.ones_like(self.by_column[0]),
        )
        d_scores *= self.attention
        d_queries = d_scores @ embedded
        d_query_key = _sum_outer_products(embedded, d_queries) * _LOG2_E

        d_embedded = _blocked_matmul(d_hidden, weights.direct.T)
        d_embedded += _blocked_matmul(d_queries, self.pairing.T)
        d_embedded += self.attention.mT @ d_mixed
        d_embedded += d_scores.mT @ self.probes
        grads = Weights(
            embedding=_scatter_add(self.inputs, d_embedded, len(weights.embedding)),
            query=d_query_key @ weights.key,
            key=d_query_key.T @ weights.query,
            value=_sum_outer_products(self.mixed, d_hidden),
            distance_bias=np.bincount(
                np.abs(self.distance).ravel(), d_scores.sum(axis=0).ravel()
            )
            * _LOG2_E,
            direct=_sum_outer_products(embedded, d_hidden),
            output=d_output,
            output_bias=scale @ errors.reshape(len(scale), -1) * self.factors.T,
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=embedded.dtype)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, self.odds.size, self.odds.shape[-1]) + targets.ravel()


def train_with_adam(
    shape: ModelShape,
    start: np.ndarray,
    batches: Iterable[tuple[np.ndarray, ...]],
    lr_schedule: Callable[[int], float],
) -> np.ndarray:
    """Run one Adam step per ``(inputs, targets, loss_mask)`` batch and return the trained parameters.

    ``lr_schedule`` maps the number of positions trained on so far to a learning rate. Embedding updates are sparse:
    a step touches only the rows used by its batch, so the update cost does not depend on the vocabulary size.
    """
    parameters, positions_seen = start.copy(), 0
    weights = shape.weights(parameters)
    local_index = np.zeros(shape.symbols, np.intp)
    embedding, dense_params = weights.embedding, parameters[weights.embedding.size :]
    # First and second moment estimates of each gradient.
    moments, dense_moments = (
        np.zeros((len(part), 2, *part.shape[1:]), start.dtype)
        for part in (embedding, dense_params)
    )
    for step, (inputs, targets, loss_mask) in enumerate(batches, 1):
        is_used = np.zeros(shape.symbols, bool)
        is_used[inputs] = True
        used_symbols = np.flatnonzero(is_used)
        local_index[used_symbols] = np.arange(len(used_symbols))
        batch_weights = weights._replace(
            embedding=weights.embedding.take(used_symbols, axis=0)
        )
        # The epsilon keeps the moments of zero-gradient parameters from decaying into slow subnormal floats.
        gradient = (
            ForwardPass(batch_weights, local_index.take(inputs)).gradient(
                targets, loss_mask
            )
            + 1e-15
        )

        lr = lr_schedule(positions_seen) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        embedding_grad, dense_grad = np.split(gradient, [batch_weights.embedding.size])
        batch_moments = moments.take(used_symbols, axis=0)
        embedding[used_symbols] -= lr * _compute_adam_update(
            embedding_grad.reshape(batch_weights.embedding.shape), batch_moments
        )
        moments[used_symbols] = batch_moments
        dense_params -= lr * _compute_adam_update(dense_grad, dense_moments)
        positions_seen += np.count_nonzero(loss_mask)
    return parameters


def _compute_adam_update(gradient: np.ndarray, moments: np.ndarray) -> np.ndarray:
    moments[:, 0] = first_moment = 0.9 * moments[:, 0] + 0.1 * gradient
    moments[:, 1] = second_moment = 0.99 * moments[:, 1] + 0.01 * gradient * gradient
    return first_moment / (np.sqrt(second_moment) + 1e-7)


def _split_into_blocks(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(
        -1, math.gcd(vectors.size // vectors.shape[-1], _BLOCK_ROWS), vectors.shape[-1]
    )


def _blocked_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(vectors) @ np.ascontiguousarray(matrix)).reshape(
        *vectors.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _scatter_add(
    row_indices: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum vectors by row index. The cost is per element, so pairs of components are added as complex numbers."""
    pairs = vectors.view(np.result_type(vectors, np.complex64))
    sums = np.zeros((num_rows, pairs.shape[-1]), pairs.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(row_indices, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return sums.view(vectors.dtype)

"""Single-layer causal self-attention in NumPy: forward pass, gradients and context windows.

The layer uses a class-factored softmax: it predicts the next token's *class*, and
P(token) = P(class) * P(token | class), with the second factor fixed. This keeps the softmax small
while still summing to 1 over the vocabulary. With a single head, the key and value projections
fold into the query and feed-forward matrices.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

from cardsift.llm.ragged import Ragged, concat_ranges

# Exponents are converted to base 2 because exp2 is twice as fast as exp.
_LOG2_E = math.log2(math.e)
# Clipping exponents prevents overflow and is cheaper than subtracting the maximum of each short row.
_MAX_EXPONENT = 30 * _LOG2_E
# Rows per matmul block, sized so that BLAS can multiply the blocks without repacking them.
_BLOCK_ROWS = 128


class Windows(NamedTuple):
    """Sliding context windows in which every token is scored as a target exactly once.

    Window ``i`` is ``stretches[starts[i]]`` and scores positions ``first[i]`` to ``stop[i] - 1``.
    """

    stretches: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    rows: np.ndarray
    length: int

    @classmethod
    def over(cls, token_ids: Ragged, length: int, overlap: int) -> Windows:
        """Build sliding windows. Each row must end with EOS, which doubles as the next row's BOS."""
        stride = length - overlap
        window_counts = np.maximum(1, -(-(token_ids.lengths - overlap) // stride))
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_offsets = stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        tokens = np.concatenate(
            [
                token_ids.values[-1:],
                token_ids.values,
                np.zeros(length, token_ids.values.dtype),
            ]
        )
        first = np.where(window_offsets > 0, overlap, 0)
        stop = token_ids.lengths[row_indices] - window_offsets
        window_view = np.lib.stride_tricks.sliding_window_view(tokens, length + 1)
        return cls(
            window_view,
            token_ids.offsets[row_indices] + window_offsets,
            first,
            stop,
            row_indices,
            length,
        )

    def batch(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, targets and loss mask, with one row per selected window."""
        tokens = self.stretches[self.starts[indices]].astype(np.intp)
        positions = np.arange(self.length)
        loss_mask = (positions >= self.first[indices, None]) & (
            positions < self.stop[indices, None]
        )
        return tokens[:, :-1], tokens[:, 1:], loss_mask


class _ForwardPass(NamedTuple):
    """Forward-pass activations.

    ``odds`` holds the exponentiated logits without the class biases. ``total_odds`` is the softmax
    denominator, which includes them.
    """

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


class Weights(NamedTuple):
    tokens: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        class_priors: np.ndarray,
        context_length: int,
        width: int,
        seed: int,
    ) -> Weights:
        """Initialize random weights that predict the class priors regardless of context."""
        sample_normal = np.random.default_rng(seed).normal
        params = (
            sample_normal(0, 0.3, (vocab_size, width)),
            sample_normal(0, 0.1, (context_length, width)),
            sample_normal(0, 1 / width, (width, width)),
            sample_normal(0, width**-0.5, (width, 2 * width)),
            sample_normal(0, width**-0.5, (width, 2 * width)),
            np.zeros((2 * width, len(class_priors))),
            np.log(class_priors),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def filled_from(self, flat_params: np.ndarray) -> Weights:
        """Unflatten a parameter vector into new weights with the same shapes as these."""
        chunks = np.split(
            flat_params.astype(self.tokens.dtype),
            np.cumsum([param.size for param in self])[:-1],
        )
        return Weights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each target class's natural log-probability, given the inputs up to its position.

        ``classes`` may cover only the trailing positions of each window. Earlier positions then
        serve only as context and get no predictions.
        """
        activations = self._forward(inputs, inputs.shape[1] - classes.shape[1])
        target_exp_logits = activations.odds.take(
            _flat_indices(activations.odds, classes)
        )
        log_probs = np.log(target_exp_logits / activations.total_odds).reshape(
            classes.shape
        )
        return log_probs + self.output_bias.take(classes)

    def gradients(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Return the unique input token IDs and the gradients of the summed negative log-likelihood.

        The gradient for ``tokens`` is sparse, with one row per unique token ID.
        """
        (
            embeddings,
            keys,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            normalizer,
        ) = self._forward(inputs)
        flat_mask = loss_mask.ravel().astype(exp_logits.dtype)
        # The logit gradient is ``errors * row_scale * class_scale``. The scale factors are applied
        # to the smaller operands it is multiplied with instead of to ``errors``.
        errors = exp_logits
        row_scale = flat_mask / normalizer
        class_scale = np.exp(self.output_bias)
        errors.ravel()[
            _flat_indices(exp_logits, classes)
        ] -= normalizer / class_scale.take(classes.ravel())
        scaled_relu_mask = (hidden > 0).astype(exp_logits.dtype)
        scaled_relu_mask *= row_scale[:, None]
        d_hidden = _blocked_matmul(errors, (self.output * class_scale).T)
        d_hidden *= scaled_relu_mask
        hidden *= scaled_relu_mask

        d_context = _blocked_matmul(d_hidden, self.from_context.T).reshape(
            embeddings.shape
        )
        d_scores = d_context @ keys
        d_scores -= _row_sums(d_context * context)[..., None]
        d_scores *= attention
        d_queries = d_scores @ embeddings
        d_embeddings = _blocked_matmul(d_hidden, self.from_token.T).reshape(
            embeddings.shape
        )
        d_embeddings += _blocked_matmul(d_queries, self.query.T)
        d_embeddings += attention.swapaxes(1, 2) @ d_context
        d_embeddings += d_scores.swapaxes(1, 2) @ queries

        unique_ids, d_tokens = _sum_by_token(
            inputs.ravel(), _flatten_to_2d(d_embeddings), len(self.tokens)
        )
        return unique_ids, Weights(
            tokens=d_tokens,
            positions=d_embeddings.sum(axis=0),
            query=_sum_outer_products(embeddings, d_queries),
            from_token=_sum_outer_products(embeddings, d_hidden),
            from_context=_sum_outer_products(context, d_hidden),
            output=_sum_outer_products(hidden, errors) * class_scale,
            output_bias=row_scale @ errors * class_scale,
        )

    def _forward(self, inputs: np.ndarray, prefix_length: int = 0) -> _ForwardPass:
        embeddings = self.tokens.take(inputs, axis=0)
        embeddings += self.positions
        query_inputs = np.ascontiguousarray(embeddings[:, prefix_length:])
        queries = _blocked_matmul(query_inputs, self.query)
        keys = _batch_transpose(embeddings)
        attention = _exp2_in_place(queries * _LOG2_E @ keys)
        attention *= _causal_mask(inputs.shape[1], attention.dtype)[prefix_length:]
        attention *= np.reciprocal(_row_sums(attention))[..., None]
        context = attention @ embeddings
        hidden = _blocked_matmul(_flatten_to_2d(query_inputs), self.from_token)
        hidden += _blocked_matmul(_flatten_to_2d(context), self.from_context)
        hidden.clip(0, np.inf, out=hidden)
        exp_logits = _exp2_in_place(_blocked_matmul(hidden, self.output * _LOG2_E))
        normalizer = exp_logits @ np.exp(self.output_bias)
        return _ForwardPass(
            embeddings,
            keys,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            normalizer,
        )


class Adagrad:
    """Adagrad optimizer that trains a copy of the weights, with sparse token embedding updates."""

    def __init__(self, start: Weights, rate: float) -> None:
        self.weights = start.filled_from(start.flat())
        self._squares = Weights(*map(np.ones_like, start))
        self._rate = rate

    def step(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        unique_ids, gradients = self.weights.gradients(inputs, classes, loss_mask)
        for param, accumulator, gradient in zip(
            self.weights, self._squares, gradients, strict=True
        ):
            if param is self.weights.tokens:
                param_rows = param.take(unique_ids, axis=0)
                accumulator_rows = accumulator.take(unique_ids, axis=0)
                self._move(param_rows, accumulator_rows, gradient)
                param[unique_ids], accumulator[unique_ids] = (
                    param_rows,
                    accumulator_rows,
                )
            else:
                self._move(param, accumulator, gradient)

    def _move(
        self, param: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray
    ) -> None:
        accumulator += gradient * gradient
        gradient /= np.sqrt(accumulator)
        gradient *= self._rate
        param -= gradient


@cache
def _causal_mask(length: int, dtype: np.dtype) -> np.ndarray:
    return np.tri(length, dtype=dtype)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _blocks(values: np.ndarray) -> np.ndarray:
    width = values.shape[-1]
    return values.reshape(-1, math.gcd(values.size // width, _BLOCK_ROWS), width)


def _blocked_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_blocks(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding rows."""
    return (_blocks(left).swapaxes(1, 2) @ _blocks(right)).sum(axis=0)


def _batch_transpose(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.swapaxes(1, 2))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, several times faster than ``sum`` on short rows."""
    return (_flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        values.shape[:-1]
    )


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    if max(values.max(), -values.min()) > _MAX_EXPONENT:
        values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp2(values, out=values)


def _flat_indices(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Return the flat index of the selected column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + column_indices.ravel()


def _sum_by_token(
    token_ids: np.ndarray, rows: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by token ID and return the unique IDs with their summed rows."""
    positions = np.arange(len(token_ids))
    index_by_token = np.empty(vocab_size, np.intp)
    index_by_token[token_ids] = positions
    unique_mask = index_by_token[token_ids] == positions
    unique_indices = np.flatnonzero(unique_mask)
    duplicate_indices = np.flatnonzero(~unique_mask)
    unique_ids = token_ids[unique_indices]
    sums = rows.take(unique_indices, axis=0)
    width = rows.shape[1]
    index_by_token[unique_ids] = width * positions[: len(unique_ids)]
    scatter_indices = (
        np.arange(width)[:, None] + index_by_token[token_ids[duplicate_indices]]
    )
    np.add.at(
        sums.ravel(),
        scatter_indices.ravel(),
        rows.take(duplicate_indices, axis=0).T.ravel(),
    )
    return unique_ids, sums

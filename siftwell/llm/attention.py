"""A small causal self-attention network in NumPy, with manual backpropagation.

Sequences are split into chunks of `STRIDE` positions. A context window spans a chunk and the previous one, so windows
overlap by half. Each window predicts only its second half, so every position is scored once and attends to at least
`STRIDE` earlier positions where available. Windows from multiple sequences are batched for masked attention.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from siftwell.llm.arrays import segment_offsets, concat_ranges

STRIDE = 8
WINDOW = 2 * STRIDE

# Relative distance (query position minus key position) within a window. Negative values are future positions.
_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
_MAX_LOGIT = 35
_SQUARINGS = 8


class Chunks(NamedTuple):
    """Sequences in rows of `STRIDE` positions. `real` is 0 on padding; `opens` flags chunks with no prior context."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, inputs: np.ndarray, targets: np.ndarray, lengths: np.ndarray) -> Chunks:
        """Build chunks from concatenated sequences. Each starts a new chunk, so sequences stay independent."""
        chunk_offsets = segment_offsets(-(-lengths // STRIDE))
        positions = concat_ranges(chunk_offsets[:-1] * STRIDE, lengths)
        padded = np.zeros((3, chunk_offsets[-1] * STRIDE), np.int16)
        padded[0, positions], padded[1, positions], padded[2, positions] = (
            inputs,
            targets,
            1,
        )
        is_start = np.zeros(chunk_offsets[-1], bool)
        is_start[chunk_offsets[:-1]] = True
        return cls(*padded.reshape(3, -1, STRIDE), is_start)

    def take(self, indices: np.ndarray) -> Chunks:
        """Select chunks by index. A chunk that no longer follows its predecessor is marked as a sequence start."""
        has_gap = np.diff(indices, prepend=-2) != 1
        return Chunks(
            self.inputs[indices],
            self.targets[indices],
            self.real[indices],
            self.opens[indices] | has_gap,
        )


class Weights(NamedTuple):
    """Views into a flat array of parameters or gradients."""

    embeddings: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Embedding, single-head attention with a learned relative position bias, a residual connection and a softmax.

    With a single head, only the product of the query and key projections matters, so they are fused into one matrix.
    """

    n_inputs: int
    width: int
    n_outputs: int

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return a flat parameter array initialized with small random values."""
        return (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(math.prod, self._shapes())))
            .astype(np.float32)
        )

    def weights(self, parameters: np.ndarray) -> Weights:
        """Split the flat parameter array into one view per weight tensor."""
        bounds = itertools.pairwise(
            itertools.accumulate(map(math.prod, self._shapes()), initial=0)
        )
        return Weights(
            *(
                parameters[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, self._shapes())
            )
        )

    def log_probabilities(
        self, parameters: np.ndarray, chunks: Chunks, batch_chunks: int = 2048
    ) -> np.ndarray:
        """Return the total log probability (natural log) of each chunk's targets."""
        weights = self.weights(parameters)
        result = np.zeros(len(chunks.opens))
        for start in range(0, len(result), batch_chunks):
            context_start = max(start - 1, 0)
            stop = min(start + batch_chunks, len(result))
            batch = chunks.take(np.arange(context_start, stop))
            exp_logits = _ForwardPass(weights, batch).odds
            probs = exp_logits.ravel()[
                _flat_target_indices(batch, self.n_outputs)
            ] / _row_sums(exp_logits)
            result[start:stop] = _row_sums(
                np.log(probs).reshape(-1, STRIDE) * batch.real
            )[start - context_start :]
        return result

    def gradient(self, parameters: np.ndarray, batch: Chunks) -> np.ndarray:
        """Return the gradient of the batch's mean cross-entropy loss."""
        weights = self.weights(parameters)
        flat_gradient = np.zeros_like(parameters)
        gradient = self.weights(flat_gradient)
        forward = _ForwardPass(weights, batch)
        loss_weights = (batch.real.ravel() / np.count_nonzero(batch.real)).astype(
            parameters.dtype
        )

        d_logits = forward.odds
        d_logits *= (loss_weights / _row_sums(d_logits))[:, None]
        d_logits.ravel()[_flat_target_indices(batch, self.n_outputs)] -= loss_weights
        gradient.output[:] = forward.hidden.T @ d_logits
        d_embedded = d_logits @ weights.output.T

        gradient.value[:] = forward.mixed.T @ d_embedded
        d_mixed = d_embedded @ weights.value.T
        d_scores = _reshape_to_chunks(d_mixed) @ forward.windows.mT
        d_scores -= _row_sums(d_mixed * forward.mixed).reshape(-1, STRIDE, 1)
        d_scores *= forward.attention
        np.add.at(gradient.distance_bias, _DISTANCE, d_scores.sum(axis=0))

        d_queries = (d_scores @ forward.windows).reshape(-1, self.width)
        gradient.query[:] = forward.embedded.T @ d_queries
        d_embedded += d_queries @ weights.query.T
        # Each window supplies both keys and values, so a single matmul computes the sum of both gradients.
        d_windows = np.hstack((d_scores, forward.attention)).mT @ np.hstack(
            (forward.queries, _reshape_to_chunks(d_mixed))
        )
        _reshape_to_chunks(d_embedded)[:] += d_windows[:, STRIDE:]
        _reshape_to_chunks(d_embedded)[:-1] += d_windows[1:, :STRIDE]

        input_ids = batch.inputs.ravel().astype(np.intp)
        for dim in range(self.width):
            np.add.at(gradient.embeddings[:, dim], input_ids, d_embedded[:, dim])
        return flat_gradient

    def _shapes(self) -> tuple[tuple[int, ...], ...]:
        proj_shape = (self.width, self.width)
        return (
            (self.n_inputs, self.width),
            proj_shape,
            proj_shape,
            (WINDOW,),
            (self.width, self.n_outputs),
        )


class _ForwardPass:
    """Forward pass over a batch, caching activations for backpropagation. `odds` holds unnormalized probabilities."""

    def __init__(self, weights: Weights, batch: Chunks) -> None:
        padded = weights.embeddings.take(
            np.append(np.zeros(STRIDE, np.intp), batch.inputs), axis=0
        )
        shape = (len(batch.opens), WINDOW, padded.shape[1])
        self.embedded = padded[STRIDE:]
        self.windows = as_strided(
            padded,
            shape,
            (STRIDE * padded.strides[0], *padded.strides),
            writeable=False,
        )
        self.queries = _reshape_to_chunks(self.embedded @ weights.query)

        self.attention = _approx_exp(self.queries @ self.windows.mT)
        self.attention *= np.exp(weights.distance_bias[_DISTANCE]) * (_DISTANCE >= 0)
        self.attention[batch.opens, :, :STRIDE] = 0
        self.attention *= (1 / _row_sums(self.attention))[..., None]
        self.mixed = (self.attention @ self.windows).reshape(self.embedded.shape)
        self.hidden = self.embedded + self.mixed @ weights.value
        self.odds = _approx_exp(self.hidden @ weights.output)


def _reshape_to_chunks(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, STRIDE, values.shape[1])


def _approx_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate the exponential in place as (1 + x/256)^256, which is three times faster than a scalar `exp`.

    Callers normalize each row, so probabilities still sum to 1 and rows with very large logits can safely be shifted.
    """
    if logits.max() > _MAX_LOGIT:
        logits -= np.maximum(logits.max(axis=-1, keepdims=True) - _MAX_LOGIT, 0)
    np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    logits *= 2.0**-_SQUARINGS
    logits += 1
    for _ in range(_SQUARINGS):
        np.square(logits, out=logits)
    return logits


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For a short axis, a matmul is several times faster than `sum`."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _flat_target_indices(batch: Chunks, n_outputs: int) -> np.ndarray:
    return (
        np.arange(0, batch.targets.size * n_outputs, n_outputs) + batch.targets.ravel()
    )

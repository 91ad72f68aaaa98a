"""A small byte-level convolutional neural network implemented in NumPy.

Bytes are embedded and convolved with filters of kernel size ``WIDTH``. Each text is split into
chunks with 50% overlap. Filter activations are max-pooled per chunk and fed through a hidden layer.
Chunk logits are averaged before the sigmoid, so the probability is normalised for text length and
every part of the text contributes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from streamlens.llm.texts import Ragged, utf8_bytes

WIDTH = 8
STRIDE = 64
CHUNK_SYMBOLS = 2 * STRIDE + WIDTH - 1

_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 24
_POSITIONS_PER_BATCH = 256 * STRIDE
_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that predicts 0.5 for every text."""
        params = [
            rng.normal(0, 0.5, (_PADDING + 1, _EMBEDDING)),
            rng.normal(0, (WIDTH * _EMBEDDING) ** -0.5, (WIDTH * _EMBEDDING, _FILTERS)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.zeros(1),
        ]
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        symbols, offsets = _pad_texts(texts)
        stride_maxima = np.concatenate(
            [
                self._stride_maxima(
                    symbols[start : start + _POSITIONS_PER_BATCH + WIDTH - 1]
                )
                for start in range(0, offsets[-1], _POSITIONS_PER_BATCH)
            ]
        )
        chunk_logits = (
            self._profiles(np.maximum(stride_maxima[:-1], stride_maxima[1:]))
            @ self.output
        )
        stride_offsets = offsets // STRIDE
        chunk_logits[stride_offsets[1:-1] - 1] = 0
        logit_sums = np.add.reduceat(
            chunk_logits, stride_offsets[:-1], dtype=np.float64
        )
        return _sigmoid(logit_sums / (np.diff(stride_offsets) - 1) + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients for ``chunks`` of shape (texts, chunks, symbols)."""
        n_texts, chunks_per_text, _ = chunks.shape
        symbols = sliding_window_view(
            chunks.reshape(n_texts * chunks_per_text, -1), WIDTH, axis=1
        )
        windows = self.embedding.take(symbols, axis=0).reshape(*symbols.shape[:2], -1)
        feature_maps = windows @ self.filters
        max_indices = np.arange(len(symbols))[:, None], feature_maps.argmax(axis=1)
        pooled = feature_maps[(*max_indices, np.arange(_FILTERS))]
        activations = self._profiles(pooled)
        logits = (activations @ self.output).reshape(n_texts, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        logit_grad = (_sigmoid(logits) - labels) / n_texts
        chunk_logit_grad = np.repeat(logit_grad, chunks_per_text) / chunks_per_text
        hidden_grad = np.outer(chunk_logit_grad, self.output) * (activations > 0)
        pooled_grad = hidden_grad @ self.hidden.T
        embedded_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        active_symbols = symbols[max_indices].ravel()
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(active_symbols, grad, _PADDING + 1)
                    for grad in embedded_grad.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", windows[max_indices], pooled_grad),
            pooled.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ chunk_logit_grad,
            logit_grad.sum(keepdims=True),
        )

    def _stride_maxima(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the convolution and max-pool each filter over every stride.

        Windows that start ``WIDTH`` apart are contiguous in memory, so no copy is needed.
        """
        embedded = self.embedding.take(symbols, axis=0)
        n_positions = len(symbols) - WIDTH + 1
        maxima = embedded[:n_positions].reshape(-1, WIDTH * _EMBEDDING) @ self.filters
        for offset in range(1, WIDTH):
            windows = embedded[offset : offset + n_positions].reshape(
                -1, WIDTH * _EMBEDDING
            )
            np.maximum(maxima, windows @ self.filters, out=maxima)
        return maxima.reshape(-1, STRIDE // WIDTH, _FILTERS).max(axis=1)

    def _profiles(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def sample_chunks(texts: pa.Array, count: int) -> np.ndarray:
    """Sample ``count`` evenly spaced chunks from each text, repeating chunks for short texts."""
    symbols, offsets = _pad_texts(texts)
    n_chunks = np.diff(offsets)[:, None] // STRIDE - 1
    starts = (
        offsets[:-1, None]
        + n_chunks * (2 * np.arange(count) + 1) // (2 * count) * STRIDE
    )
    return symbols[starts[:, :, None] + np.arange(CHUNK_SYMBOLS)]


def train(
    chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Fit with Adam on class-balanced batches, then correct the output bias for the class prior.

    If either class is missing, training is skipped and the network predicts the smoothed prior.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    batch_labels = np.repeat(np.float32([0, 1]), _TEXTS_PER_CLASS)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, 1 + steps * all(map(len, class_indices))):
        text_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        chunk_indices = rng.integers(
            chunks.shape[1], size=(len(text_indices), _CHUNKS_PER_TEXT)
        )
        gradients = network.gradients(
            chunks[text_indices[:, None], chunk_indices], batch_labels
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[0] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _pad_texts(texts: pa.Array) -> Ragged:
    """Pad each text to a multiple of ``STRIDE``, with a minimum of two strides.

    The padding ensures that no convolution window includes bytes from two texts.
    """
    encoded = utf8_bytes(texts)
    sizes = STRIDE * np.maximum(2, -(-(encoded.sizes() + WIDTH - 1) // STRIDE))
    padded = Ragged.of_sizes(
        np.full(sizes.sum() + WIDTH - 1, _PADDING, np.uint16), sizes
    )
    for start, text_bytes in zip(
        (padded.offsets + WIDTH - 1).tolist(), encoded.lists()
    ):
        padded.values[start : start + len(text_bytes)] = text_bytes
    return padded


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

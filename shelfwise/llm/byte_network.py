"""A small byte-level convolutional text classifier in NumPy.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, global max pooling and
one hidden layer to produce a logit. The text's probability is the sigmoid of the mean chunk logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm.boosting import sigmoid

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_BYTES = 5
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 16

# Padding for texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"

# Number of chunks per forward pass, which bounds memory use regardless of text length.
_CHUNKS_PER_BLOCK = 32


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into rows of ``CHUNK_BYTES`` bytes, aligning the last with its end. Empty text yields one chunk."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]
    ]


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise with random weights and a zero output layer, so every text has probability 0.5."""

        def init_weights(n_inputs: int, n_outputs: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_inputs, n_outputs)).astype(np.float32)

        window_size = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            embedding=init_weights(256, EMBEDDING_SIZE, 0.5),
            filters=init_weights(window_size, FILTERS, window_size**-0.5),
            filter_bias=np.full(FILTERS, -1, np.float32),
            hidden=init_weights(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probability(self, text: bytes) -> float:
        chunks, logit_sum = split_into_chunks(text), 0.0
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            feature_maps = (
                self._windows(chunks[start : start + _CHUNKS_PER_BLOCK]) @ self.filters
            )
            logit_sum += float(
                self._head(feature_maps.max(axis=1) + self.filter_bias)[1].sum()
            )
        return float(sigmoid(logit_sum / len(chunks)))

    def loss_and_gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy loss and its gradients. Every text must have the same number of chunks."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        feature_maps = windows @ self.filters
        rows = np.arange(len(chunks))[:, None]
        max_indices = feature_maps.argmax(axis=1)
        pooled = feature_maps[rows, max_indices, np.arange(FILTERS)] + self.filter_bias
        hidden, logits = self._head(pooled)
        logits = logits.reshape(-1, chunks_per_text).mean(axis=1)

        grad_logits = np.repeat(sigmoid(logits) - labels, chunks_per_text) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            rows, max_indices
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        gradient = ByteNetwork(
            embedding=np.stack(
                [np.bincount(argmax_bytes, grad, 256) for grad in grad_embedded.T],
                axis=1,
            ),
            filters=np.einsum("cfw,cf->wf", windows[rows, max_indices], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradient

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return hidden, hidden @ self.output + self.output_bias


def train_network(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    steps: int,
    batch_size: int = 32,
    chunks_per_text: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. Each step samples a batch of texts, then chunks from each."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    labels = np.asarray(labels, np.float32)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(texts) else 0):
        batch_indices = rng.integers(len(texts), size=batch_size)
        batch = np.stack(
            [
                texts[i][rng.integers(len(texts[i]), size=chunks_per_text)]
                for i in batch_indices
            ]
        )
        _, gradient = network.loss_and_gradient(batch, labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks. The bytes of a chunk are embedded, convolved with
learned filters and max-pooled. A hidden layer maps the pooled activations to chunk features, which
are averaged over all chunks to produce a single probability.

Pooling runs separately over two interleaved halves of each chunk, and the hidden layer also
receives the L1 distance between the two results. That distance is close to zero for repetitive
text, regardless of which words are repeated.
"""

from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 256
SYMBOL_DTYPE = np.dtype("<u2")

_STRIDE = 224
_PAD_SYMBOL = 256
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 24
_CHUNK_BATCH_SIZE = 16

# Segment length in positions. Consecutive segments alternate between the two halves of a chunk.
_TURN = 14
_GAP_SCALE = 0.5

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam.

    Each of the `steps` updates samples `batch_docs` texts per class and `batch_chunks` chunks per
    text. Gaussian `noise` on the pooled activations and `weight_decay` reduce overfitting on small
    training sets.
    """

    steps: int = 800
    batch_docs: int = 20
    batch_chunks: int = 2
    learning_rate: float = 0.01
    noise: float = 3.0
    weight_decay: float = 0.5
    seed: int = 0


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks of symbols, one chunk per row.

    The last chunk is aligned to the end of the text, so only texts shorter than a chunk are padded.
    """
    symbols = np.full(max(len(text), CHUNK_BYTES), _PAD_SYMBOL, SYMBOL_DTYPE)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(symbols) - CHUNK_BYTES
    windows = np.ndarray(
        (last_start + 1, CHUNK_BYTES),
        SYMBOL_DTYPE,
        symbols,
        strides=symbols.strides * 2,
    )
    return windows[[*range(0, last_start, _STRIDE), last_start]]


class ByteNetwork:
    """Binary text classifier over raw bytes. Predicts 0.5 for every text until trained."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.5, (_PAD_SYMBOL + 1, _EMBEDDING)),
            "filters": rng.normal(0, 0.2, (_WIDTH * _EMBEDDING, _FILTERS)),
            "filter_bias": np.full(_FILTERS, -1.0),
            "hidden": rng.normal(0, 0.1, (_FILTERS + 1, _HIDDEN)),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights: Weights = {
            name: array.astype(np.float32) for name, array in weights.items()
        }

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that the whole text has label 1."""
        chunks = split_into_chunks(text)
        batches = (
            chunks[i : i + _CHUNK_BATCH_SIZE]
            for i in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        activations = (self._responses(self._windows(batch)) for batch in batches)
        pooled = np.concatenate(
            [activation.max(axis=1).max(axis=2) for activation in activations]
        )
        return float(self._combine(self._features(self._summary(pooled))[None])[0])

    def fit(
        self,
        chunked_texts: list[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        """Train on chunked texts. With fewer than two classes, only the class prior is learned."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            rng = np.random.default_rng(config.seed)
            optimizer = _AdamOptimizer(self.weights, config.weight_decay)
            for step in range(config.steps):
                doc_indices = np.concatenate(
                    [
                        rng.choice(indices, config.batch_docs)
                        for indices in class_indices
                    ]
                )
                batch = np.stack(
                    [
                        rng.choice(chunked_texts[i], config.batch_chunks)
                        for i in doc_indices
                    ]
                )
                learning_rate = config.learning_rate * min(
                    1, 2 * (1 - step / config.steps)
                )
                noise = rng.normal(0, config.noise, (batch[..., 0].size, _FILTERS))
                optimizer.step(
                    self.gradients(batch, labels[doc_indices], noise)[1], learning_rate
                )
        # Batches are class-balanced, so add the prior log odds to correct the output bias.
        self.weights["output_bias"] += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )

    def gradients(
        self, batch: np.ndarray, labels: np.ndarray, noise: np.ndarray | float = 0.0
    ) -> tuple[float, Weights]:
        """Return the mean log loss and its gradients for a batch of texts with equal chunk counts."""
        n_texts, n_chunks, _ = batch.shape
        chunks = batch.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        activations = (
            self._responses(windows)
            .swapaxes(1, 2)
            .reshape(len(chunks), 2, -1, _FILTERS)
        )
        pooled, (segment, offset) = activations.max(axis=2), np.divmod(
            activations.argmax(axis=2), _TURN
        )
        hidden_input = self._summary(pooled)
        hidden_input[:, :_FILTERS] += noise
        features = self._features(hidden_input)
        probs = self._combine(features.reshape(n_texts, n_chunks, _HIDDEN))

        grad_logits = np.repeat((probs - labels) / len(chunks), n_chunks).astype(
            features.dtype
        )
        grad_hidden = grad_logits[:, None] * self.weights["output"] * (1 - features**2)
        grad_maxima, grad_gap = np.hsplit(
            grad_hidden @ self.weights["hidden"].T, [_FILTERS]
        )
        gap_sign = np.sign(pooled - pooled[:, ::-1])
        grad_pooled = (1 + gap_sign) / 2 * grad_maxima[
            :, None
        ] + gap_sign * _GAP_SCALE * grad_gap[:, None]

        # Max pooling only propagates gradients to each filter's argmax windows.
        chunk_idx = np.arange(len(chunks))[:, None, None]
        argmax_idx = (2 * segment + np.arange(2)[:, None]) * _TURN + offset
        grad_windows = (grad_pooled[..., None] * self.weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        symbols = chunks[
            chunk_idx[..., None], argmax_idx[..., None] + np.arange(_WIDTH)
        ].ravel()
        grad_embedding = [
            np.bincount(symbols, column, _PAD_SYMBOL + 1) for column in grad_windows.T
        ]
        loss = -np.log(np.where(labels == 1, probs, 1 - probs).clip(1e-12)).mean()
        return loss, {
            "embedding": np.column_stack(grad_embedding),
            "filters": np.einsum(
                "chf,chfw->wf", grad_pooled, windows[chunk_idx, argmax_idx]
            ),
            "filter_bias": grad_maxima.sum(axis=0),
            "hidden": hidden_input.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the byte embeddings, indexed by chunk and position."""
        embedded = self.weights["embedding"].take(chunks, axis=0)
        shape = (len(chunks), CHUNK_BYTES - _WIDTH + 1, _WIDTH * _EMBEDDING)
        return np.ndarray(shape, embedded.dtype, embedded, strides=embedded.strides)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the filter activations with axes (chunk, segment, half, segment offset, filter)."""
        flat_windows = np.ascontiguousarray(windows).reshape(-1, windows.shape[2])
        return (flat_windows @ self.weights["filters"]).reshape(
            len(windows), -1, 2, _TURN, _FILTERS
        )

    def _summary(self, pooled: np.ndarray) -> np.ndarray:
        """Return each chunk's biased filter maxima and the scaled L1 distance between its halves."""
        gap = _GAP_SCALE * np.abs(pooled[:, 0] - pooled[:, 1]).sum(
            axis=1, keepdims=True
        )
        return np.hstack([pooled.max(axis=1) + self.weights["filter_bias"], gap])

    def _features(self, hidden_input: np.ndarray) -> np.ndarray:
        return np.tanh(
            hidden_input @ self.weights["hidden"] + self.weights["hidden_bias"]
        )

    def _combine(self, features: np.ndarray) -> np.ndarray:
        logits = (
            features.mean(axis=1) @ self.weights["output"] + self.weights["output_bias"]
        )
        return 1 / (1 + np.exp(-logits.astype(float)))


class _AdamOptimizer:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            if gradient.ndim > 1:
                self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )

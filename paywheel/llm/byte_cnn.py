"""A small convolutional network that classifies fixed-length windows of bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paywheel.llm.arrays import byte_view, ragged_indices

WINDOW = 128
FILTER_WIDTHS = (2, 3, 4)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter to cover every position in a text.
STRIDE = WINDOW - _MAX_FILTER_WIDTH + 1

_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
_PAD_BYTE = 0x20
# Lookup table for input bytes: lowercases ASCII letters and maps ASCII whitespace to a space.
_NORMALISED_BYTES = np.frombuffer(
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")),
    np.uint8,
)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows covering ``texts``, with each window's text index and unpadded byte length."""
    data, offsets = byte_view(texts)
    text_idx, window_idx = ragged_indices(-(-np.diff(offsets) // STRIDE))
    starts = offsets[text_idx] + window_idx * STRIDE
    lengths = np.minimum(offsets[text_idx + 1] - starts, WINDOW)
    windows = sliding_window_view(
        np.pad(_NORMALISED_BYTES.take(data), (0, WINDOW)), WINDOW
    )[starts]
    return _mask_padding(windows, lengths), text_idx, lengths


class ByteCnn(NamedTuple):
    """Byte embeddings, filters of several widths, max pooling over the window, and a softmax layer.

    Narrower filters are zero-padded so that all widths can be applied in a single matrix multiplication.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        filters_per_width: int,
        steps: int,
        seed: int,
    ) -> "ByteCnn":
        """Train with Adam using class-balanced sampling. ``labels`` are zero-based class indices."""
        rng = np.random.default_rng(seed)
        counts = np.bincount(labels)
        sorted_idx = np.argsort(labels, kind="stable")
        model = cls.untrained(len(counts), filters_per_width, rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_labels = rng.integers(len(counts), size=_BATCH_SIZE)
            batch = windows[
                sorted_idx[
                    (counts.cumsum() - counts)[batch_labels]
                    + rng.integers(counts[batch_labels])
                ]
            ]
            # Truncate about half of the windows so the model learns to handle short texts and the ends of long ones.
            batch = _mask_padding(batch, rng.integers(8, 2 * WINDOW, _BATCH_SIZE))
            step_size = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                model,
                model.gradients(batch, batch_labels),
                first_moments,
                second_moments,
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    @classmethod
    def untrained(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteCnn":
        """Create a model with randomly initialised weights."""
        mask = _filter_mask(filters_per_width * len(FILTER_WIDTHS))
        params = (
            rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, mask.shape) * mask,
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), 16):
            _, feature_maps = self._convolve(windows[start : start + 16])
            pooled[start : start + 16] = feature_maps.max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, feature_maps = self._convolve(windows)
        max_idx = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_idx, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = (grad_logits @ self.output.T) * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_idx, grad_hidden[None], 0)
        grad_feature_maps = grad_feature_maps.reshape(len(patches), -1)
        grad_embedded = (grad_feature_maps @ self.filters.T).reshape(-1, _EMBEDDING_DIM)
        byte_ids = _patch_bytes(windows).ravel()
        return ByteCnn(
            np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embedded.T]
            ),
            (patches.T @ grad_feature_maps) * _filter_mask(len(self.filter_bias)),
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, indexed by (position, window, filter)."""
        patches = self.embeddings.take(_patch_bytes(windows), axis=0).reshape(
            -1, len(self.filters)
        )
        return patches, (patches @ self.filters).reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask(n_filters: int) -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _patch_bytes(windows: np.ndarray) -> np.ndarray:
    return sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)


def _mask_padding(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW) < lengths[:, None], windows, np.uint8(_PAD_BYTE))

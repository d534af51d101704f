"""Executor-side array helpers. A batch of texts is represented as a contiguous byte buffer with offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that spreads the input over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the sizes of consecutive runs."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets of each text within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, about ``size`` bytes or elements each. No value is split."""
    ends = (
        values.offsets.to_numpy()[1:]
        if pa.types.is_list(values.type)
        else byte_view(values)[1][1:]
    )
    bounds = run_offsets(ends // size)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield values[start:end]


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words(NamedTuple):
    """Word spans for a batch of texts, delimited by ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        data, text_offsets = byte_view(texts)
        in_word = np.pad(non_whitespace_mask(data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        return cls(
            data,
            starts,
            np.flatnonzero(prev_in_word & is_boundary),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (blocks[positions] << excess_bits)
                + remaining.view(np.uint64) * HASH_MULTIPLIER
            )

        hashes = hash_block(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        run_idx, block_idx = ragged_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        byte_offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute a 64-bit hash of the word n-gram beginning at each index in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset:][starts]
    return hashes

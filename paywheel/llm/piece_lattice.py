"""Segment words into subword pieces: build a lattice with a suffix array, then relax its edges in position order."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paywheel.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    ragged_indices,
    iter_slices,
)
from paywheel.llm.piece_model import PieceModel

_INDEXED_BYTES = 1 << 18
# The direct-mapped cache of piece pairs has about a million slots, indexed by hash.
_SLOT_BITS = 20
# The smallest code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class Edges(NamedTuple):
    """Lattice edges, one per occurrence of a piece in a text."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    def borders(self, size: int) -> np.ndarray:
        """Return a mask of the positions from 0 to ``size`` that no edge crosses.

        The spans between these boundaries are segmented independently.
        """
        max_ends = np.zeros(size + 1, np.int64)
        np.maximum.at(max_ends, self.starts + 1, self.ends)
        return np.maximum.accumulate(max_ends) == np.arange(size + 1)

    def by_position(self, is_boundary: np.ndarray) -> Iterator["Edges"]:
        """Group edges by their end offset within their span, in ascending order. Each group covers all spans."""
        positions = ragged_indices(np.diff(np.flatnonzero(is_boundary)))[1]
        positions = positions.astype(np.min_scalar_type(positions.max()))[self.ends - 1]
        order = np.argsort(positions, kind="stable")
        offsets = sizes_to_offsets(np.bincount(positions)).tolist()
        starts, ends, ids = (values[order] for values in self)
        return (
            Edges(starts[layer], ends[layer], ids[layer])
            for layer in map(slice, offsets, offsets[1:])
        )


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted by at least the first ``depth`` symbols of each suffix.

    Replacing keys with their ranks requires a sort, so it is only done when two keys no longer fit in one integer.
    """
    keys = np.cumsum(np.bincount(symbols) > 0)[symbols]
    span = 1
    while span < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        keys = keys * (keys.max() + 1) + np.pad(keys, (0, span))[span:]
        span = 2 * span
    return np.argsort(keys)


class PieceFinder:
    """Finds every occurrence of every piece in a text."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._depth = int(self._lengths.max())
        alphabet, char_indices = np.unique(
            code_points("".join(model.pieces)), return_inverse=True
        )
        self._symbols = np.zeros(alphabet[-1] + 2, np.uint16)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        # Padding a piece with the minimum and maximum symbol gives the range of suffixes that start with it.
        bounds = np.zeros((2, len(model.pieces), self._depth), ">u2")
        bounds[1] = 0xFFFF
        bounds[:, *ragged_indices(self._lengths)] = char_indices + 1
        # Search in sorted order for CPU cache locality: consecutive searches mostly visit the same suffixes.
        self._ids = np.argsort(self._as_keys(bounds[0]))[
            np.count_nonzero(self._lengths == 0) :
        ]
        self._bounds = self._as_keys(bounds[:, self._ids])

    def edges(self, codes: np.ndarray, gaps: np.ndarray) -> Edges:
        """Find all piece occurrences in the code points ``codes``. No piece matches the characters at ``gaps``.

        A character that is not itself a piece gets an edge with the unknown id, so the lattice always has a path.
        """
        symbols = self._symbols.take(codes, mode="clip")
        symbols[gaps] = 0
        order = suffix_array(symbols, self._depth)
        suffixes = sliding_window_view(
            np.pad(symbols, (0, self._depth - 1)).astype(">u2"), self._depth
        )
        suffixes = self._as_keys(suffixes[order])
        lower = np.searchsorted(suffixes, self._bounds[0])
        upper = np.searchsorted(suffixes, self._bounds[1], "right")
        piece_indices, match_offsets = ragged_indices(upper - lower)
        starts = order[lower[piece_indices] + match_offsets]
        ids = self._ids[piece_indices]
        lengths = self._lengths[ids]
        unknown_starts = np.delete(np.arange(len(codes)), starts[lengths == 1])
        ids = np.pad(ids, (0, len(unknown_starts)), constant_values=self._unknown_id)
        return Edges(
            np.append(starts, unknown_starts),
            np.append(starts + lengths, unknown_starts + 1),
            ids,
        )

    def _as_keys(self, symbols: np.ndarray) -> np.ndarray:
        """View rows of big-endian symbols as byte strings, preserving their sort order."""
        return np.ascontiguousarray(symbols).view(f"S{2 * self._depth}")[..., 0]


class UnigramRelaxation:
    """Viterbi relaxation for unigram models: keep the last edge of the best path. Ties go to the longer edge."""

    def __init__(self, model: PieceModel):
        self._scores = np.array(model.scores)
        self._scores[model.unknown_id] = (
            min(score for score, piece in zip(model.scores, model.pieces) if piece) - 10
        )

    def relax(self, layers: Iterable[Edges], is_boundary: np.ndarray) -> np.ndarray:
        """Return the last piece id in the segmentation of the prefix ending at each position."""
        best_scores = np.full(len(is_boundary), -inf)
        backpointers = np.zeros(len(is_boundary), np.int64)
        for starts, ends, ids in layers:
            scores = (
                np.where(is_boundary[starts], 0, best_scores[starts])
                + self._scores[ids]
            )
            np.maximum.at(best_scores, ends, scores)
            np.maximum.at(
                backpointers,
                ends,
                (scores == best_scores[ends]) * (ends - starts << 32 | ids),
            )
        return backpointers & 0xFFFFFFFF


class BpeRelaxation:
    """Edge relaxation for BPE models, whose scores are merge priorities and are not additive along a path.

    A sequence of pieces is a valid BPE encoding if and only if encoding the text of each adjacent pair yields that same
    pair. Only one of the edges ending at a position can therefore extend the segmentation of the preceding text.
    """

    def __init__(self, model: PieceModel):
        self._pieces = model.pieces
        self._unknown_id = model.unknown_id
        self._scores = {
            piece: score for piece, score in zip(model.pieces, model.scores) if piece
        }
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def relax(self, layers: Iterable[Edges], is_boundary: np.ndarray) -> np.ndarray:
        """Return the last piece id in the segmentation of the prefix ending at each position."""
        last_ids = np.zeros(len(is_boundary), np.int64)
        for starts, ends, ids in layers:
            is_valid = self._verdicts(
                np.where(is_boundary[starts], self._unknown_id, last_ids[starts]) << 31
                | ids
            )
            last_ids[ends[is_valid]] = ids[is_valid]
        return last_ids

    @cached_property
    def _slots(self) -> np.ndarray:
        """Cache of previously checked pairs, each with its ``_can_follow`` result in the lowest bit."""
        return np.full(1 << _SLOT_BITS, -1)

    def _verdicts(self, pairs: np.ndarray) -> np.ndarray:
        slots = (pairs.view(np.uint64) * HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self._slots[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            distinct, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            lefts, rights = (
                map(self._pieces.__getitem__, side.tolist())
                for side in np.divmod(distinct, 1 << 31)
            )
            new_entries = distinct << 1 | np.fromiter(
                map(self._can_follow, lefts, rights), bool
            )
            self._slots[slots[cache_misses]] = entries[cache_misses] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    def _can_follow(self, left: str, right: str) -> bool:
        """Replay the merges within both pieces and check that no merge across their boundary takes priority."""
        if not left or not right:
            return not right or self._history(right)[-1][1] == right
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, head, _ = next(right_history)
            elif left_score > -inf:
                left_score, _, tail = next(left_history)
            else:
                return head == right

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each step of running BPE on the piece's text."""
        if piece not in self._histories:
            parts, history = list(piece), []
            while True:
                scores = [
                    self._scores.get(left + right, -inf)
                    for left, right in zip(parts, parts[1:])
                ]
                history.append(
                    (best_score := max(scores, default=-inf), parts[0], parts[-1])
                )
                if best_score == -inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece] = history
        return self._histories[piece]


class WordSegmenter:
    """Encodes each word in a batch as a list of piece ids."""

    def __init__(self, model: PieceModel):
        self._finder = PieceFinder(model)
        self._rule = BpeRelaxation(model) if model.is_bpe else UnigramRelaxation(model)
        self._unknown_id = model.unknown_id
        self._byte_ids = np.array(
            [model.byte_ids.get(byte, model.unknown_id) for byte in range(256)]
        )
        self._lengths = np.array([len(piece) or 1 for piece in model.pieces])

    def __call__(self, words: pa.Array) -> pa.Array:
        chunks = [
            self._segment(batch.to_pylist())
            for batch in iter_slices(words, _INDEXED_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _segment(self, words: list[str]) -> pa.Array:
        codes = code_points("\n".join([*words, ""]))
        word_offsets = sizes_to_offsets([len(word) + 1 for word in words])
        edges = self._finder.edges(codes, gaps=word_offsets[1:] - 1)
        is_boundary = edges.borders(len(codes))
        last_ids = self._rule.relax(edges.by_position(is_boundary), is_boundary)

        is_piece_end = is_boundary.copy()
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            positions = positions - self._lengths[last_ids[positions]]
            positions = positions[~is_boundary[positions]]
            is_piece_end[positions] = True
        is_piece_end[word_offsets] = False

        # Byte fallback: encode each out-of-vocabulary character as one id per UTF-8 byte.
        n_ids = is_piece_end.astype(np.int64)
        oov_ends = np.flatnonzero(is_piece_end & (last_ids == self._unknown_id))
        n_ids[oov_ends] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, codes[oov_ends - 1], "right"
        )
        ids = np.repeat(last_ids, n_ids).astype(np.int32)
        oov_bytes = codes[oov_ends - 1].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown_id] = self._byte_ids[
            np.frombuffer(oov_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(np.cumsum(n_ids)[word_offsets], ids)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)

"""Deduplicate passages across documents, using difference-cover anchors to find candidate matches.

The first pass hashes only short n-grams (anchors) at the word positions selected by a difference cover. This
guarantees that two copies of a passage have an anchor starting at the same word. Shared anchors are then expanded to
the full windows that contain them, and each window is resolved to the earliest document it appears in.

Texts are shuffled once, into blocks of a few megabytes. Each block sends its distinct hashes to buckets partitioned
by hash range and receives one boolean per hash. A passage that appears in every document therefore costs one hash per
block, and document pairs are never materialized.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywheel.llm.arrays import (
    Words,
    byte_view,
    from_bytes,
    sizes_to_offsets,
    ragged_indices,
    run_offsets,
    run_sums,
    hash_ngrams,
)
from paywheel.llm.columns import temp_column_name

# Perfect difference sets keyed by period: every residue modulo the period is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_MAX_ID = 2**63 - 1
# Estimated per-row overhead, which bounds the block size even when texts are empty.
_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 8
# Blocks send packed 64-bit hashes to buckets, and buckets reply with one byte per hash.
_MESSAGE_SCHEMA = "block long, bucket long, hashes binary"
_REPLY_SCHEMA = "block long, bucket long, answers binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = 13,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window_size`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly against the original input. Each removed word is dropped
    with its trailing whitespace; the remaining text is unchanged. Returns all rows, adding ``n_words`` (the count
    before removal) and ``n_removed``.

    Null texts stay null and have zero words. Duplicates within a row, or across rows with the same id, are kept. Null
    ids sort last. Windows are compared by 64-bit hash. Each task holds about ``block_bytes`` of text at a time, unless
    a single document is larger or multiple rows have the same id and text.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    df = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.col(text).cast("string").cast("binary").alias("text"),
        F.struct("*").withField(text, F.lit("")).alias("rest"),
    )
    n_blocks, n_buckets = _plan_partitions(df, block_bytes)
    df = df.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))

    def emit_anchor_hashes(documents: pa.Table) -> pa.Table:
        hashes = np.sort(_Block.of(documents, window_size).anchors()[1])
        return _build_messages(
            documents, n_buckets, hashes=hashes[run_offsets(hashes)[:-1]]
        )

    def emit_window_hashes(documents: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _Block.of(documents, window_size).extend(_merge_answers(replies))
        return _build_messages(
            documents, n_buckets, hashes=windows.hashes, first_ids=windows.first_ids
        )

    def remove_duplicates(documents: pa.Table, replies: pa.Table) -> pa.Table:
        is_anchor = replies["of_anchors"]
        is_shared = _merge_answers(replies.filter(is_anchor))
        is_duplicate = _merge_answers(replies.filter(pc.invert(is_anchor)))
        block = _Block.of(documents, window_size)
        return block.without(
            block.extend(is_shared).repeats(block.ids, is_duplicate), documents
        )

    def group_by_block():
        return df.groupBy("block")

    anchor_replies = (
        group_by_block()
        .applyInArrow(emit_anchor_hashes, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_reply_shared_anchors, _REPLY_SCHEMA)
    )
    window_messages = (
        group_by_block()
        .cogroup(anchor_replies.groupBy("block"))
        .applyInArrow(emit_window_hashes, f"{_MESSAGE_SCHEMA}, first_ids binary")
    )
    window_replies = window_messages.groupBy("bucket").applyInArrow(
        _reply_duplicate_windows, _REPLY_SCHEMA
    )
    replies = anchor_replies.withColumn("of_anchors", F.lit(True)).union(
        window_replies.withColumn("of_anchors", F.lit(False))
    )
    schema = StructType(
        [
            df.schema["rest"],
            *StructType.fromDDL("text binary, n_words long, n_removed long"),
        ]
    )
    result = (
        group_by_block()
        .cogroup(replies.groupBy("block"))
        .applyInArrow(remove_duplicates, schema)
    )
    temp_col = temp_column_name()
    output_cols = {
        text: F.col(temp_col)["text"].cast("string"),
        **{name: F.col(temp_col)[name] for name in ("n_words", "n_removed")},
    }
    return (
        result.select(
            "rest.*", F.struct("text", "n_words", "n_removed").alias(temp_col)
        )
        .withColumns(output_cols)
        .drop(temp_col)
    )


class _Occurrences(NamedTuple):
    """N-gram occurrences sorted by hash. N-gram ``i`` occurs at ``starts[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    first_ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, starts: np.ndarray, hashes: np.ndarray, ids: np.ndarray
    ) -> "_Occurrences":
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        offsets = run_offsets(hashes)
        return cls(
            hashes[offsets[:-1]],
            np.minimum.reduceat(ids[starts], offsets[:-1]),
            offsets,
            starts,
        )

    def each(self, ngram_values: np.ndarray) -> np.ndarray:
        """Expand one value per n-gram to one value per occurrence."""
        return np.repeat(ngram_values, np.diff(self.offsets))

    def repeats(self, ids: np.ndarray, seen_in_other_block: np.ndarray) -> np.ndarray:
        """Return the start indices of occurrences that also appear in an earlier document, in this block or another."""
        return self.starts[
            self.each(seen_in_other_block)
            | (ids[self.starts] > self.each(self.first_ids))
        ]


class _Block(NamedTuple):
    """Per-word arrays for a block of documents: hash, document id, position and remaining word count (inclusive)."""

    window: int
    period: int
    words: Words
    hashes: np.ndarray
    ids: np.ndarray
    positions: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table, window_size: int) -> "_Block":
        period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= window_size + 1
        )
        words = Words.of(documents["text"].combine_chunks().fill_null(b""))
        row_indices, positions = ragged_indices(words.counts)
        ids = documents["id"].to_numpy()[row_indices]
        return cls(
            window_size,
            period,
            words,
            words.hashes(),
            ids,
            positions,
            words.counts[row_indices] - positions,
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor start indices and hashes. An anchor starting in a window's first period fits in that window."""
        length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[self.positions % self.period] & (self.remaining >= length)
        )
        return starts, hash_ngrams(self.hashes, starts, length)

    def extend(self, shared_across_blocks: np.ndarray) -> _Occurrences:
        """Return the windows containing an anchor shared with another document, in this block or another."""
        anchors = _Occurrences.of(*self.anchors(), self.ids)
        shared_within_block = (
            np.maximum.reduceat(self.ids[anchors.starts], anchors.offsets[:-1])
            > anchors.first_ids
        )
        shared_starts = anchors.starts[
            anchors.each(shared_within_block | shared_across_blocks)
        ]
        is_candidate = np.zeros(len(self.hashes), bool)
        for offset in range(self.period):
            is_candidate[
                shared_starts[self.positions[shared_starts] >= offset] - offset
            ] = True
        starts = np.flatnonzero(is_candidate & (self.remaining >= self.window))
        return _Occurrences.of(
            starts, hash_ngrams(self.hashes, starts, self.window), self.ids
        )

    def without(self, window_starts: np.ndarray, documents: pa.Table) -> pa.Table:
        """Return the documents with all words in the given windows removed."""
        texts = documents["text"].combine_chunks()
        words = self.words
        is_removed = np.zeros(len(self.hashes), bool)
        for offset in range(self.window):
            is_removed[window_starts + offset] = True
        text_offsets = byte_view(texts.fill_null(b""))[1]
        ends = np.minimum(
            np.append(words.starts, text_offsets[-1])[1:],
            np.repeat(text_offsets[1:], words.counts),
        )
        mask_deltas = np.zeros(len(words.data) + 1, np.int8)
        mask_deltas[words.starts[is_removed]] += 1
        mask_deltas[ends[is_removed]] -= 1
        removed_offsets = sizes_to_offsets(
            run_sums((ends - words.starts) * is_removed, words.offsets)
        )
        deduplicated = from_bytes(
            words.data[np.cumsum(mask_deltas[:-1], dtype=np.int8) == 0],
            text_offsets - removed_offsets,
            pa.binary(),
        )
        return pa.table(
            {
                "rest": documents["rest"],
                "text": pc.if_else(texts.is_valid(), deduplicated, None),
                "n_words": words.counts,
                "n_removed": run_sums(is_removed, words.offsets),
            }
        )


def _plan_partitions(df: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the block and bucket counts. Small corpora use smaller blocks to maintain parallelism."""
    total_bytes = (
        df.agg(F.sum(F.zeroifnull(F.length("text")) + _ROW_BYTES)).first()[0] or 1
    )
    n_tasks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(16 * total_bytes / block_bytes),
    )
    n_blocks = max(n_tasks, ceil(total_bytes / block_bytes))
    return n_blocks, max(n_tasks, n_blocks // _BLOCKS_PER_BUCKET)


def _build_messages(
    documents: pa.Table, n_buckets: int, **arrays: np.ndarray
) -> pa.Table:
    """Range-partition a block's sorted ``hashes`` and build one message per non-empty bucket."""
    buckets = ((arrays["hashes"] >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    offsets = run_offsets(buckets)
    block_ids = np.full(len(offsets) - 1, documents["block"][0].as_py())
    packed = {
        name: from_bytes(values.view(np.uint8), 8 * offsets, pa.binary())
        for name, values in arrays.items()
    }
    return pa.table({"block": block_ids, "bucket": buckets[offsets[:-1]], **packed})


def _reply_shared_anchors(messages: pa.Table) -> pa.Table:
    """For each block, flag the anchors that also appear in another block."""
    hash_indices = pc.dictionary_encode(
        _binary_to_numpy(messages["hashes"], np.uint64)
    ).indices.to_numpy()
    return _build_replies(messages, np.bincount(hash_indices)[hash_indices] > 1)


def _reply_duplicate_windows(messages: pa.Table) -> pa.Table:
    """For each block, flag the windows that appear in an earlier document in another block."""
    hash_indices = pc.dictionary_encode(
        _binary_to_numpy(messages["hashes"], np.uint64)
    ).indices.to_numpy()
    first_ids = _binary_to_numpy(messages["first_ids"], np.int64)
    min_ids = np.full(len(hash_indices), _MAX_ID)
    np.minimum.at(min_ids, hash_indices, first_ids)
    return _build_replies(messages, first_ids > min_ids[hash_indices])


def _build_replies(messages: pa.Table, answers: np.ndarray) -> pa.Table:
    offsets = sizes_to_offsets(pc.binary_length(messages["hashes"]).to_numpy() // 8)
    return messages.select(["block", "bucket"]).append_column(
        "answers", from_bytes(answers, offsets, pa.binary())
    )


def _merge_answers(replies: pa.Table) -> np.ndarray:
    """Concatenate a block's replies into a boolean mask aligned with its sorted hashes."""
    return _binary_to_numpy(replies.sort_by("bucket")["answers"], bool)


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return byte_view(column.combine_chunks())[0].view(dtype)

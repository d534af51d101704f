"""Near-duplicate detection with SimHash (Charikar 2002), using an inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index maps each
(position, byte) to a posting list of fingerprints. Only pairs that co-occur in at least ``8 - d`` posting lists become
candidates and have their exact distance computed.

A single posting list would hold 1/256 of the corpus, so the index is sharded on subsets of the bytes that near
duplicates must share, and each shard counts matches in the remaining positions. Identical fingerprints are indexed once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import (
    Words,
    non_whitespace_mask,
    sizes_to_offsets,
    ragged_indices,
    run_offsets,
)
from paywheel.llm.batches import apply_kernel
from paywheel.llm.columns import row_key, text_or_empty, temp_column_name, exclude_keys
from paywheel.llm.groups import merge_roots, with_component_ids
from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize, materialize_with_metrics

SEED = 42

# Larger shards are split into slices of about this size, so that pairs of slices can be spread across tasks.
_SLICE_SIZE = 512
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle joins its words with single spaces. A text
    shorter than ``shingle_words`` forms one shingle. Null texts and texts without words get fingerprint 0.
    """
    return apply_kernel(
        docs,
        text_or_empty(text),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, slice_size: int = _SLICE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` connecting distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each task emits only a spanning forest of its pairs, which gives the same connected components as all pairs would.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("counting equal bytes serves distances from 0 to 6 bits")
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(_shard_masks(max_distance))).alias("mask")
    )
    entries = entries.withColumn(
        "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    slice_counts = entries.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    entries = lookup_join(
        entries, materialize(slice_counts.where("slices > 1")), ["mask", "shard"]
    ).fillna(1, "slices")
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    tiles = (
        entries.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        .groupBy(
            "mask", "shard", F.least(slice_id, "other"), F.greatest(slice_id, "other")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = run_offsets(
                batch["members"].offsets.to_numpy()[1:] // (2 * _SLICE_SIZE)
            )
            for start, end in zip(bounds[:-1], bounds[1:]):
                yield _spanning_links(batch.slice(start, end - start), max_distance)

    return tiles.select("mask", "members").mapInArrow(generate_edges, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null texts and texts without words get fingerprint 0 and are matched like any other. Each row is grouped by its
    own text, even if its id is duplicated or null. A group with only null ids has a null ``component_id``.
    """
    groups = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    return groups.select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the ``near_duplicate_groups``: the one with the minimum id.

    Null ids sort last. Ties, including exact duplicates, are broken arbitrarily.
    """
    groups = _assign_components(
        docs, shingle_words, max_distance, doc_id, text, by_row=True
    )
    duplicates = groups.groupBy(
        "row", (F.col("row") == F.col("component_id.row")).alias("wins")
    ).count()
    duplicates, metrics = materialize_with_metrics(
        duplicates.where("count > 1 OR NOT wins"), repeated=F.count_if("wins")
    )
    key = row_key(doc_id, text)
    unique_docs = exclude_keys(docs, key, duplicates.select("row"))
    if not metrics["repeated"]:
        return unique_docs
    key_col = temp_column_name()
    ties = docs.withColumn(key_col, key).join(
        duplicates.where("wins").select(F.col("row").alias(key_col)), key_col, "semi"
    )
    return unique_docs.union(ties.dropDuplicates([key_col]).drop(key_col))


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    doc_id: str,
    text: str,
    by_row: bool = False,
) -> DataFrame:
    """Return ``id, row, fingerprint, component_id``. With ``by_row``, ``component_id`` is a struct identifying a row."""
    rows = docs.select(
        F.col(doc_id).alias("id"),
        row_key(doc_id, text).alias("row"),
        F.col(text).alias("text"),
    )
    rows = materialize(with_fingerprints(rows, shingle_words).drop("text"))
    sort_key = (
        F.struct(F.isnull("id").alias("last"), "id", "row") if by_row else F.col("id")
    )
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first_id"))
    )
    components = with_component_ids(
        nodes.toDF("node", "first_id"), fingerprint_links(nodes, max_distance)
    )
    return lookup_join(
        rows,
        components.select(F.col("node").alias("fingerprint"), "component_id"),
        "fingerprint",
        isolate=True,
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    buffer = np.full(offsets[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    buffer[is_word_byte] = words.data[non_whitespace_mask(words.data)]

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, position = ragged_indices(n_shingles)
    start = words.offsets[text_idx] + position
    end = np.minimum(start + shingle_words, words.offsets[text_idx + 1])
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, offsets[start].tolist(), (offsets[end] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_idx)
    )

    histograms = (
        np.bincount(256 * text_idx + column, minlength=256 * len(texts))
        for column in _to_byte_matrix(hashes).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0],
    )


def _shard_masks(max_distance: int) -> np.ndarray:
    """Return byte masks such that every near-duplicate pair matches on at least one.

    By the pigeonhole principle, at least half of a pair's matching bytes fall in the same half of the fingerprint.
    """
    n_bytes = (8 - max_distance + 1) // 2
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, n_bytes)
    ]
    return np.array(
        [sum(0xFF << 8 * position for position in subset) for subset in subsets],
        np.uint64,
    ).view(np.int64)


def _spanning_links(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Index each tile's unmasked bytes, verify the pairs that pass the count filter, and return a spanning forest."""
    fingerprints = tiles["members"].flatten().to_numpy()
    tile_idx = ragged_indices(tiles["members"].value_lengths().to_numpy())[0]
    n_entries = len(fingerprints)
    is_unmasked = _to_byte_matrix(tiles["mask"].to_numpy())[tile_idx] == 0
    entry_idx, position = np.nonzero(is_unmasked)
    terms = (tile_idx[entry_idx] * 8 + position) * 256 + _to_byte_matrix(fingerprints)[
        is_unmasked
    ]
    sorted_terms, postings = np.divmod(
        np.sort(terms * n_entries + entry_idx), n_entries
    )

    posting_idx, lag = ragged_indices(
        ragged_indices(np.diff(run_offsets(sorted_terms)))[1]
    )
    pair_keys = np.sort(
        postings[posting_idx] * n_entries + postings[posting_idx - lag - 1]
    )
    offsets = run_offsets(pair_keys)
    # The masked bytes already match within a shard, so at most ``max_distance`` unmasked positions may differ.
    a, b = np.divmod(
        pair_keys[offsets[:-1]][
            np.diff(offsets) >= is_unmasked[0].sum() - max_distance
        ],
        n_entries,
    )

    is_match = (
        np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
        <= max_distance
    )
    roots = fingerprints[merge_roots(np.arange(n_entries), a[is_match], b[is_match])]
    return pa.record_batch({"a": fingerprints, "b": roots}).filter(
        pa.array(roots != fingerprints)
    )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)

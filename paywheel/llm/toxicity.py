"""Score toxicity with a linear classifier on character n-grams, scaled by their naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with hashed n-grams and a logistic loss.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    run_offsets,
    iter_slices,
)
from paywheel.llm.batches import SLICE_BYTES, apply_kernel
from paywheel.llm.columns import text_or_empty
from paywheel.llm.linear import Features, LinearModel, fit_linear
from paywheel.llm.sampling import balanced_sample

NGRAM_LENGTHS = (3, 4, 5)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_SIZE = 2 * SLICE_BYTES
# Shrink ratios towards zero by this many standard errors to suppress statistically insignificant n-grams.
_STANDARD_ERRORS = 2.0
# Approximate squared norm that the n-grams of one informative word contribute to a feature vector.
_SINGLE_WORD_NORM = 50.0


class ToxicityModel(NamedTuple):
    """Log-count ratios per n-gram bucket, and the classifier trained on the ratio-scaled features."""

    ratios: np.ndarray
    classifier: LinearModel

    def predict(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is toxic."""
        return (self.classifier.probabilities(_scaled_features(self.ratios, texts)),)


def train_toxicity_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model where a ``label`` of 1 or true means toxic. Null labels are ignored; null texts count as empty.

    Ratios are computed over all labelled rows. The classifier is fitted on a sample of distinct, untruncated texts
    capped by ``max_rows`` and ``max_bytes``, with up to half the budget per class. With no labels, every score is 0.5.
    """
    target = F.col(label).cast("boolean").alias("target")
    examples = labelled_df.where(F.isnotnull(label)).select(
        text_or_empty(text).alias("text"), target
    )
    ratios = log_count_ratios(*document_frequencies(examples))
    sample = balanced_sample(examples, max_rows, max_bytes)
    return ToxicityModel(
        ratios,
        fit_linear(sample, partial(_scaled_features, ratios), _BUCKETS, penalty=1e-5),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic. Case-insensitive; null texts count as empty.

    Scores depend only on the text, so duplicate rows get the same score. An empty text scores the same as a text with
    no informative n-grams.
    """
    return apply_kernel(docs, text_or_empty(text), model.predict, "score double")


def document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute the clean and toxic document frequencies of each n-gram bucket from ``text, target`` rows.

    Each task pre-aggregates its partition, so it emits at most one row per bucket regardless of input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            for class_counts, class_mask in zip(
                counts, (pc.invert(batch["target"]), batch["target"])
            ):
                for texts in iter_slices(batch["text"].filter(class_mask), SLICE_BYTES):
                    np.add.at(class_counts, _ngram_features(texts).buckets, 1)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket long, clean long, toxic long"
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("clean", "toxic").toArrow().columns
    )
    frequencies = np.zeros((2, _BUCKETS))
    frequencies[:, buckets.to_numpy()] = [total.to_numpy() for total in totals]
    return frequencies


def log_count_ratios(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Compute each bucket's log ratio of toxic to clean relative frequency, soft-thresholded using its standard error.

    Counts are smoothed with two pseudocounts, split in proportion to the class totals, so unseen n-grams have ratio 0.
    """
    toxic_share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    toxic = toxic + 2 * toxic_share
    clean = clean + 2 * (1 - toxic_share)
    ratios = np.log(toxic / toxic_share) - np.log(clean / (1 - toxic_share))
    margins = _STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / clean)
    return (ratios - np.clip(ratios, -margins, margins)).astype(np.float32)


def _scaled_features(ratios: np.ndarray, texts: pa.Array) -> Features:
    features = _ngram_features(texts, ratios != 0)
    return features._replace(values=ratios[features.buckets]).shortened(
        _SINGLE_WORD_NORM
    )


def _ngram_features(texts: pa.Array, bucket_mask: np.ndarray | None = None) -> Features:
    """Extract binary hashed character n-gram features for each text, optionally filtered by ``bucket_mask``.

    Characters are hashed in overlapping chunks to keep memory overhead low, even for very large texts.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(text) for text in padded])
    keys = np.zeros(0, np.int64)
    for start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[start : start + _CHUNK_SIZE + max(NGRAM_LENGTHS) - 1]
        keys = np.sort(
            np.concatenate(
                [
                    keys,
                    *_ngram_keys(
                        chunk, np.clip(offsets - start, 0, len(chunk)), bucket_mask
                    ),
                ]
            )
        )
        keys = keys[run_offsets(keys)[:-1]]
    return Features.of_keys(len(padded), keys, np.ones(len(keys)))


def _ngram_keys(
    code_points: np.ndarray, offsets: np.ndarray, bucket_mask: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Yield ``text_index << 32 | bucket`` keys for each n-gram length, skipping n-grams that cross a text boundary."""
    code_points = np.maximum(code_points, ord(" ")).astype(np.uint64)
    text_keys = np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets))
    hashes = np.zeros(len(code_points), np.uint64)
    in_bounds = np.ones(len(code_points), bool)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        next_chars = code_points[length - 1 :]
        hashes[: len(next_chars)] += next_chars
        hashes *= HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            valid_starts = np.flatnonzero(
                in_bounds
                if bucket_mask is None
                else in_bounds & bucket_mask.take(buckets)
            )
            yield text_keys[valid_starts] | buckets[valid_starts]
        in_bounds[np.maximum(offsets[offsets > 0] - length, 0)] = False

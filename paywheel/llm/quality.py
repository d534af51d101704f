"""Document quality scoring trained by weak supervision, without manual labels.

Heuristic labellers vote on every document. Expectation-maximisation (EM) estimates each labeller's accuracy from
their agreement, as in Dawid and Skene (1979). The posterior labels are then used to train a linear model on hashed
features, which can also score documents on which the labellers abstain.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import Words, mix64, ragged_indices
from paywheel.llm.batches import apply_kernel
from paywheel.llm.columns import text_or_empty
from paywheel.llm.linear import Features, LinearModel, fit_linear, sigmoid
from paywheel.llm.quality_labellers import (
    BYTE_CLASSES,
    LABELLERS,
    Labellers,
    TextMeasures,
)
from paywheel.llm.sampling import balanced_sample

# The driver collects one count per distinct vote pattern, so at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 14

_BUCKET_BITS = 18
# Extra buckets after the hash buckets, indexed by the bit length of a text's word count.
_SIZE_BUCKETS = 33
_EM_STEPS = 100
_VOTES = np.array([-1, 0, 1])


class LabelModel(NamedTuple):
    """``shares[c, j, v]`` is the joint probability of class ``c`` (0 bad, 1 good) and vote ``v`` from labeller ``j``.

    Abstention is modelled like any other vote. Otherwise, for labellers that only ever vote one way, the likelihood
    would be maximised by assigning all documents to a single class.
    """

    shares: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by EM on the distinct vote patterns and their counts, initialised from the majority vote."""
        one_hot_votes = patterns[:, :, None] == _VOTES
        p_good = sigmoid(2.0 * patterns.sum(axis=1))
        for _ in range(_EM_STEPS):
            # Laplace smoothing keeps every vote probability above zero.
            expected_counts = (
                np.tensordot([counts * (1 - p_good), counts * p_good], one_hot_votes, 1)
                + 1
            )
            model = cls(
                expected_counts / expected_counts.sum(axis=(0, 2), keepdims=True)
            )
            p_good = model.posterior(patterns)
        return model

    @property
    def good_share(self) -> float:
        """The prior probability that a document is good."""
        return float(self.shares[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        return (self.shares[0, :, 0] + self.shares[1, :, 2]) / self.shares[
            :, :, ::2
        ].sum(axis=(0, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        log_likelihood_ratios = np.log(self.shares[1] / self.shares[0]) - prior_log_odds
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(votes.shape[1]), votes + 1].sum(axis=1)
        )


class QualityModel(NamedTuple):
    """A linear quality scorer and the estimated accuracy of each labeller used to train it."""

    accuracies: dict[str, float]
    scorer: LinearModel

    def predict(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is good, or 0 if it has no words (only the length feature)."""
        features = _extract_features(texts)
        return (
            np.where(
                np.diff(features.offsets) > 1, self.scorer.probabilities(features), 0.0
            ),
        )


def fit_label_model(
    docs: DataFrame, labellers: Labellers = LABELLERS, text: str = "text"
) -> LabelModel:
    """Estimate the accuracy of each labeller from its votes on all rows. Null text is treated as empty."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    powers_of_three = 3 ** np.arange(len(labellers))

    def encode_votes(texts: pa.Array) -> tuple[np.ndarray]:
        return ((_apply_labellers(labellers, texts) + 1) @ powers_of_three,)

    pattern_counts = (
        apply_kernel(docs, text_or_empty(text), encode_votes, "pattern long")
        .groupBy("pattern")
        .count()
    )
    patterns, counts = (
        column.to_numpy()
        for column in pattern_counts.toArrow().sort_by("pattern").columns
    )
    return LabelModel.fit(patterns[:, None] // powers_of_three % 3 - 1, counts)


def train_quality_model(
    docs: DataFrame,
    labellers: Labellers = LABELLERS,
    text: str = "text",
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit the label model on all rows, then train the scorer on its posteriors for a sample of distinct full texts.

    ``max_rows`` and ``max_bytes`` limit the sample size. If ``docs`` is empty, the resulting model scores every text
    with at least one word as 0.5.
    """
    label_model = fit_label_model(docs, labellers, text)
    texts = docs.select(text_or_empty(text).alias("text"), F.lit(0).alias("target"))
    sample = balanced_sample(texts, max_rows, max_bytes)
    sample = apply_kernel(
        sample,
        F.col("text"),
        partial(_posterior, label_model, labellers),
        "target double",
    )
    scorer = fit_linear(
        sample, _extract_features, (1 << _BUCKET_BITS) + _SIZE_BUCKETS, penalty=1e-5
    )
    return QualityModel(dict(zip(labellers, label_model.accuracies.tolist())), scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is good prose. Null texts and texts without words score 0.

    The score depends only on the text, so duplicate rows get the same score.
    """
    return apply_kernel(docs, text_or_empty(text), model.predict, "score double")


def _apply_labellers(labellers: Labellers, texts: pa.Array) -> np.ndarray:
    stats = TextMeasures.of(texts)
    return np.column_stack([labeller(stats) for labeller in labellers.values()])


def _posterior(
    model: LabelModel, labellers: Labellers, texts: pa.Array
) -> tuple[np.ndarray]:
    return (model.posterior(_apply_labellers(labellers, texts)),)


def _extract_features(texts: pa.Array) -> Features:
    """Extract square-root-scaled frequencies of hashed words and word shapes, plus a log-scale length bucket."""
    words = Words.of(texts)
    text_idx, position = ragged_indices(words.counts)
    hashes = words.hashes()
    shapes = ((hashes == np.roll(hashes, 1)) & (position > 0)).astype(np.uint64)
    for byte_idx in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes * 8 + BYTE_CLASSES[words.data[byte_idx]]
    hash_buckets = (
        np.concatenate([hashes, mix64(shapes)]) >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    length_buckets = (1 << _BUCKET_BITS) + np.frexp(words.counts)[1]
    row_idx = np.concatenate([text_idx, text_idx, np.arange(len(texts))])
    counts = Features.counted(
        len(texts), row_idx, np.concatenate([hash_buckets, length_buckets])
    )
    # The length feature is last in each vector and has the same weight as all the words combined.
    counts.values[counts.offsets[1:] - 1] = words.counts
    return counts._replace(values=np.sqrt(counts.values)).shortened(1.0)

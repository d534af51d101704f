"""Logistic regression on hashed features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import run_offsets, run_sums
from paywheel.storage.scratch import materialize_with_metrics

_SHARD_BYTES = 2 << 20
_STEPS = 250


class Features(NamedTuple):
    """Sparse feature vectors in CSR layout: the entries of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, n_texts: int, text_indices: np.ndarray, buckets: np.ndarray
    ) -> "Features":
        """Build count vectors from one (text index, bucket) entry per occurrence."""
        keys = np.sort((text_indices << 32) | buckets)
        runs = run_offsets(keys)
        return cls.of_keys(n_texts, keys[runs[:-1]], np.diff(runs))

    @classmethod
    def of_keys(cls, n_texts: int, keys: np.ndarray, values: np.ndarray) -> "Features":
        """Build vectors from ``values`` and their ascending ``keys``, packed as ``text_index << 32 | bucket``."""
        return cls(
            np.searchsorted(keys, np.arange(n_texts + 1) << 32),
            keys & 0xFFFFFFFF,
            values,
        )

    def shortened(self, smoothing: float) -> "Features":
        """Scale each vector to an L2 norm below 1.

        ``smoothing`` is added to the squared norm so that low-magnitude vectors stay small.
        """
        norms = np.sqrt(run_sums(self.values**2, self.offsets) + smoothing)
        return self._replace(
            values=self.values / np.repeat(norms, np.diff(self.offsets))
        )


class LinearModel(NamedTuple):
    """A linear model with one weight per hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return sigmoid(
            run_sums(self.weights[features.buckets] * features.values, features.offsets)
            + self.bias
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_linear(
    sample: DataFrame,
    featurize: Callable[[pa.Array], Features],
    n_buckets: int,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression of ``target`` (0 to 1) on ``text`` features, with an L2 ``penalty`` on the weights.

    Tasks train on random shards of the sample and their weights are averaged, so only the model is collected to the
    driver. Feature vectors must have an L2 norm of at most 1. An empty sample gives a model that always predicts 0.5.
    """
    sample, metrics = materialize_with_metrics(
        sample, texts=F.count("*"), bytes=F.zeroifnull(F.sum(F.octet_length("text")))
    )

    def fit_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("text", "ascending"), ("target", "ascending")])
        features = featurize(rows["text"].combine_chunks())
        targets = rows["target"].to_numpy().astype(float)
        active_buckets, local_indices = np.unique(features.buckets, return_inverse=True)
        model = _run_gradient_descent(
            features._replace(buckets=local_indices),
            targets,
            len(active_buckets),
            penalty,
        )
        # Emit the bias as an extra bucket at index n_buckets.
        return pa.table(
            {
                "bucket": np.append(active_buckets, n_buckets),
                "weight": np.append(*model) * len(rows) / metrics["texts"],
            }
        )

    shard = F.pmod(F.hash("text"), F.lit(metrics["bytes"] // _SHARD_BYTES + 1))
    shard_weights = (
        sample.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket long, weight double")
    )
    buckets, averages = shard_weights.groupBy("bucket").sum("weight").toArrow().columns
    weights = np.zeros(n_buckets + 1, np.float32)
    weights[buckets.to_numpy()] = averages.to_numpy()
    return LinearModel(weights[:-1], float(weights[-1]))


def _run_gradient_descent(
    features: Features, targets: np.ndarray, n_buckets: int, penalty: float
) -> LinearModel:
    """Run Nesterov accelerated gradient descent.

    Including the bias, each vector's squared norm is at most 2, which bounds the curvature of the loss.
    """
    step_size = 1 / (0.5 + penalty)
    row_sizes = np.diff(features.offsets)
    current = lookahead = np.zeros(n_buckets + 1)
    for step in range(_STEPS):
        errors = (
            LinearModel(lookahead[:-1], lookahead[-1]).probabilities(features) - targets
        ) / len(targets)
        gradient = np.bincount(
            features.buckets, np.repeat(errors, row_sizes) * features.values, n_buckets
        )
        previous = current
        current = lookahead - step_size * np.append(
            gradient + penalty * lookahead[:-1], errors.sum()
        )
        lookahead = current + step / (step + 3) * (current - previous)
    return LinearModel(current[:-1], float(current[-1]))

"""Size and skew measurements for choosing join and aggregation strategies where Spark's estimates are unreliable."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# A task that aggregates, sorts and joins its rows keeps several copies of them in memory.
ROWS_PER_TASK = 400_000

# Maximum number of hot keys to isolate; any others are left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold. No data is read."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    """Return whether ``n_bytes``, the measured size of ``df``, is within the session's broadcast threshold."""
    return n_bytes <= _broadcast_threshold(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a task count that keeps the cores busy with at most ``ROWS_PER_TASK`` rows per task. Triggers a count.

    AQE sizes tasks by compressed bytes, which can put millions of narrow rows in a single task.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(df)
    )
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def should_broadcast(
    agg_df: DataFrame, to: DataFrame, row_bytes: int, best_reduction: int
) -> bool:
    """Return whether ``agg_df`` is within the broadcast threshold even though Spark's estimate exceeds it.

    Spark estimates an aggregate at the size of its input. The rows are counted only if a reduction by a factor of
    ``best_reduction`` would make it small enough, and if counting is cheaper than shuffling the other side, ``to``.
    """
    estimate = _estimated_bytes(agg_df)
    threshold = _broadcast_threshold(agg_df)
    is_candidate = (
        threshold < estimate <= min(threshold * best_reduction, _estimated_bytes(to))
    )
    return is_candidate and agg_df.count() * row_bytes <= threshold


def find_hot_keys(df: DataFrame, key: Column, n_partitions: int = 0) -> list:
    """Sample ``df`` and return the keys that each account for more than half of an average shuffle partition.

    ``n_partitions`` overrides the session's shuffle partition count if it is larger.
    """
    metrics = Observation()
    n_halves = 2 * max(n_partitions, shuffle_partitions(df))
    sample = (
        df.select(key.alias("value"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .observe(metrics, F.count("*").alias("n"))
    )
    top_keys = (
        sample.groupBy("value")
        .count()
        .orderBy(F.desc("count"))
        .take(min(n_halves, _MAX_HOT_KEYS))
    )
    return [
        value
        for value, count in top_keys
        if count > max(metrics.get["n"] / n_halves, _MIN_SAMPLE_COUNT)
    ]


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

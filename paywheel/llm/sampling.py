"""Deterministic training samples whose size is bounded regardless of corpus size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TARGETS = 1000

_SAMPLING_RESOLUTION = 1 << 53


def balanced_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``text, target`` rows, with at most ``max_bytes`` of text in expectation.

    The sample is stratified by ``target``, which should be non-null and low-cardinality, and both budgets are split
    equally across classes. Rows are selected by a hash of their text, so the sample is independent of partitioning
    and duplicated texts are no more likely to be selected than others.
    """
    class_stats = df.groupBy("target").agg(
        F.approx_count_distinct("text"), F.avg(F.octet_length("text"))
    )
    class_stats = class_stats.orderBy("target").take(MAX_TARGETS + 1)
    if len(class_stats) > MAX_TARGETS:
        raise ValueError(f"the labels have more than {MAX_TARGETS} different values")
    if not class_stats:
        return df.select("text", "target")
    rates = [
        min(max_rows, max_bytes / max(avg_len, 1)) / len(class_stats) / max(n, 1)
        for _, n, avg_len in class_stats
    ]
    rate = F.map_from_arrays(F.lit([row.target for row in class_stats]), F.lit(rates))[
        F.col("target")
    ]
    hash_fraction = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION
    )
    # The first filter does not reference the target, so Spark can push it below a join that supplies that column.
    sampled = (
        df.where(hash_fraction < max(rates))
        .where(hash_fraction < rate)
        .select("text", "target")
        .distinct()
    )
    return sampled.orderBy(hash_fraction / rate, "target").limit(max_rows)

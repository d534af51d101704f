"""Row-level DataFrame comparison. Strings are compared exactly and equality is null-safe."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each 64-bit hash is split into lanes (bit fields) narrow enough to sum 2**42 rows without overflowing a bigint.
_HASH_SEEDS = (1, 2)
_LANE_BITS = 21


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side, as ``left_rows`` and ``right_rows``."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the smallest row per key, including the null key.

    Adds ``copies`` (the key's row count) and ``disputed`` (whether its rows conflict). Conflicts are detected by
    comparing the minimum and maximum row, so the aggregation state stays constant even for hot keys.
    """
    values = F.struct(*(column for column in df.columns if column != key))
    grouped = df.groupBy(key).agg(
        F.min(values).alias("_values"),
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("disputed"),
    )
    return grouped.select("*", "_values.*").select(*df.columns, "copies", "disputed")


def fingerprints(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and a ``fingerprint`` per group, based only on row contents and duplicate counts.

    Row hashes are summed, so the result is independent of row order and file layout and, unlike with XOR, duplicates
    don't cancel out. The 126 bits protect against accidental collisions, not deliberate tampering.
    """
    hashed, lanes = _with_hash_lanes(df, df.columns)
    fingerprint = F.sha2(F.concat_ws(":", F.count("*"), *map(F.sum, lanes)), 256)
    return hashed.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), fingerprint.alias("fingerprint")
    )


def find_differing_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups whose ``fingerprints`` would differ between the two sides, without shuffling their rows."""
    combined = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    hashed, lanes = _with_hash_lanes(combined, left.columns)
    has_mismatch = reduce(or_, (F.sum(F.col("_sign") * lane) != 0 for lane in lanes))
    return (
        hashed.groupBy(*group_cols)
        .agg(has_mismatch.alias("_uneven"))
        .where("_uneven")
        .drop("_uneven")
    )


def _with_hash_lanes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hashes = {
        f"_hash{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in _HASH_SEEDS
    }
    lanes = [
        F.shiftright(name, lane * _LANE_BITS).bitwiseAND(2**_LANE_BITS - 1)
        for name in hashes
        for lane in range(64 // _LANE_BITS)
    ]
    return df.withColumns(hashes), lanes

"""Gaps-and-islands queries over integer keys.

Keys are packed into 64-bit bitmap words before the first shuffle, and only the words are sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.functions.bits import (
    bits_below,
    has_key,
    highest_key,
    without,
    word_index,
)
from paywheel.operators.joins import semi_join_bitmap
from paywheel.operators.ordered import MAX, OrderedGroups
from paywheel.operators.packing import pack_both_sides, unpack_keys


def find_missing_ranges(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Find the maximal runs of successive keys in ``df`` that are missing from ``other_df``.

    Returns ``first_key, last_key, n_keys, n_rows``. Only a key present on both sides ends a run, so each run is
    identified by the nearest shared key below it.
    """
    key_col = F.col("key")
    own = F.col("own")
    other = F.col("other")
    bitmap = _with_floor(pack_both_sides(df, other_df, key), own.bitwiseAND(other))
    missing = bitmap.select(
        "word",
        without(own, other).alias("bits"),
        own.bitwiseAND(other).alias("shared"),
        "floor",
    )
    return (
        semi_join_bitmap(
            df.select(F.col(key).alias("key")), missing.where("bits <> 0"), "key"
        )
        .groupBy(_previous_key(key_col, F.col("shared")).alias("run"), key_col)
        .count()
        .groupBy("run")
        .agg(
            F.min(key_col).alias("first_key"),
            F.max(key_col).alias("last_key"),
            F.count("*").alias("n_keys"),
            F.sum("count").alias("n_rows"),
        )
        .drop("run")
    )


def find_sequence_gaps(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the key gaps in ``df`` as ``gap_start, gap_end, other_keys`` (count of ``other_df`` keys in the gap)."""
    key_col, own = F.col("key"), F.col("own")
    # Unpack only the keys of df that may follow a gap and the keys of other_df that may fall inside one.
    candidate_bits = without(own, F.shiftleft(own, 1)).bitwiseOR(
        without(F.col("other"), own)
    )
    bitmap = _with_floor(pack_both_sides(df, other_df, key), own).withColumn(
        "bits", candidate_bits
    )
    keys = unpack_keys(bitmap, "key").select(
        "key",
        has_key(own, key_col).alias("is_own"),
        _previous_key(key_col, own).alias("lower"),
    )
    gaps = (
        keys.where("lower IS NOT NULL AND (NOT is_own OR lower + 1 < key)")
        .groupBy("lower")
        .agg(
            F.max(F.when(F.col("is_own"), key_col)).alias("upper"),
            F.count_if(~F.col("is_own")).alias("other_keys"),
        )
    )
    return gaps.where(F.isnotnull("upper")).selectExpr(
        "lower + 1 AS gap_start", "upper - 1 AS gap_end", "other_keys"
    )


def _with_floor(bitmap: DataFrame, bits: Column) -> DataFrame:
    """Add ``floor``: the greatest key set in ``bits`` in any preceding word."""
    return (
        OrderedGroups.of(bitmap, [], ["word"])
        .before("floor", MAX, highest_key(F.col("word"), bits))
        .rows()
    )


def _previous_key(key: Column, bits: Column) -> Column:
    return F.coalesce(
        highest_key(word_index(key), bits_below(bits, key)), F.col("floor")
    )

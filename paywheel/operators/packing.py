"""Bitmap encoding of integer key sets as ``word, bits`` rows; see ``functions.bits``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.functions.bits import bit_mask, has_key, word_index
from paywheel.operators.relational import union_all
from paywheel.operators.sizing import shuffle_partitions


def pack_keys(df: DataFrame, key: Column, by: Sequence[str] = ()) -> DataFrame:
    """Pack each group's keys into a ``word, bits`` bitmap. Duplicate and nearby keys are merged before the shuffle."""
    return df.groupBy(*by, word_index(key).alias("word")).agg(
        F.bit_or(bit_mask(key)).alias("bits")
    )


def pack_both_sides(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``word``, with the key bits of ``df`` in ``own`` and those of ``other_df`` in ``other``."""
    sides = {"own": df, "other": other_df}
    masks = union_all(
        side.where(F.isnotnull(key)).select(
            word_index(F.col(key)).alias("word"), bit_mask(F.col(key)).alias(name)
        )
        for name, side in sides.items()
    )
    return masks.groupBy("word").agg(
        *(F.zeroifnull(F.bit_or(name)).alias(name) for name in sides)
    )


def unpack_keys(bitmap: DataFrame, key: str, bits_col: str = "bits") -> DataFrame:
    """Explode ``bitmap`` into one row per set bit in ``bits_col``, with the decoded value in column ``key``."""
    exploded = bitmap.withColumn(key, F.explode(F.sequence(F.lit(0), F.lit(63))))
    return exploded.where(has_key(F.col(bits_col), F.col(key))).withColumn(
        key, F.shiftleft("word", 6) + F.col(key)
    )


def distinct_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null values of an integer ``key`` per group, shuffling only bitmap words."""
    # Repartition explicitly: AQE would coalesce the compact bitmap into few tasks, unaware of its unpacked size.
    return unpack_keys(
        pack_keys(df, F.col(key), by).repartition(shuffle_partitions(df)), key
    ).select(*by, key)

"""Find strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return ``group_col, left_text, right_text`` once for each pair of strings in a group at edit distance 1.

    Each string is expanded into itself and its single-character deletion variants (Bocek, Hunt and Stiller, 2007).
    Two strings differ by a substitution if they match after deleting the same position, and by an insertion if one
    equals a deletion variant of the other. The join therefore matches only near-duplicates, whose number is bounded
    by the alphabet size and string length rather than by the group size.
    """
    text, position = F.col(text_col), F.col("place")
    texts = (
        df.select(group_col, text_col)
        .distinct()
        .withColumn("id", F.xxhash64(group_col, text_col))
    )
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
    variants = (
        texts.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length(text)))
        ).select(F.xxhash64(group_col, variant).alias("variant"), "id", "place")
        # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
        .hint("merge")
    )
    candidates = (
        variants.toDF("variant", "left_id", "left_place")
        .join(variants.toDF("variant", "right_id", "right_place"), "variant")
        .where(
            "(left_place = right_place AND left_id < right_id) OR (left_place = 0 AND right_place > 0)"
        )
        .select("left_id", "right_id")
        .distinct()
    )
    # Only hashes were shuffled, so join the strings back and verify the few candidate pairs.
    return (
        candidates.join(texts.toDF(group_col, "left_text", "left_id"), "left_id")
        .join(texts.toDF(group_col, "right_text", "right_id"), ["right_id", group_col])
        .where(F.levenshtein("left_text", "right_text", 1) == 1)
        .select(group_col, "left_text", "right_text")
    )

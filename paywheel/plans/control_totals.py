"""Control totals for reconciling a rewritten or reloaded earnings table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.functions.bits import bit_mask, word_index
from paywheel.functions.money import sum_or_null
from paywheel.schemas import EARNING_ID


def control_totals(earnings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows, n_ids, min_id, max_id, total_amount`` for each group.

    ``n_ids`` is an exact distinct count. The ids are packed into bitmap words before the shuffle, and the set bits
    are counted after it.
    """
    key = F.col(EARNING_ID)
    bitmap_df = earnings.groupBy(*group_cols, word_index(key)).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(bit_mask(key)).alias("bits"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.sum("amount").alias("amount"),
    )
    return bitmap_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.zeroifnull(F.sum(F.bit_count("bits"))).alias("n_ids"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        sum_or_null().alias("total_amount"),
    )

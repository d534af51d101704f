"""Exact sums of monetary amounts, cast to a common decimal type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def sum_or_null(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def sum_if(condition: Column, amount: str = "amount") -> Column:
    """Sum the non-null amounts in rows matching ``condition``, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, F.col(amount)))

"""Calendar arithmetic on pay periods. A period is a month, stored as its first day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_to_period(month: Column) -> Column:
    """Convert a ``month_number`` value back to a period."""
    return F.make_date(F.floor(month / 12), F.pmod(month, 12) + 1, F.lit(1))


def latest_period(df: DataFrame, offset_months: int = 0) -> Column:
    """Return the latest ``period`` plus ``offset_months`` as a scalar subquery; null if ``df`` is empty.

    Spark pushes simple comparisons against this value down to the Parquet reader, which skips the other months.
    """
    return df.agg(F.add_months(F.max("period"), offset_months)).scalar()

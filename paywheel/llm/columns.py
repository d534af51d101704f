"""Column helpers for handling null texts, duplicate ids and column name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text_col: str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(id_col: str, text_col: str) -> Column:
    """Return a 64-bit hash key for joining results back to rows. Duplicate texts differ in id, avoiding key skew."""
    return F.xxhash64(id_col, text_col)


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column ``excluded_df``, using an anti join.

    Materialize ``excluded_df`` first so Spark knows its size. If it is small enough to broadcast, no text is shuffled.
    """
    key_col = temp_column_name()
    return df.join(excluded_df.toDF(key_col), key == F.col(key_col), "anti")

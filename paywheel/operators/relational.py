"""Small relational building blocks."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a column ``label_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def max_keys(key: str, **dfs: DataFrame) -> DataFrame:
    """Return one row with each DataFrame's maximum ``key`` in a column named after it, or null if it has no keys."""
    keys = union_all(df.select(F.col(key).alias(name)) for name, df in dfs.items())
    return keys.agg(*(F.max(name).alias(name) for name in dfs))

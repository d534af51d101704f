"""SQL ``UPDATE`` as a projection: each input row is returned once, and ``Table.update`` writes the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join

# Flag column added by every update: true for rows that met the condition, whether or not their value changed.
AFFECTED = "_affected"


def update_where(
    df: DataFrame, column: str, value: Column, condition: Column
) -> DataFrame:
    """Apply ``UPDATE df SET column = value WHERE condition``. Rows where the condition is null are unchanged."""
    is_affected = condition.eqNullSafe(True)
    return df.withColumns(
        {
            column: F.when(is_affected, value).otherwise(F.col(column)),
            AFFECTED: is_affected,
        }
    )


def update_from(
    df: DataFrame,
    source: DataFrame,
    key: str,
    column: str,
    value: Column,
    condition: Column,
) -> DataFrame:
    """Apply ``UPDATE ... FROM source``: set ``column`` on rows that meet ``condition`` and match a key in ``source``.

    ``value`` is an aggregate over the source rows for each key, so it determines how multiple matches are resolved.
    Matched rows are updated even if that value is null.
    """
    updates = source.groupBy(key).agg(
        value.alias("_value"), F.lit(True).alias("_matched")
    )
    joined = lookup_join(df, updates, key, isolate=True)
    return update_where(
        joined, column, F.col("_value"), F.col("_matched") & condition
    ).drop("_value", "_matched")

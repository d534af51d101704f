"""Write results to tables in the session catalog for downstream tools to read."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paywheel.operators.columns import bind_by_position


def insert_into(df: DataFrame, table_name: str) -> int:
    """Append ``df`` to a catalog table by column position, without implicit casts. Return the inserted row count."""
    observation = Observation()
    aligned_df = bind_by_position(df, df.sparkSession.table(table_name).schema)
    aligned_df.observe(observation, F.count("*").alias("rows")).write.insertInto(
        table_name
    )
    return observation.get["rows"]

"""Compare a source's current schema with the staging table schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.sources.base import Source


def compare_source_schema(
    source_name: str, source: Source, staging_columns: DataFrame
) -> DataFrame:
    """Return a row with a ``status`` for each lowercased column name in either schema. No source rows are read.

    Types are compared as strings, and nullability is ignored. ``import_allowed`` is true if all columns are ``ok``.
    """
    spark = staging_columns.sparkSession
    source_fields = [
        F.struct(F.lit(column), F.lit(data_type))
        for column, data_type in source.read(spark).dtypes
    ]
    actual = spark.tvf.posexplode(F.array(*source_fields)).selectExpr(
        "lower(col.col1) AS column_name",
        "pos + 1 AS actual_position",
        "col.col2 AS actual_type",
    )
    expected = staging_columns.selectExpr(
        "lower(column_name) AS column_name",
        "position AS expected_position",
        "data_type AS expected_type",
    )
    error_rules = {
        "missing": F.isnull("actual_position"),
        "unexpected": F.isnull("expected_position"),
        "type_mismatch": F.col("actual_type") != F.col("expected_type"),
        "position_mismatch": F.col("actual_position") != F.col("expected_position"),
    }
    return (
        expected.join(actual, "column_name", "full").select(
            F.lit(source_name).alias("source"),
            "*",
            first_matching_label(error_rules, otherwise="ok").alias("status"),
        )
        # The single window partition is small: it holds only one table's column metadata.
        .withColumn(
            "import_allowed",
            F.bool_and(F.col("status") == "ok").over(Window.partitionBy("source")),
        )
    )

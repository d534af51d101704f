"""Validate the schemas of previewed extracts against the staging table schema."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.storage.warehouse import read_tables

_COLUMN_CHECKS_TYPE = "array<struct<expected_position:int,actual_position:int,column_name:string,data_type:string,status:string>>"


def validate_columns(layouts: DataFrame, staging_columns: DataFrame) -> DataFrame:
    """Return a row with a ``status`` for each staging column and each unexpected column of every extract.

    ``on_staging`` is an array of the extract's results for all staging columns, repeated on each row. The staging
    columns describe a single table, so they are inlined as literals and extracts are validated without a shuffle.
    """

    def build_result(
        expected: Column,
        actual: Column,
        name: Column,
        data_type: Column,
        status: Column,
    ) -> Column:
        return F.struct(
            expected.alias("expected_position"),
            actual.alias("actual_position"),
            name.alias("column_name"),
            data_type.alias("data_type"),
            status.alias("status"),
        )

    def check_staging_column(name: str, position: int, data_type: str) -> Column:
        actual_pos = F.array_position("names", F.lower(F.lit(name))).cast("int")
        error_rules = {
            "missing": actual_pos == 0,
            "type_mismatch": ~F.get("layout", actual_pos - 1).data_type.eqNullSafe(
                data_type
            ),
            "position_mismatch": actual_pos != position,
        }
        return build_result(
            F.lit(position),
            actual_pos,
            F.lit(name),
            F.lit(data_type),
            first_matching_label(error_rules, otherwise="ok"),
        )

    def flag_unexpected_column(position: Column) -> Column:
        field = F.get("layout", position - 1)
        return build_result(
            F.lit(0), position, field.column_name, field.data_type, F.lit("unexpected")
        )

    staging_fields = staging_columns.select(
        "column_name", "position", "data_type"
    ).collect()
    unmatched = F.expr(
        "array_except(sequence(0, size(layout)), array_append(on_staging.actual_position, 0))"
    )
    return (
        layouts.withColumn(
            "names", F.transform("layout.column_name", lambda name: F.lower(name))
        )
        .withColumn(
            "on_staging",
            F.array(*starmap(check_staging_column, staging_fields)).cast(
                _COLUMN_CHECKS_TYPE
            ),
        )
        # Use inline_outer: with inline, Spark would evaluate the array again just to filter out empty arrays.
        .select(
            "*",
            F.inline_outer(
                F.concat("on_staging", F.transform(unmatched, flag_unexpected_column))
            ),
        )
        .where(F.isnotnull("status"))
    )


def check_layouts(layouts: DataFrame, staging_columns: DataFrame) -> DataFrame:
    """Return ``validate_columns`` results with ``import_allowed``, true if all the extract's columns are ``ok``."""
    is_valid = "size(layout) = size(on_staging) AND size(array_remove(on_staging.status, 'ok')) = 0"
    return validate_columns(layouts, staging_columns).selectExpr(
        "extract_id",
        "expected_position",
        "actual_position",
        "column_name",
        "status",
        f"{is_valid} AS import_allowed",
    )


def layout_matches_staging(staging_columns: DataFrame) -> Column:
    """Build a predicate checking that ``layout`` has exactly the staging columns, with matching positions and types."""
    staging_fields = staging_columns.select(
        "column_name", "position", "data_type"
    ).collect()
    is_match = F.size("layout") == len(staging_fields)
    for name, position, data_type in staging_fields:
        field = F.get("layout", position - 1)
        is_match &= F.lower(field.column_name).eqNullSafe(
            F.lower(F.lit(name))
        ) & field.data_type.eqNullSafe(data_type)
    return is_match


def column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each previewed extract against the staging schema, and report whether it can be imported."""
    return check_layouts(
        *read_tables(spark, data_dir, "extract_layouts", "staging_columns")
    )

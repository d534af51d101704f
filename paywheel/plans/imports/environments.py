"""Preview and compare the extracts from the production and acceptance environments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label, concat_matching_labels
from paywheel.operators.compare import count_rows_per_side
from paywheel.operators.joins import lookup_join
from paywheel.operators.relational import labelled_union, union_all
from paywheel.schemas import EARNING_ID, PAYROLL_TYPES
from paywheel.sources.extracts import Extracts
from paywheel.storage.warehouse import read_tables


def extract_differences(production: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Return the ids whose distinct rows differ between environments, listing the differing columns for ids in both."""
    distinct_rows_df = (
        count_rows_per_side(production, acceptance)
        .where(F.isnotnull(EARNING_ID))
        .selectExpr(
            *production.columns,
            "left_rows > 0 AS in_production",
            "right_rows > 0 AS in_acceptance"
        )
    )
    presence_flags = [
        F.bool_or(flag).alias(flag) for flag in ("in_production", "in_acceptance")
    ]
    is_unmatched = F.col("in_production") != F.col("in_acceptance")
    mismatched_ids_df = (
        distinct_rows_df.groupBy(EARNING_ID)
        .agg(*presence_flags, F.bool_or(is_unmatched).alias("differs"))
        .where("differs")
    )
    unmatched_status = first_matching_label(
        {"production_only": F.col("in_production")}, otherwise="acceptance_only"
    )

    # Limit the column-level comparison to the few mismatched ids that exist in both environments.
    value_columns = [column for column in production.columns if column != EARNING_ID]
    values_df = (
        lookup_join(
            distinct_rows_df,
            mismatched_ids_df.where(~is_unmatched).select(EARNING_ID),
            EARNING_ID,
            "left_semi",
        )
        .select(
            "*",
            F.posexplode(
                F.array(*(F.col(column).cast("string") for column in value_columns))
            ).alias("at", "value"),
        )
        .groupBy(EARNING_ID, "at", "value")
        .agg(*presence_flags)
    )
    differing_columns = concat_matching_labels(
        {
            column: F.bool_or(is_unmatched & (F.col("at") == index))
            for index, column in enumerate(value_columns)
        }
    )
    return union_all(
        [
            values_df.groupBy(EARNING_ID).agg(
                F.lit("different").alias("status"),
                differing_columns.alias("differing_columns"),
            ),
            mismatched_ids_df.where(is_unmatched).select(
                EARNING_ID, unmatched_status.alias("status")
            ),
        ]
    )


def payroll_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw extracts of all three payroll types from both environments."""
    extracts = Extracts.in_folder(spark, data_dir)
    previews = {
        environment: extracts.preview(environment, *PAYROLL_TYPES)
        for environment in extracts.environments
    }
    return labelled_union("environment", previews)


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the acceptance and production extracts by id."""
    return extract_differences(
        *read_tables(spark, data_dir, "payroll_feed", "payroll_feed_acceptance")
    )

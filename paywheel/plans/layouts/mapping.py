"""Suggest mappings from unexpected columns to missing staging columns for extracts that fail schema validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.text import name_similarity
from paywheel.operators.joins import lookup_join
from paywheel.plans.layouts.check import validate_columns
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

# Weight of each feature in the confidence score. The weights sum to 1.
FEATURE_WEIGHTS = {
    "name_similarity": 0.35,
    "stands_in": 0.3,
    "same_type": 0.2,
    "same_position": 0.15,
}


def suggest_column_mappings(
    layouts: DataFrame, staging_columns: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Match each missing staging column to its most likely rename among the same extract's unexpected columns.

    Only mutual best matches are returned, so no column is mapped twice. Each suggestion includes its feature values.
    """
    confidence = sum(
        F.col(name).cast("double") * weight for name, weight in FEATURE_WEIGHTS.items()
    )
    return (
        _with_match_features(
            materialize(_find_unexpected_columns(layouts, staging_columns))
        )
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= min_confidence)
        .withColumn(
            "mutual",
            _is_best_match("staging_column") & _is_best_match("actual_position"),
        )
        .where("mutual")
        .select(
            "extract_id",
            "entity_code",
            "staging_column",
            F.col("column_name").alias("extract_column"),
            "actual_position",
            "same_type",
            "same_position",
            *(
                F.round(name, 3).alias(name)
                for name in ("name_similarity", "stands_in", "confidence")
            ),
        )
    )


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which unexpected columns are renamed staging columns in extracts that fail schema validation."""
    return suggest_column_mappings(
        *read_tables(spark, data_dir, "extract_layouts", "staging_columns")
    )


def _find_unexpected_columns(
    layouts: DataFrame, staging_columns: DataFrame
) -> DataFrame:
    """Return each unexpected column with a ``missing`` array of the staging columns absent from its extract."""
    missing = F.filter("on_staging", lambda result: result.status == "missing").alias(
        "missing"
    )
    return (
        validate_columns(layouts, staging_columns)
        .where("status = 'unexpected'")
        .select(
            "extract_id",
            "entity_code",
            "actual_position",
            "column_name",
            "data_type",
            missing,
        )
        .withColumn("spelling", F.lower(F.trim("column_name")))
    )


def _with_match_features(unexpected_columns: DataFrame) -> DataFrame:
    """Pair each unexpected column with each of its extract's few missing staging columns, and add match features.

    ``stands_in`` is the smoothed fraction of extracts with the unexpected name that lack the staging column. A renamed
    column never co-occurs with the original, whereas a newly added column usually does.
    """
    pairs = unexpected_columns.withColumn("wanted", F.explode("missing"))
    pairs = pairs.withColumn("staging_column", F.col("wanted.column_name"))
    name_counts = unexpected_columns.groupBy("spelling").agg(F.count("*").alias("seen"))
    # Smooth the rate by adding 1 to the denominator, so a single occurrence scores only 0.5.
    rename_rates = lookup_join(
        pairs.groupBy("spelling", "staging_column").count(), name_counts, "spelling"
    ).selectExpr("spelling", "staging_column", "count / (seen + 1) AS stands_in")
    return lookup_join(pairs, rename_rates, ["spelling", "staging_column"]).withColumns(
        {
            "stands_in": F.zeroifnull("stands_in"),
            "name_similarity": name_similarity(
                F.col("column_name"), F.col("staging_column")
            ),
            "same_type": F.equal_null("data_type", "wanted.data_type"),
            "same_position": F.col("actual_position")
            == F.col("wanted.expected_position"),
        }
    )


def _is_best_match(partition_col: str) -> Column:
    order_cols = [F.desc("confidence"), "actual_position", "staging_column"]
    return (
        F.row_number().over(
            Window.partitionBy("extract_id", partition_col).orderBy(*order_cols)
        )
        == 1
    )

"""Detect schema drift between consecutive previews of each entity's extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.operators.ordered import MAX, OrderedGroups
from paywheel.storage.warehouse import read_tables


def detect_schema_drift(layouts: DataFrame) -> DataFrame:
    """Find columns added, removed, retyped or moved since the previous extract, per entity, environment and type."""
    partition_cols = ["entity_code", "environment", "payroll_type"]
    order_cols = ["extracted_at", "extract_id"]
    changed_layouts = (
        OrderedGroups.of(layouts, partition_cols, order_cols)
        .before("previous", MAX, F.struct(*order_cols, "layout"))
        .rows()
        .where("layout <> previous.layout")
    )
    fields = (
        changed_layouts.selectExpr(
            "extract_id",
            "previous.extract_id AS previous_extract_id",
            "stack(2, 'old', previous.layout, 'new', layout) AS (side, entries)",
        )
        .selectExpr(
            "extract_id",
            "previous_extract_id",
            "side",
            "posexplode(entries) AS (index, entry)",
        )
        .withColumn("column_name", F.lower("entry.column_name"))
        .where(F.isnotnull("column_name"))
    )
    field_spec = F.struct((F.col("index") + 1).alias("position"), "entry.data_type")
    field_pairs = fields.groupBy(
        "extract_id", "column_name", "previous_extract_id"
    ).agg(
        *(
            F.min(F.when(F.col("side") == side, field_spec)).alias(side)
            for side in ("old", "new")
        )
    )
    change_type = first_matching_label(
        {
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "retyped": ~F.equal_null("old.data_type", "new.data_type"),
            "moved": F.col("old.position") != F.col("new.position"),
        }
    )
    return (
        field_pairs.withColumn("change", change_type)
        .where(F.isnotnull("change"))
        .selectExpr(
            "* EXCEPT (old, new)",
            "old.data_type AS old_type",
            "new.data_type AS new_type",
            "old.position AS old_position",
            "new.position AS new_position",
        )
    )


def layout_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of added, removed, retyped and moved columns in each entity's extracts."""
    return detect_schema_drift(*read_tables(spark, data_dir, "extract_layouts"))

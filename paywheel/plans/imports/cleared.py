"""Load multiple entities in one run, quarantining only those whose extract preview failed schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.joins import mark_present
from paywheel.operators.relational import labelled_union
from paywheel.plans.imports.load import append_new_ids, reject_null_ids
from paywheel.plans.layouts.check import layout_matches_staging
from paywheel.plans.quarantine import quarantine_rows
from paywheel.schemas import (
    EARNING_ID,
    MONTHLY,
    PAYROLL_TYPES,
    SUPPLEMENTARY,
    THIRTEENTH,
)
from paywheel.sources.extracts import PRODUCTION, Extracts
from paywheel.storage.scratch import materialize
from paywheel.storage.table import Table
from paywheel.storage.warehouse import read_tables, create_sandbox

_PAYROLL_KEYS = ["entity_code", "payroll_type"]


def approved_payrolls(
    layouts: DataFrame, staging_columns: DataFrame, environment: str = PRODUCTION
) -> DataFrame:
    """Return the ``entity_code, payroll_type`` pairs approved for loading, based on the latest preview of each.

    The monthly and supplementary payrolls are validated together, so both previews must pass. A missing preview
    counts as a failure.
    """
    valid_previews_df = (
        layouts.where(F.col("environment") == environment)
        .groupBy(*_PAYROLL_KEYS)
        .agg(
            F.max_by(
                layout_matches_staging(staging_columns),
                F.struct("extracted_at", "extract_id"),
            ).alias("passes")
        )
        .where(F.col("passes") & F.col("payroll_type").isin(*PAYROLL_TYPES))
    )
    entities_df = valid_previews_df.groupBy("entity_code").agg(
        F.collect_set("payroll_type").alias("passed")
    )
    both_regular_passed = F.array_contains("passed", MONTHLY) & F.array_contains(
        "passed", SUPPLEMENTARY
    )
    payrolls_df = entities_df.withColumn("payroll_type", F.explode("passed"))
    return payrolls_df.where(
        both_regular_passed | (F.col("payroll_type") == THIRTEENTH)
    ).select(*_PAYROLL_KEYS)


def import_approved(
    feed: DataFrame,
    approved_df: DataFrame,
    earnings: Table,
    quarantine: Table,
    rejects: Table,
) -> DataFrame:
    """Import the ``feed`` payrolls listed in ``approved_df`` in cycle order, and write the others to ``quarantine``.

    Returns row counts for each entity and payroll type in the feed: quarantined (``held``), rejected for a null id,
    skipped as already loaded, loaded, and the final total in ``earnings``. Reruns leave all tables' rows unchanged.
    """
    known_types_df = feed.where(F.col("payroll_type").isin(*PAYROLL_TYPES))
    flagged_df = materialize(
        mark_present(
            known_types_df,
            materialize(approved_df),
            _PAYROLL_KEYS,
            "cleared",
            isolate=True,
        )
    )
    approved_rows_df = flagged_df.where("cleared").drop("cleared")
    quarantine_rows(quarantine, flagged_df.where("NOT cleared").drop("cleared"))
    reject_null_ids(approved_rows_df, rejects)
    versions = [
        append_new_ids(
            approved_rows_df.where(F.col("payroll_type") == payroll_type), earnings
        )
        for payroll_type in PAYROLL_TYPES
    ]

    loaded_df = earnings.read(
        versions[-1], [part for version in versions for part in version.added]
    )
    dfs_by_side = {
        "sent": flagged_df,
        "loaded": loaded_df,
        "rows_after": earnings.read(versions[-1]),
    }
    counts_df = (
        labelled_union("side", dfs_by_side)
        .groupBy(*_PAYROLL_KEYS)
        .agg(
            F.bool_or("cleared").alias("cleared"),
            F.count_if(~F.col("cleared")).alias("held"),
            F.count_if(F.col("cleared") & F.isnull(EARNING_ID)).alias("rejected"),
            *(F.count_if(F.col("side") == side).alias(side) for side in dfs_by_side),
        )
    )
    skipped_count = F.expr("sent - held - rejected - loaded").alias("skipped")
    return counts_df.where("sent > 0").select(
        *_PAYROLL_KEYS,
        "cleared",
        "held",
        "rejected",
        skipped_count,
        "loaded",
        "rows_after",
    )


def import_cleared_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a sandbox, load the payrolls whose latest preview passes schema validation and report counts by entity."""
    sandbox = create_sandbox(spark, data_dir, "earnings")
    earnings = sandbox.table("earnings")
    feed = Extracts.in_folder(spark, data_dir).fetch_checked(
        PRODUCTION, earnings.current().schema
    )
    approved_df = approved_payrolls(
        *read_tables(spark, data_dir, "extract_layouts", "staging_columns")
    )
    return import_approved(
        feed,
        approved_df,
        earnings,
        sandbox.table("held_rows"),
        sandbox.table("import_rejects"),
    )

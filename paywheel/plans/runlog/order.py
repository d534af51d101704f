"""Audit past runs against the cycle's required step order: backup, check, import, sync."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import all_matching_labels
from paywheel.schemas import (
    BACKUP_STEP,
    IMPORT_STEPS,
    MONTHLY,
    SUPPLEMENTARY,
    SYNC_STEP,
    THIRTEENTH,
)
from paywheel.storage.warehouse import read_table


def find_step_order_violations(run_log: DataFrame) -> DataFrame:
    """Return one row per run and violated rule. A step completes at its first success; timestamp ties are allowed."""

    def completed_at(step: str) -> Column:
        return F.min(
            F.when(
                (F.col("step") == step) & (F.col("outcome") == "ok"), F.col("logged_at")
            )
        )

    def precedes_step(timestamp: Column, step: str) -> Column:
        return F.isnotnull(timestamp) & (
            F.isnull(completed_at(step)) | (timestamp < completed_at(step))
        )

    monthly_at, supplementary_at, thirteenth_at = (
        completed_at(IMPORT_STEPS[payroll_type])
        for payroll_type in (MONTHLY, SUPPLEMENTARY, THIRTEENTH)
    )
    first_regular_at = F.least(monthly_at, supplementary_at)
    sync_at = completed_at(SYNC_STEP)
    findings = all_matching_labels(
        {
            "no_backup_first": precedes_step(
                F.least(first_regular_at, thirteenth_at), BACKUP_STEP
            ),
            "unchecked_import": (
                precedes_step(first_regular_at, "check_monthly")
                | precedes_step(first_regular_at, "check_supplementary")
                | precedes_step(thirteenth_at, "check_thirteenth")
            ),
            "early_sync": sync_at
            < F.greatest(monthly_at, supplementary_at, thirteenth_at),
            "unfinished": F.isnull(monthly_at)
            | F.isnull(supplementary_at)
            | F.isnull(sync_at),
        }
    )
    runs = run_log.groupBy("run_id").agg(
        findings.alias("findings"), F.min("logged_at").alias("started_at")
    )
    return runs.select("run_id", F.explode("findings").alias("finding"), "started_at")


def run_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past runs that executed steps out of order or never finished."""
    return find_step_order_violations(read_table(spark, data_dir, "run_log"))

"""Restore earnings from its backup, or roll back the loads made since the backup."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import sum_if
from paywheel.operators.joins import filter_to_key_range
from paywheel.operators.relational import labelled_union
from paywheel.plans.backup.audit import find_mismatched_ids
from paywheel.plans.imports.corrections import replace_ids
from paywheel.plans.imports.load import find_existing_rows
from paywheel.schemas import EARNING_ID
from paywheel.storage.scratch import materialize_with_metrics
from paywheel.storage.table import Table, Version, WriteId
from paywheel.storage.warehouse import read_table, create_sandbox

log = logging.getLogger(__name__)


def restore(earnings: Table, backup: DataFrame) -> dict[str, int]:
    """Restore every id in the backup to exactly its backed-up rows, leaving all other rows unchanged.

    Returns the counts ``ids_brought_back`` and ``ids_reverted``. Only files containing a reverted id are rewritten.
    """
    mismatched_df, counts = materialize_with_metrics(
        find_mismatched_ids(earnings.read(), backup)
        .where("backup_rows > 0")
        .select(EARNING_ID, "source_rows"),
        ids_brought_back=F.count_if(F.col("source_rows") == 0),
        ids_reverted=F.count_if(F.col("source_rows") > 0),
    )
    if any(counts.values()):
        replace_ids(
            earnings, mismatched_df, find_existing_rows(mismatched_df, backup), **counts
        )
    log.info(
        "restore: %(ids_brought_back)d ids brought back, %(ids_reverted)d reverted",
        counts,
    )
    return counts


def roll_back(earnings: Table, backup: DataFrame, archive: Table) -> Version:
    """Move the rows above the backup's maximum id from ``earnings`` to ``archive`` and return the archive version.

    Rows are archived before they are deleted. The archive write is idempotent, so retrying after a failure between
    the two writes does not create duplicates.
    """
    base_version = earnings.current()
    earnings_df = earnings.read(base_version)
    restore_point = backup.agg(F.max(EARNING_ID)).first()[0]
    is_after_restore_point = F.col(EARNING_ID) > F.lit(restore_point)
    archive_version = archive.append(
        earnings_df.where(is_after_restore_point),
        WriteId(f"rollback of {earnings.location}", base_version.number),
    )
    if archive_version.rows_affected:
        earnings.rewrite(
            affected=lambda df: df.where(is_after_restore_point),
            change=lambda df: df.where(~is_after_restore_point | F.isnull(EARNING_ID)),
            rows_affected=archive_version.rows_affected,
        )
    return archive_version


def rollback_report(removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """Report rows removed, amount removed and rows remaining for each affected entity, period and payroll type."""
    is_removed = F.col("side") == "removed"
    remaining = filter_to_key_range(remaining, removed, "period")
    return (
        labelled_union(
            "side", {"removed": removed, "remaining": remaining.drop("amount")}
        )
        .groupBy("entity_code", "period", "payroll_type")
        .agg(
            F.count_if(is_removed).alias("rows_removed"),
            sum_if(is_removed).alias("amount_removed"),
            F.count_if(~is_removed).alias("rows_left"),
        )
        .where("rows_removed > 0")
    )


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sandbox copy of earnings with deletes and updates reverted, keeping rows loaded since the backup."""
    earnings = create_sandbox(spark, data_dir, "earnings").table("earnings")
    restore(earnings, read_table(spark, data_dir, "earnings_backup"))
    return earnings.read()


def rollback_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the loads since the last backup in a sandbox copy of earnings and summarize the removed rows."""
    sandbox = create_sandbox(spark, data_dir, "earnings")
    earnings = sandbox.table("earnings")
    archive = sandbox.table("earnings_removed")
    archive_version = roll_back(
        earnings, read_table(spark, data_dir, "earnings_backup"), archive
    )
    return rollback_report(
        archive.read(archive_version, archive_version.added), earnings.read()
    )

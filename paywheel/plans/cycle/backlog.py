"""Backfill missed months, running one backup and import cycle per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from paywheel.plans.backup.incremental import back_up
from paywheel.plans.cycle.monthly import TRIAL_CYCLE
from paywheel.plans.imports.load import find_loadable_rows, reject_null_ids
from paywheel.schemas import (
    IMPORT_STEPS,
    MONTHLY,
    SUPPLEMENTARY,
    THIRTEENTH,
    build_schema,
)
from paywheel.sources.extracts import PRODUCTION, Extracts
from paywheel.storage.scratch import materialize
from paywheel.storage.table import WriteId
from paywheel.storage.warehouse import Warehouse, create_sandbox

_AUDIT_COLUMNS = {
    MONTHLY: "monthly_rows",
    SUPPLEMENTARY: "supplementary_rows",
    THIRTEENTH: "thirteenth_rows",
}
_AUDIT_SCHEMA = build_schema(
    run_id=StringType(),
    period=DateType(),
    **dict.fromkeys(
        ["backed_up", *_AUDIT_COLUMNS.values(), "earnings_rows", "backup_rows"],
        LongType(),
    ),
)


def catch_up(
    warehouse: Warehouse, extracts: Extracts, run_id: str, environment: str = PRODUCTION
) -> DataFrame:
    """Run one cycle for each month in the extract, oldest first, and return an audit log with one row per month.

    Rerunning with the same ``run_id`` resumes from the first uncommitted write. The extract is compared with earnings
    only once, regardless of how many months are pending, and each backup after the first reads only the rows loaded
    for the previous month.
    """
    earnings = warehouse.table("earnings")
    backup = warehouse.table("earnings_backup")
    audit_table = warehouse.table("catch_up_audit")
    feed = extracts.fetch_checked(environment, earnings.current().schema)
    reject_null_ids(feed, warehouse.table("import_rejects"))
    audit_table.create_if_missing(_AUDIT_SCHEMA)
    loadable_df = materialize(find_loadable_rows(feed, earnings.read(), "period"))

    # Collect one row per calendar month, with the known payroll types present in that month.
    known_type = F.when(
        F.col("payroll_type").isin(*IMPORT_STEPS), F.col("payroll_type")
    )
    for period, payroll_types in sorted(
        feed.groupBy("period").agg(F.collect_set(known_type)).collect()
    ):
        batch_id = f"catch-up {run_id}: {period}"
        if audit_table.find(WriteId(batch_id)):
            continue
        counts = {
            "backed_up": back_up(
                earnings, backup, write_id=WriteId(batch_id)
            ).rows_affected
        }
        for payroll_type, column in _AUDIT_COLUMNS.items():
            counts[column] = 0
            if payroll_type in payroll_types:
                batch_df = loadable_df.where(
                    (F.col("period") == period)
                    & (F.col("payroll_type") == payroll_type)
                )
                counts[column] = earnings.append(
                    batch_df, WriteId(f"{batch_id}: {column}")
                ).rows_affected
        audit_entry_df = earnings.read().agg(
            F.lit(run_id),
            F.lit(period),
            *(
                F.lit(count).cast("bigint").alias(column)
                for column, count in counts.items()
            ),
            F.count("*"),
            backup.read().agg(F.count("*")).scalar(),
        )
        audit_table.append(audit_entry_df, WriteId(batch_id))
    return audit_table.read().where(F.col("run_id") == run_id).drop("run_id")


def catch_up_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the production extract's pending months in a sandbox and return the audit log."""
    sandbox = create_sandbox(spark, data_dir, "earnings", "earnings_backup")
    return catch_up(sandbox, Extracts.in_folder(spark, data_dir), TRIAL_CYCLE)

"""Dry run of the cycle: compute each step's row count without modifying any table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.joins import not_in
from paywheel.operators.relational import labelled_union
from paywheel.plans.imports.load import find_loadable_rows
from paywheel.plans.register.terminations import get_matched_employees
from paywheel.schemas import BACKUP_STEP, EARNING_ID, IMPORT_STEPS, SYNC_STEP
from paywheel.storage.warehouse import read_tables


def expected_counts(
    earnings: DataFrame,
    backup: DataFrame,
    feed: DataFrame,
    employees: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """Return ``step, rows_affected`` for all five steps. Skipping the thirteenth salary does not affect other counts."""
    affected_by_step = {
        BACKUP_STEP: not_in(earnings.select(EARNING_ID), backup, EARNING_ID),
        SYNC_STEP: get_matched_employees(employees, status),
    }
    counts_by_step = {
        step: df.selectExpr("count(*) AS rows_affected")
        for step, df in affected_by_step.items()
    }
    import_counts_df = find_loadable_rows(feed, earnings).agg(
        *(
            F.count_if(F.col("payroll_type") == payroll_type).alias(step)
            for payroll_type, step in IMPORT_STEPS.items()
        )
    )
    return labelled_union("step", counts_by_step).unionByName(
        import_counts_df.unpivot([], None, "step", "rows_affected")
    )


def payroll_cycle_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each step of the next cycle would affect, without writing anything."""
    table_names = (
        "earnings",
        "earnings_backup",
        "payroll_feed",
        "employees",
        "employment_status",
    )
    return expected_counts(*read_tables(spark, data_dir, *table_names))

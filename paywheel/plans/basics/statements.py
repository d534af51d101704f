"""One small job per SQL operation: scan, projection, filter, joins, max aggregate, insert and update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.periods import latest_period
from paywheel.operators.joins import lookup_join, not_in
from paywheel.operators.relational import max_keys
from paywheel.operators.updates import update_where
from paywheel.plans.backup.incremental import back_up
from paywheel.plans.register.records import is_active
from paywheel.plans.register.terminations import (
    DEFAULT_CLOSING_DAY,
    apply_separations,
    clear_active_flag,
)
from paywheel.schemas import BACKUP_STEP, EARNING_ID, SYNC_STEP
from paywheel.storage.table import Version
from paywheel.storage.warehouse import read_table, read_tables, create_sandbox


def affected_rows(
    spark: SparkSession, versions_by_step: dict[str, Version]
) -> DataFrame:
    """Return ``step, rows_affected`` for each write. Counts are captured at write time, so no data is rescanned."""
    counts = F.map_from_arrays(
        F.lit(list(versions_by_step)),
        F.lit([version.rows_affected for version in versions_by_step.values()]),
    )
    return spark.tvf.explode(counts.cast("map<string,bigint>")).toDF(
        "step", "rows_affected"
    )


def all_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the earnings table with its declared schema."""
    return read_table(spark, data_dir, "earnings")


def backup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key column of the backup."""
    return read_table(spark, data_dir, "earnings_backup").select(EARNING_ID)


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose active flag is 1."""
    return read_table(spark, data_dir, "employees").where(is_active())


def highest_earning_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum earnings key, or null if there is none."""
    return max_keys(EARNING_ID, max_key=read_table(spark, data_dir, "earnings"))


def feed_rows_not_in_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows whose id is NOT IN the backup, using SQL null semantics."""
    return not_in(
        *read_tables(spark, data_dir, "payroll_feed", "earnings_backup"), EARNING_ID
    )


def active_employee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each extract row with the newest active record of its registration, leaving out rows without one."""
    employees, feed = read_tables(spark, data_dir, "employees", "payroll_feed")
    latest_active_df = (
        employees.where(is_active())
        .groupBy("registration")
        .agg(F.max("employee_id").alias("employee_id"))
    )
    return lookup_join(feed, latest_active_df, "registration", "inner", isolate=True)


def append_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest month of earnings to a sandbox backup, by column position and without comparing keys."""
    earnings = read_table(spark, data_dir, "earnings")
    backup = create_sandbox(spark, data_dir, "earnings_backup").table("earnings_backup")
    return backup.read(
        backup.append(earnings.where(F.col("period") == latest_period(earnings)))
    )


def clear_impossible_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sandbox copy of the employee register with termination dates before the hire date set to null."""
    register = create_sandbox(spark, data_dir, "employees").table("employees")
    is_before_hire = F.col("termination_date") < F.col("hire_date")
    return register.read(
        register.update(
            lambda df: update_where(df, "termination_date", F.lit(None), is_before_hire)
        )
    )


def housekeeping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a sandbox, run the writes that do not require an extract and report the rows affected by each."""
    sandbox = create_sandbox(
        spark, data_dir, "earnings", "earnings_backup", "employees"
    )
    register = sandbox.table("employees")
    versions_by_step = {
        BACKUP_STEP: back_up(
            sandbox.table("earnings"), sandbox.table("earnings_backup")
        ),
        SYNC_STEP: apply_separations(
            register, read_table(spark, data_dir, "employment_status")
        ),
        "deactivate_terminated": clear_active_flag(register, DEFAULT_CLOSING_DAY),
    }
    return affected_rows(spark, versions_by_step)

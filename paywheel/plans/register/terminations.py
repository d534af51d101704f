"""Sync separation dates from the personnel system's status view to the employee register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.operators.joins import inner_equi_join, lookup_join, semi_join
from paywheel.operators.updates import update_from, update_where
from paywheel.plans.register.records import is_active
from paywheel.storage.table import Table, Version, WriteId
from paywheel.storage.warehouse import read_table, read_tables, create_sandbox

DEFAULT_CLOSING_DAY = date(2024, 12, 31)


def with_separations(employees: DataFrame, status: DataFrame) -> DataFrame:
    """Return the register with termination dates synced and matched employees flagged as affected.

    Each active employee matched on ``registration`` gets their latest separation date. If all matching dates are null,
    the separation was withdrawn and the stored date is cleared. The active flag is not modified.
    """
    return update_from(
        employees,
        status,
        "registration",
        "termination_date",
        F.max("separation_date"),
        is_active(),
    )


def get_matched_employees(employees: DataFrame, status: DataFrame) -> DataFrame:
    """Return the active employees with a matching status row, i.e. those affected by the sync."""
    return semi_join(employees.where(is_active()), status, "registration", isolate=True)


def apply_separations(
    register: Table, status: DataFrame, write_id: WriteId | None = None
) -> Version:
    """Apply ``with_separations`` to the register. Each matched employee counts as one affected row, even if unchanged."""
    return register.update(
        lambda employees: with_separations(employees, status), write_id
    )


def clear_active_flag(register: Table, closing_day: date) -> Version:
    """Set ``active`` to 0 for the active employees whose termination date is on or before ``closing_day``."""
    should_deactivate = is_active() & (F.col("termination_date") <= closing_day)
    return register.update(
        lambda employees: update_where(employees, "active", F.lit(0), should_deactivate)
    )


def preview_sync(employees: DataFrame, status: DataFrame) -> DataFrame:
    """Return each active employee's termination date before and after the sync, with the change type."""
    latest_dates = status.groupBy("registration").agg(
        F.max("separation_date").alias("date"), F.count("*").alias("n_rows")
    )
    dates = lookup_join(
        employees.where(is_active()), latest_dates, "registration", isolate=True
    ).selectExpr(
        "employee_id",
        "termination_date AS old_date",
        "if(n_rows IS NULL, termination_date, date) AS new_date",
        "zeroifnull(n_rows) AS status_rows",
    )
    change_rules = {
        "unmatched": F.col("status_rows") == 0,
        "unchanged": F.equal_null("old_date", "new_date"),
        "set": F.isnull("old_date"),
        "cleared": F.isnull("new_date"),
    }
    return dates.withColumn(
        "change", first_matching_label(change_rules, otherwise="moved")
    )


def sync_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync separation dates to active employees in a sandbox copy of the register and return the result."""
    register = create_sandbox(spark, data_dir, "employees").table("employees")
    return _select_overview_columns(
        register.read(
            apply_separations(
                register, read_table(spark, data_dir, "employment_status")
            )
        )
    )


def deactivate_terminated(
    spark: SparkSession, data_dir: str, closing_day: date = DEFAULT_CLOSING_DAY
) -> DataFrame:
    """Deactivate terminated employees, whom the sync leaves active, in a sandbox copy of the register."""
    register = create_sandbox(spark, data_dir, "employees").table("employees")
    return _select_overview_columns(
        register.read(clear_active_flag(register, closing_day))
    )


def active_status_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (active employee, status row) pair matched by the sync's join."""
    employees, status = read_tables(spark, data_dir, "employees", "employment_status")
    matches = inner_equi_join(employees, status, "registration", is_active())
    return matches.select(
        "employee_id", "registration", "termination_date", "separation_date"
    )


def termination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which termination dates the sync would set, change or clear, and which employees are unmatched."""
    return preview_sync(*read_tables(spark, data_dir, "employees", "employment_status"))


def _select_overview_columns(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_id", "registration", "name", "active", "termination_date"
    )

"""Shared queries on the employee register and the employment status view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_active() -> Column:
    """Return the predicate ``active == 1``. Any other value, including null, is treated as inactive."""
    return F.col("active") == 1


def get_current_records(employees: DataFrame, *columns: str) -> DataFrame:
    """``columns`` from one record per registration: an active one if there is any, and among those the newest."""
    record = F.struct(is_active().eqNullSafe(True), "employee_id", *columns)
    current_records = employees.groupBy("registration").agg(
        F.max(record).alias("record")
    )
    return current_records.select(
        "registration", *(f"record.{column}" for column in columns)
    )


def get_latest_separations(status: DataFrame) -> DataFrame:
    """One row per registration, with its greatest ``separation_date``; null if it has none."""
    return status.groupBy("registration").agg(
        F.max("separation_date").alias("separation_date")
    )

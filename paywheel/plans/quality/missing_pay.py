"""Detect missing payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.bits import bit_mask, has_key
from paywheel.functions.money import sum_if
from paywheel.functions.periods import (
    latest_period,
    month_number,
    month_number_to_period,
)
from paywheel.functions.rules import first_matching_label
from paywheel.operators.joins import anti_join, lookup_join, mark_present
from paywheel.operators.relational import union_all
from paywheel.plans.register.records import is_active
from paywheel.schemas import MONTHLY, THIRTEENTH
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

_DECEMBER = 12


def find_unpaid_employees(
    employees: DataFrame, feed: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Find employees who are active in the feed's latest month but missing from its monthly payroll.

    ``body_delivered`` distinguishes an omitted employee from an entity that submitted no monthly payroll at all.
    """
    current_period = latest_period(feed)
    current_payroll = _filter_monthly_payroll(feed).where(
        F.col("period") == current_period
    )
    active_employees = (
        employees.where(is_active())
        .withColumn("due", current_period)
        .where(
            "due IS NOT NULL AND (hire_date >= due OR termination_date < due) IS NOT TRUE"
        )
        .select("employee_id", "entity_code", "registration")
    )
    last_paid = (
        _filter_monthly_payroll(earnings)
        .groupBy("registration")
        .agg(F.max("period").alias("last_paid_period"))
    )
    unpaid = materialize(
        anti_join(active_employees, current_payroll, "registration", isolate=True)
    )
    unpaid = mark_present(
        unpaid, current_payroll, "entity_code", "body_delivered", isolate=True
    )
    unpaid = lookup_join(unpaid, last_paid, "registration", isolate=True)
    return unpaid.select(
        *active_employees.columns, "last_paid_period", "body_delivered"
    )


def find_pay_gaps(earnings: DataFrame, backup: DataFrame) -> DataFrame:
    """Find gaps in each registration's monthly pay history and count the missing months present in the backup."""
    paid_months = _filter_monthly_payroll(earnings).select(
        "registration", month_number("period").alias("paid")
    )
    backup_months = _filter_monthly_payroll(backup).select(
        "registration", month_number("period").alias("saved")
    )
    # Each collected set is bounded by the number of calendar months, regardless of the registration's row count.
    histories = (
        union_all([paid_months, backup_months])
        .where(F.isnotnull("registration"))
        .groupBy("registration")
        .agg(
            F.sort_array(F.collect_set("paid")).alias("paid"),
            F.collect_set("saved").alias("saved"),
        )
        .where("array_max(paid) - array_min(paid) >= size(paid)")
    )

    def find_gap_after(month: Column, index: Column) -> Column:
        next_paid = F.get("paid", index + 1)
        return F.when(
            next_paid > month + 1,
            F.struct((month + 1).alias("first"), (next_paid - 1).alias("last")),
        )

    gap_start, gap_end = F.col("first"), F.col("last")
    return histories.select(
        "registration",
        "saved",
        F.inline(F.array_compact(F.transform("paid", find_gap_after))),
    ).select(
        "registration",
        month_number_to_period(gap_start).alias("first_unpaid"),
        month_number_to_period(gap_end).alias("last_unpaid"),
        (gap_end - gap_start + 1).alias("n_months"),
        F.size(
            F.filter("saved", lambda month: month.between(gap_start, gap_end))
        ).alias("months_in_backup"),
    )


def find_thirteenth_salary_issues(earnings: DataFrame) -> DataFrame:
    """Registrations and years whose thirteenth salary is missing, repeated, or paid without any monthly pay."""
    is_monthly = F.col("payroll_type") == MONTHLY
    is_thirteenth = F.col("payroll_type") == THIRTEENTH
    annual_pay = (
        earnings.where(F.isnotnull("registration") & (is_monthly | is_thirteenth))
        .groupBy("registration", F.year("period").alias("pay_year"))
        .agg(
            # A bitmap of paid months gives the distinct month count without a second shuffle.
            F.zeroifnull(
                F.bit_or(F.when(is_monthly, bit_mask(F.month("period"))))
            ).alias("months"),
            F.count_if(is_thirteenth).alias("thirteenth_rows"),
            sum_if(is_thirteenth).alias("thirteenth_amount"),
        )
    )
    month_bitmap = F.col("months")
    n_thirteenth = F.col("thirteenth_rows")
    rules = {
        "missing": has_key(month_bitmap, F.lit(_DECEMBER)) & (n_thirteenth == 0),
        "without_monthly": (n_thirteenth > 0) & (month_bitmap == 0),
        "repeated": n_thirteenth > 1,
    }
    return annual_pay.select(
        "registration",
        "pay_year",
        first_matching_label(rules).alias("finding"),
        F.bit_count(month_bitmap).alias("months_paid"),
        "thirteenth_rows",
        "thirteenth_amount",
    ).where(F.isnotnull("finding"))


def active_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active employees missing from this cycle's monthly extract, with their last paid period."""
    return find_unpaid_employees(
        *read_tables(spark, data_dir, "employees", "payroll_feed", "earnings")
    )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each employee's monthly pay history and check whether the backup covers them."""
    return find_pay_gaps(*read_tables(spark, data_dir, "earnings", "earnings_backup"))


def thirteenth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each year's thirteenth salary against the monthly payroll."""
    return find_thirteenth_salary_issues(*read_tables(spark, data_dir, "earnings"))


def _filter_monthly_payroll(df: DataFrame) -> DataFrame:
    return df.where(F.col("payroll_type") == MONTHLY)

"""Pay over a whole career, across the registrations that a rehired employee has had."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import sum_or_zero
from paywheel.plans.register.identity import resolve_first_registrations
from paywheel.storage.warehouse import read_tables


def aggregate_pay_by_career(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per career, named by its first registration. A registration whose chain loops is a career by itself."""
    registration_totals = earnings.groupBy("registration").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum("amount").alias("amount"),
    )
    return (
        resolve_first_registrations(employees)
        .join(registration_totals, "registration", "left")
        .groupBy(F.coalesce("first_registration", "registration").alias("career"))
        .agg(
            F.count("*").alias("n_registrations"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
            sum_or_zero().alias("total_amount"),
        )
    )


def career_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add up each career's pay across the registrations that it has run through."""
    return aggregate_pay_by_career(
        *read_tables(spark, data_dir, "earnings", "employees")
    )

"""Detect potential overpayments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import TOTAL_TYPE, sum_or_zero
from paywheel.operators.joins import lookup_join
from paywheel.plans.register.records import get_latest_separations
from paywheel.schemas import EARNING_ID, MONTHLY
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables


def find_duplicate_payments(earnings: DataFrame) -> DataFrame:
    """Find payments that differ only by id, with the excess amount paid beyond the first.

    A hash-based prefilter finds the few payments with multiple ids, so the distinct count runs only on those.
    """
    payment_key = ["entity_code", "registration", "period", "payroll_type", "amount"]
    payments = earnings.where(
        "earning_id IS NOT NULL AND registration IS NOT NULL AND amount > 0"
    )
    payments = payments.withColumn("digest", F.xxhash64(*payment_key))
    digests = payments.groupBy("digest").agg(
        (F.min(EARNING_ID) < F.max(EARNING_ID)).alias("several_ids")
    )
    return (
        lookup_join(
            payments,
            materialize(digests.where("several_ids")),
            "digest",
            "left_semi",
            isolate=True,
        )
        .groupBy(*payment_key)
        .agg(
            F.count_distinct(EARNING_ID).alias("n_ids"),
            F.min(EARNING_ID).alias("first_id"),
            F.max(EARNING_ID).alias("last_id"),
        )
        .where("n_ids > 1")
        .withColumn(
            "excess_amount", (F.col("amount") * (F.col("n_ids") - 1)).cast(TOTAL_TYPE)
        )
    )


def find_pay_after_separation(earnings: DataFrame, status: DataFrame) -> DataFrame:
    """Per body and registration, the monthly pay for months that began after the separation."""
    payments = earnings.where(
        (F.col("payroll_type") == MONTHLY) & (F.col("amount") > 0)
    )
    return (
        lookup_join(
            payments,
            get_latest_separations(status),
            "registration",
            "inner",
            isolate=True,
        )
        .where("period > separation_date")
        .groupBy("entity_code", "registration", "separation_date")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("n_rows"),
            sum_or_zero().alias("total_amount"),
        )
    )


def find_multi_entity_pay(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Find each person and month with monthly pay from at least two entities.

    Few people have ever been paid by multiple entities, so rows are prefiltered to them before aggregating by month.
    """
    monthly_pay = earnings.where(F.col("payroll_type") == MONTHLY)
    with_person_code = employees.where(F.isnotnull("person_code"))
    persons = with_person_code.groupBy("registration").agg(
        F.min("person_code").alias("person_code")
    )
    positions = lookup_join(
        monthly_pay.select("registration", "entity_code").distinct(),
        persons,
        "registration",
        "inner",
    )
    multi_entity_flags = positions.groupBy("person_code").agg(
        (F.min("entity_code") < F.max("entity_code")).alias("several")
    )
    candidates = materialize(
        lookup_join(
            persons, multi_entity_flags.where("several"), "person_code", "left_semi"
        )
    )
    return (
        lookup_join(monthly_pay, candidates, "registration", "inner", isolate=True)
        .groupBy("person_code", "period")
        .agg(
            F.count_distinct("entity_code").alias("n_bodies"),
            F.count_distinct("registration").alias("n_registrations"),
            sum_or_zero().alias("total_amount"),
        )
        .where("n_bodies > 1")
    )


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments loaded under different ids, which key-based checks miss."""
    return find_duplicate_payments(*read_tables(spark, data_dir, "earnings"))


def paid_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who stayed on the monthly payroll after their separation."""
    return find_pay_after_separation(
        *read_tables(spark, data_dir, "earnings", "employment_status")
    )


def multiple_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people on the monthly payroll of more than one entity in the same month."""
    return find_multi_entity_pay(*read_tables(spark, data_dir, "earnings", "employees"))

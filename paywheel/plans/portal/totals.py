"""Exact totals and rankings of the loaded payroll."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.money import TOTAL_TYPE, sum_or_zero, sum_if
from paywheel.functions.periods import (
    latest_period,
    month_number,
    month_number_to_period,
)
from paywheel.operators.joins import semi_join
from paywheel.operators.packing import pack_keys, unpack_keys
from paywheel.operators.relational import labelled_union, union_all
from paywheel.operators.sizing import find_hot_keys, task_count
from paywheel.schemas import MONTHLY
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

_LEVELS = {
    "type": ["entity_code", "month", "payroll_type"],
    "period": ["entity_code", "month"],
    "entity": ["entity_code"],
    "all": [],
}


def aggregate_totals_by_level(earnings: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct payees and amounts per entity, month and type, with subtotals and a grand total.

    Distinct counts are not additive, and a rollup would shuffle every row once per level. Instead, each payee's months
    are packed into a bitmap in one shuffle, and every level is counted from that small result.
    """
    payments = earnings.withColumn("month", month_number("period"))
    sums = payments.groupBy(*_LEVELS["type"]).agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("amount")
    )
    payee_key = ["entity_code", "payroll_type", "registration"]
    month_bitmaps = materialize(
        pack_keys(
            payments.where(F.isnotnull("registration")), F.col("month"), by=payee_key
        )
    )

    def aggregate_level(columns: list[str]) -> DataFrame:
        if "month" in columns:
            other_columns = [column for column in columns if column != "month"]
            bitmaps = month_bitmaps.groupBy(*other_columns, "registration", "word").agg(
                F.bit_or("bits").alias("bits")
            )
            payees = unpack_keys(bitmaps, "month")
        else:
            payees = month_bitmaps.select(*columns, "registration").distinct()
        partial_totals = union_all(
            [sums, payees.groupBy(*columns).agg(F.count("*").alias("payees"))]
        )
        counts = [
            F.zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "payees")
        ]
        return partial_totals.groupBy(*columns).agg(
            *counts, sum_or_zero().alias("total_amount")
        )

    return (
        labelled_union(
            "level",
            {name: aggregate_level(columns) for name, columns in _LEVELS.items()},
        )
        .withColumn("period", month_number_to_period(F.col("month")))
        .select(
            "level",
            "entity_code",
            "period",
            "payroll_type",
            "n_rows",
            "payees",
            "total_amount",
        )
    )


def compute_month_over_month_changes(earnings: DataFrame) -> DataFrame:
    """Break down each entity's month-over-month change in monthly pay into joiners, leavers and pay changes.

    Each payment is emitted for its own month and the next, so one aggregation yields both current and previous pay.
    Map-side aggregation would combine few rows, so they are first repartitioned to a bounded size: by entity, salted
    by registration for large entities. Only hot registrations are pre-aggregated before the shuffle.
    """
    payments = earnings.where(
        (F.col("payroll_type") == MONTHLY)
        & F.isnotnull("registration")
        & F.isnotnull("amount")
    )
    n_partitions = task_count(earnings)
    entity = F.col("entity_code")
    registration = F.col("registration")
    is_hot = registration.isin(find_hot_keys(payments, registration, n_partitions))
    payments = payments.withColumn(
        "slice",
        F.when(
            entity.isin(find_hot_keys(payments, entity, n_partitions)),
            F.hash(registration),
        ),
    )
    non_hot = payments.where(~is_hot).repartition(n_partitions, entity, "slice")
    pay = _aggregate_current_and_previous_pay(non_hot).union(
        _aggregate_current_and_previous_pay(payments.where(is_hot))
    )
    entity_totals = pay.groupBy("entity_code", "period").agg(
        sum_or_zero("before").alias("previous_total"),
        sum_if(F.isnull("before"), "now").alias("joiners"),
        sum_if(F.isnull("now"), "before").alias("leavers"),
        sum_or_zero("now").alias("total"),
    )
    pay_change = (
        F.expr("total - previous_total - joiners + leavers")
        .cast(TOTAL_TYPE)
        .alias("pay_change")
    )
    return entity_totals.where(F.col("period") <= latest_period(earnings)).select(
        "entity_code",
        "period",
        "previous_total",
        "joiners",
        "leavers",
        pay_change,
        "total",
    )


def rank_top_earners(
    earnings: DataFrame, employees: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` registered employees by total pay per entity and month; ties share a rank.

    The aggregation and the register join share one shuffle by registration into partitions of bounded size. Only hot
    registrations are pre-aggregated before the shuffle. Spark applies the rank limit per partition before the next
    shuffle, so a large entity is never sorted in a single task.
    """
    payments = earnings.where(F.isnotnull("amount") & F.isnotnull("registration"))
    n_partitions = task_count(earnings)
    is_hot = F.col("registration").isin(
        find_hot_keys(payments, F.col("registration"), n_partitions)
    )
    non_hot_totals, hot_totals = (
        df.groupBy("entity_code", "period", "registration").agg(
            sum_or_zero().alias("total_amount")
        )
        for df in (
            payments.where(~is_hot).repartition(n_partitions, "registration"),
            payments.where(is_hot),
        )
    )
    totals = semi_join(non_hot_totals, employees, "registration", tasks=n_partitions)
    totals = totals.union(
        semi_join(hot_totals, employees.where(is_hot), "registration")
    )
    rank = F.rank().over(
        Window.partitionBy("entity_code", "period").orderBy(F.desc("total_amount"))
    )
    return totals.withColumn("pay_rank", rank).where(F.col("pay_rank") <= top_n)


def payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of the loaded payroll by entity, month and type, with subtotals and a grand total."""
    return aggregate_totals_by_level(*read_tables(spark, data_dir, "earnings"))


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each entity's monthly payroll into joiners, leavers and pay changes."""
    return compute_month_over_month_changes(*read_tables(spark, data_dir, "earnings"))


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-paid employees per entity and month."""
    return rank_top_earners(*read_tables(spark, data_dir, "earnings", "employees"))


def _aggregate_current_and_previous_pay(payments: DataFrame) -> DataFrame:
    payee_key = ["entity_code", "slice", "registration"]
    stack_expr = "stack(2, period, amount, NULL, add_months(period, 1), NULL, amount) AS (period, now, before)"
    return (
        payments.selectExpr(*payee_key, stack_expr)
        .groupBy(*payee_key, "period")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )

"""Build and publish the transparency portal table of pay per employee and month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.money import TOTAL_TYPE, sum_if
from paywheel.operators.joins import lookup_join
from paywheel.operators.sizing import find_hot_keys, task_count
from paywheel.plans.register.records import get_current_records
from paywheel.schemas import MONTHLY, SUPPLEMENTARY, THIRTEENTH
from paywheel.storage.table import Table, Version
from paywheel.storage.warehouse import read_tables, create_sandbox

_AMOUNT_COLUMNS = {
    MONTHLY: "monthly_amount",
    THIRTEENTH: "thirteenth_amount",
    SUPPLEMENTARY: "supplementary_amount",
}
_KEY = ["entity_code", "period", "registration"]


def build_portal_rows(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Pay per body, month and registration, by payroll type and for the year so far. Unknown payees have no name.

    One shuffle by registration serves the monthly sums, the running totals and the names, in tasks whose number
    grows with the rows. Only the rows of a hot registration take another way, on which they are added up before they
    move.
    """
    payments = earnings.where(
        F.isnotnull("registration") & F.col("payroll_type").isin(*_AMOUNT_COLUMNS)
    )
    n_partitions = task_count(earnings)
    is_hot = F.col("registration").isin(
        find_hot_keys(payments, F.col("registration"), n_partitions)
    )
    names = get_current_records(employees, "name", "job_title")
    non_hot_pay = _aggregate_monthly_pay(
        payments.where(~is_hot).repartition(n_partitions, "registration")
    )
    non_hot_pay = non_hot_pay.join(
        names.repartition(n_partitions, "registration"), "registration", "left"
    )
    enriched = non_hot_pay.unionByName(
        lookup_join(
            _aggregate_monthly_pay(payments.where(is_hot)),
            names.where(is_hot),
            "registration",
        )
    )
    return enriched.select(
        *_KEY,
        "name",
        "job_title",
        *_AMOUNT_COLUMNS.values(),
        "total_amount",
        "year_to_date"
    )


def publish(
    earnings: DataFrame,
    employees: DataFrame,
    portal: Table,
    periods: Collection[date] | None = None,
) -> Version:
    """Overwrite the ``portal`` partitions for ``periods`` (default: all in ``earnings``), leaving others unchanged.

    Each period is a separate partition directory, readable with e.g. ``portal.read_partition("2024-11-01")``.
    """
    if periods is None:
        portal_rows = build_portal_rows(earnings, employees)
    elif periods:
        in_ytd_range = F.col("period").between(
            min(periods).replace(month=1), max(periods)
        )
        portal_rows = build_portal_rows(earnings.where(in_ytd_range), employees).where(
            F.col("period").isin(*periods)
        )
    else:
        raise ValueError("name at least one period, or pass None for all")
    # Rebalancing coalesces a small period into one file and splits a large one across tasks.
    rebalanced = portal_rows.withColumn("month", F.col("period")).hint(
        "rebalance", "month"
    )
    return portal.replace_partitions(
        rebalanced, "month", also_drop=[period.isoformat() for period in periods or ()]
    )


def publish_portal_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pay per employee and month, partitioned by month, and return the published table."""
    portal = create_sandbox(spark, data_dir).table("portal_payroll")
    return portal.read(
        publish(*read_tables(spark, data_dir, "earnings", "employees"), portal)
    )


def _aggregate_monthly_pay(payments: DataFrame) -> DataFrame:
    sums = [
        sum_if(F.col("payroll_type") == code).alias(column)
        for code, column in _AMOUNT_COLUMNS.items()
    ]
    # After the aggregation, each window partition has at most twelve rows.
    ytd_window = Window.partitionBy(
        "registration", "entity_code", F.year("period")
    ).orderBy("period")
    return (
        payments.groupBy(*_KEY)
        .agg(*sums)
        .withColumn(
            "total_amount",
            F.expr(" + ".join(_AMOUNT_COLUMNS.values())).cast(TOTAL_TYPE),
        )
        .withColumn(
            "year_to_date", F.sum("total_amount").over(ytd_window).cast(TOTAL_TYPE)
        )
    )

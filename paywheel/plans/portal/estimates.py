"""Approximate statistics from mergeable sketches, whose size is bounded regardless of entity size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.periods import month_number
from paywheel.schemas import MONTHLY
from paywheel.storage.table import Table, Version, WriteId
from paywheel.storage.warehouse import read_table, create_sandbox

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# KLL sketch size: exact up to this many payments, with a maximum rank error of about 0.07% above that.
QUANTILE_SKETCH_SIZE = 4096
# A theta sketch keeps the 2**13 smallest hashes (64 KiB): exact up to that many payees, about 1.1% error above that.
SKETCH_LG_ENTRIES = 13


def estimate_pay_quantiles(earnings: DataFrame) -> DataFrame:
    """Estimate monthly payment quantiles per entity and year.

    The sketch stores integer cents rather than floats, so each estimate is an actual payment amount.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE),
        F.lit(list(QUANTILES.values())),
    )
    amount_type = earnings.schema["amount"].dataType
    return (
        earnings.where((F.col("payroll_type") == MONTHLY) & F.isnotnull("amount"))
        .groupBy("entity_code", F.year("period").alias("pay_year"))
        .agg(
            F.count("*").alias("n_rows"),
            estimates.cast("array<decimal(20,0)>").alias("cents"),
        )
        .withColumns(
            {
                name: (F.get("cents", index) / 100).cast(amount_type)
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("cents")
    )


def merge_payee_summaries(
    summaries: Table, new_earnings: DataFrame, write_id: WriteId | None = None
) -> Version:
    """Merge ``new_earnings`` into the stored summaries: a row count and a sketch per entity and month.

    A theta sketch depends only on the set of payees, so duplicates and load order do not affect the estimates.
    """
    payee_hash = F.when(F.isnotnull("registration"), F.xxhash64("registration"))
    monthly_summaries = new_earnings.groupBy("entity_code", "period").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(payee_hash, SKETCH_LG_ENTRIES).alias("sketch"),
    )
    if latest_version := summaries.latest():
        grouped = monthly_summaries.unionByName(summaries.read(latest_version)).groupBy(
            "entity_code", "period"
        )
        monthly_summaries = grouped.agg(
            F.sum("n_rows").alias("n_rows"), _union_sketches().alias("sketch")
        )
    return summaries.replace(monthly_summaries, write_id)


def estimate_trailing_payees(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Count rows and estimate distinct payees over the trailing ``months`` months, per summarised entity and month."""
    trailing_window = (
        Window.partitionBy("entity_code")
        .orderBy(month_number("period"))
        .rangeBetween(1 - months, 0)
    )
    return summaries.select(
        "entity_code",
        "period",
        F.sum("n_rows").over(trailing_window).alias("n_rows"),
        F.theta_sketch_estimate(_union_sketches().over(trailing_window)).alias(
            "payees"
        ),
    )


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly payments per entity and year."""
    return estimate_pay_quantiles(read_table(spark, data_dir, "earnings"))


def approx_distinct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's distinct payees over the trailing twelve months from stored summaries."""
    summaries = create_sandbox(spark, data_dir).table("payee_summaries")
    merge_payee_summaries(summaries, read_table(spark, data_dir, "earnings"))
    return estimate_trailing_payees(summaries.read())


def _union_sketches() -> Column:
    return F.theta_union_agg("sketch", SKETCH_LG_ENTRIES)

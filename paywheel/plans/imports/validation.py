"""Validate the rows of an extract before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import sum_or_zero, sum_if
from paywheel.functions.periods import latest_period
from paywheel.functions.rules import first_matching_label, concat_matching_labels
from paywheel.operators.joins import mark_present
from paywheel.plans.imports.load import find_existing_rows
from paywheel.schemas import EARNING_ID, MONTHLY, PAYROLL_TYPES
from paywheel.storage.scratch import materialize, materialize_temporarily
from paywheel.storage.table import Table
from paywheel.storage.warehouse import read_tables, create_sandbox


def with_validation_errors(feed: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules each row fails (empty for valid rows)."""
    duplicate_ids = feed.groupBy(EARNING_ID).count().where("count > 1")
    flagged = mark_present(feed, duplicate_ids, EARNING_ID, "repeated", isolate=True)
    flagged = mark_present(
        flagged, employees, "registration", "registered", isolate=True
    )
    reasons = concat_matching_labels(
        {
            "null_id": F.isnull(EARNING_ID),
            "repeated_id": F.col("repeated"),
            "unknown_type": ~F.col("payroll_type").isin(*PAYROLL_TYPES),
            "no_amount": F.isnull("amount"),
            "unknown_registration": ~F.col("registered"),
        }
    )
    return flagged.select(*feed.columns, reasons.alias("reasons"))


def split_feed(
    feed: DataFrame, employees: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Overwrite ``accepted`` with the valid rows of ``feed`` and ``quarantine`` with the invalid rows."""
    with materialize_temporarily(with_validation_errors(feed, employees)) as validated:
        quarantine.replace(validated.where("reasons <> ''"))
        accepted.replace(validated.where("reasons = ''").drop("reasons"))


def classify_feed(feed: DataFrame, earnings: DataFrame) -> DataFrame:
    """Count null-id, new, unchanged and changed feed rows and sum the new amounts, per entity and payroll type."""
    existing = materialize(find_existing_rows(feed, earnings).distinct())
    flagged = mark_present(
        feed, existing, feed.columns, "identical", match_nulls=True, isolate=True
    )
    flagged = mark_present(flagged, existing, EARNING_ID, "known", isolate=True)
    is_new = F.isnotnull(EARNING_ID) & ~F.col("known")
    return flagged.groupBy("entity_code", "payroll_type").agg(
        F.count_if(F.isnull(EARNING_ID)).alias("null_ids"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if("identical").alias("unchanged_rows"),
        F.count_if(F.col("known") & ~F.col("identical")).alias("changed_rows"),
        sum_if(is_new).alias("new_amount"),
    )


def aggregate_monthly_pay(df: DataFrame) -> DataFrame:
    """``registration, period, pay``: the sum of the monthly payroll's amounts, where there is one."""
    payments = df.where(
        (F.col("payroll_type") == MONTHLY)
        & F.isnotnull("amount")
        & F.isnotnull("registration")
    )
    return payments.groupBy("registration", "period").agg(sum_or_zero().alias("pay"))


def find_pay_outliers(
    feed: DataFrame,
    earnings: DataFrame,
    factor: int = 3,
    months: int = 12,
    min_months: int = 3,
) -> DataFrame:
    """Registrations whose pay in the feed's latest month is off by more than ``factor`` from their recent median."""
    period = F.col("period")
    current = aggregate_monthly_pay(
        feed.where(period == latest_period(feed))
    ).selectExpr("registration", "pay AS feed_pay")
    recent = aggregate_monthly_pay(
        earnings.where(
            (period >= latest_period(feed, -months)) & (period < latest_period(feed))
        )
    )
    # collect_list is bounded here: each registration has at most one value per month.
    history = (
        recent.groupBy("registration")
        .agg(F.sort_array(F.collect_list("pay")).alias("pays"))
        .selectExpr(
            "registration",
            "pays[(size(pays) - 1) div 2] AS usual_pay",
            "size(pays) AS history_months",
        )
    )
    pay = F.col("feed_pay")
    median = F.col("usual_pay")
    return (
        current.join(
            history.where((F.col("history_months") >= min_months) & (median > 0)),
            "registration",
        )
        .withColumn(
            "direction",
            first_matching_label(
                {"high": pay > median * factor, "low": pay * factor < median}
            ),
        )
        .where(F.isnotnull("direction"))
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the production extract into accepted and quarantined rows, and return the latter with their reasons."""
    sandbox = create_sandbox(spark, data_dir)
    quarantine = sandbox.table("feed_quarantine")
    split_feed(
        *read_tables(spark, data_dir, "payroll_feed", "employees"),
        sandbox.table("feed_accepted"),
        quarantine
    )
    return quarantine.read()


def import_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's new rows, unchanged rows, and corrections that the import would skip."""
    return classify_feed(*read_tables(spark, data_dir, "payroll_feed", "earnings"))


def feed_pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly pay outliers in the extract relative to each employee's recent pay."""
    return find_pay_outliers(*read_tables(spark, data_dir, "payroll_feed", "earnings"))

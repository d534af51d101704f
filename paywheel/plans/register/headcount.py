"""Headcount over time, derived from the register's hire and termination dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.operators.relational import union_all
from paywheel.storage.warehouse import read_tables


def compute_headcounts(employees: DataFrame, earnings: DataFrame) -> DataFrame:
    """Compute hires, exits and closing headcount per entity for every month from the first to the last one loaded.

    Each record yields a hire event and an optional exit event rather than a row per month employed. The running sum
    then processes one row per month, regardless of entity size.
    """
    valid_records = employees.where(
        "hire_date IS NOT NULL AND (termination_date IS NULL OR termination_date >= hire_date)"
    )
    events = valid_records.selectExpr(
        "entity_code",
        "stack(2, 'hire', hire_date, 'exit', termination_date) AS (event, day)",
    ).withColumn("period", F.trunc("day", "month"))
    loaded_months = earnings.selectExpr(
        "sequence(min(period), max(period), INTERVAL 1 MONTH)"
    ).scalar()
    date_spine = (
        employees.select("entity_code")
        .distinct()
        .withColumn("months", loaded_months)
        .selectExpr("entity_code", "'report' AS event", "explode(months) AS period")
    )
    event = F.col("event")
    monthly_counts = (
        union_all([events, date_spine])
        .groupBy("entity_code", "period")
        .agg(
            F.count_if(event == "hire").alias("hires"),
            F.count_if(event == "exit").alias("exits"),
            F.bool_or(event == "report").alias("reported"),
        )
        .where(F.isnotnull("period"))
    )
    headcount = F.sum(F.col("hires") - F.col("exits")).over(
        Window.partitionBy("entity_code").orderBy("period")
    )
    return (
        monthly_counts.withColumn("headcount", headcount)
        .where("reported")
        .drop("reported")
    )


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's hires, exits and headcount for every loaded month."""
    return compute_headcounts(*read_tables(spark, data_dir, "employees", "earnings"))

"""Streaming jobs that maintain control totals, alerts and run sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywheel.functions.money import sum_or_zero
from paywheel.operators.joins import filter_to_key_range, mark_present, semi_join
from paywheel.schemas import EARNING_ID, MONTHLY
from paywheel.storage.table import Table, WriteId
from paywheel.storage.warehouse import read_tables, create_sandbox
from paywheel.streaming.replay import replay
from paywheel.streaming.runner import StreamRunner

# Number of salt buckets for each registration's payments. It must not change for the lifetime of a checkpoint.
ALERT_SALTS = 16
SESSION_GAP = timedelta(minutes=30)


def start_feed_totals(
    runner: StreamRunner, feed: DataFrame, totals: Table
) -> StreamingQuery:
    """Maintain running control totals per entity, month and payroll type in ``totals``."""
    running_totals_df = feed.groupBy("entity_code", "period", "payroll_type").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(EARNING_ID)).alias("null_ids"),
        F.count_if(F.isnull("amount")).alias("null_amounts"),
        sum_or_zero().alias("total_amount"),
        F.max(EARNING_ID).alias("max_id"),
    )
    totals.create_if_missing(running_totals_df.schema)
    return runner.start(running_totals_df, totals.replace, "complete")


def start_separation_alerts(
    runner: StreamRunner,
    feed: DataFrame,
    status: DataFrame,
    alerts: Table,
    salts: int = ALERT_SALTS,
) -> StreamingQuery:
    """Append an alert for each pair of a monthly payment and a separation dated before its month, in any arrival order.

    Both sides are deduplicated before the join to prevent duplicate alerts. Adaptive execution cannot split skewed
    partitions in a stateful join, so payments are salted and the far fewer separations are replicated for every salt.
    """
    payments_df = (
        feed.where((F.col("payroll_type") == MONTHLY) & (F.col("amount") > 0))
        .where("earning_id IS NOT NULL AND registration IS NOT NULL")
        .select(EARNING_ID, "registration", "period", "amount")
        .dropDuplicates()
        .withColumn("salt", F.pmod(F.hash(EARNING_ID, "period", "amount"), salts))
    )
    separations_df = (
        status.where("registration IS NOT NULL AND separation_date IS NOT NULL")
        .select("registration", "separation_date")
        .dropDuplicates()
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    alerts_df = (
        payments_df.join(separations_df, ["registration", "salt"])
        .where("separation_date < period")
        .select(EARNING_ID, "registration", "period", "amount", "separation_date")
    )
    alerts.create_if_missing(alerts_df.schema)
    return runner.start(alerts_df, alerts.append)


def merge_sessions(sittings: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions of the same run that overlap or are at most ``max_gap`` apart.

    Sessions that start in the same time bucket of that length always merge. They are pre-aggregated before the
    shuffle, so the window processes one row per bucket regardless of how many entries a run has.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_failed").alias("n_failed"),
    ]
    start_seconds = F.expr("bigint(started_at - TIMESTAMP_NTZ '0001-01-01 00:00:00')")
    buckets_df = sittings.groupBy(
        "run_id", F.floor(start_seconds / int(max_gap.total_seconds()))
    ).agg(*aggregations)
    run_window = Window.partitionBy("run_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "resumes", F.col("started_at") > max_previous_end + F.lit(max_gap)
        )
        .withColumn("sitting", F.count_if("resumes").over(run_window))
        .groupBy("run_id", "sitting")
        .agg(*aggregations)
        .drop("sitting")
    )


def start_run_sessions(
    runner: StreamRunner, run_log: DataFrame, sittings: Table
) -> StreamingQuery:
    """Sessionize ``run_log`` into ``sittings``. Each entry starts as its own session and is merged within its run.

    Sessions are range-partitioned by run, and each batch rewrites only the files that contain one of its runs.
    """
    entries_df = (
        run_log.select("entry_id", "run_id", "logged_at", "outcome")
        .dropDuplicates(["entry_id"])
        .selectExpr(
            "run_id",
            "logged_at AS started_at",
            "logged_at AS ended_at",
            "1L AS n_entries",
            "bigint(outcome = 'failed') AS n_failed",
        )
    )
    sittings.create_if_missing(entries_df.schema)

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        def filter_to_affected_runs(existing_df: DataFrame) -> DataFrame:
            return semi_join(
                filter_to_key_range(existing_df, batch_df, "run_id"), batch_df, "run_id"
            )

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            existing_df = mark_present(existing_df, batch_df, "run_id", "touched")
            merged_df = merge_sessions(
                existing_df.where("touched").drop("touched").unionByName(batch_df)
            )
            return (
                existing_df.where("NOT touched")
                .drop("touched")
                .unionByName(merged_df)
                .repartitionByRange("run_id")
            )

        sittings.rewrite(filter_to_affected_runs, merge_batch, write_id)

    return runner.start(entries_df, write_batch)


def stream_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the production extract and return the final control totals."""
    totals = create_sandbox(spark, data_dir).table("feed_totals")
    replay(
        partial(start_feed_totals, totals=totals),
        *read_tables(spark, data_dir, "payroll_feed")
    )
    return totals.read()


def stream_paid_after_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the extract and status streams, and return the payments for months after a separation."""
    alerts = create_sandbox(spark, data_dir).table("separation_alerts")
    tables = read_tables(spark, data_dir, "payroll_feed", "employment_status")
    replay(partial(start_separation_alerts, alerts=alerts), *tables)
    return alerts.read()


def stream_run_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and sessionize each run's entries to show where cycles stalled and resumed."""
    sessions = create_sandbox(spark, data_dir).table("run_sittings")
    replay(
        partial(start_run_sessions, sittings=sessions),
        *read_tables(spark, data_dir, "run_log")
    )
    return sessions.read()

"""Streaming jobs for the backup, import and termination sync."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywheel.functions.rules import first_matching_label
from paywheel.operators.columns import require_same_columns
from paywheel.operators.joins import filter_to_key_range, find_missing_rows
from paywheel.operators.updates import AFFECTED
from paywheel.plans.imports.load import flag_known_ids
from paywheel.plans.register.records import get_latest_separations
from paywheel.plans.register.terminations import with_separations
from paywheel.schemas import EARNING_ID, PAYROLL_TYPES
from paywheel.sources.extracts import PRODUCTION, Extracts
from paywheel.storage.table import Table, WriteId
from paywheel.storage.warehouse import read_table, create_sandbox
from paywheel.streaming.replay import replay
from paywheel.streaming.runner import StreamRunner


def start_backup(
    runner: StreamRunner, earnings: DataFrame, backup: Table
) -> StreamingQuery:
    """Append each incoming row whose id is non-null and was missing from ``backup`` when the stream first started.

    Comparing against that fixed snapshot is stateless, and copies all rows of a new id even if they span batches.
    """
    snapshot_df = runner.at_first_start(backup)

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        backup.append(
            find_missing_rows(
                batch_df,
                filter_to_key_range(snapshot_df, batch_df, EARNING_ID),
                EARNING_ID,
            ),
            write_id,
        )

    return runner.start(
        earnings.where(F.isnotnull(EARNING_ID)), write_batch, stateful=False
    )


def start_import(
    runner: StreamRunner,
    feed: DataFrame,
    earnings: Table,
    quarantine: Table,
    outcomes: Table,
) -> StreamingQuery:
    """Deduplicate ``feed`` and record each row in ``outcomes`` as ``rejected``, ``known`` or ``loaded``.

    Rejected rows are appended to ``quarantine`` and loaded rows to ``earnings``.
    """
    schema = earnings.current().schema
    require_same_columns(feed.schema, schema)
    snapshot_df = runner.at_first_start(earnings)
    reject_rules = {
        "null_id": F.isnull(EARNING_ID),
        "unknown_type": ~F.col("payroll_type").isin(*PAYROLL_TYPES),
    }
    outcome = first_matching_label(
        {
            "rejected": F.isnotnull(first_matching_label(reject_rules)),
            "known": F.col("known"),
        },
        otherwise="loaded",
    )
    outcomes.create_if_missing(snapshot_df.withColumn("outcome", F.lit("")).schema)

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        outcomes_version = outcomes.append(
            flag_known_ids(batch_df, snapshot_df).select(*schema.names, outcome),
            write_id,
        )
        classified_df = outcomes.read(outcomes_version, outcomes_version.added)
        rejected_df = classified_df.where("outcome = 'rejected'").select(
            *schema.names, first_matching_label(reject_rules).alias("reason")
        )
        quarantine.append(rejected_df, write_id)
        earnings.append(
            classified_df.where("outcome = 'loaded'").drop("outcome"), write_id
        )

    return runner.start(feed.toDF(*schema.names).dropDuplicates(), write_batch)


def start_terminations(
    runner: StreamRunner, status: DataFrame, register: Table
) -> StreamingQuery:
    """Set active employees' termination dates to their latest separation date received so far, or null if none.

    Each batch rewrites only the register files in which a date changes.
    """

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        def find_changed_rows(employees_df: DataFrame) -> DataFrame:
            synced_df = with_separations(
                employees_df.withColumn("stored_date", F.col("termination_date")),
                batch_df,
            )
            return synced_df.where(~F.equal_null("termination_date", "stored_date"))

        register.rewrite(
            find_changed_rows,
            lambda df: with_separations(df, batch_df).drop(AFFECTED),
            write_id,
        )

    return runner.start(
        get_latest_separations(status.where(F.isnotnull("registration"))),
        write_batch,
        "update",
    )


def stream_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream earnings into a sandbox clone of the backup table and return its rows."""
    backup = create_sandbox(spark, data_dir, "earnings_backup").table("earnings_backup")
    replay(
        partial(start_backup, backup=backup),
        read_table(spark, data_dir, "earnings"),
        in_order_of=EARNING_ID,
    )
    return backup.read()


def stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the production extract into a sandbox clone of earnings and return each distinct row's outcome."""
    sandbox = create_sandbox(spark, data_dir, "earnings")
    earnings = sandbox.table("earnings")
    outcomes = sandbox.table("import_outcomes")
    feed = Extracts.in_folder(spark, data_dir).fetch_checked(
        PRODUCTION, earnings.current().schema
    )
    replay(
        partial(
            start_import,
            earnings=earnings,
            quarantine=sandbox.table("import_rejects"),
            outcomes=outcomes,
        ),
        feed,
    )
    return outcomes.read()


def stream_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status view into a sandbox clone of the register and return its termination dates."""
    register = create_sandbox(spark, data_dir, "employees").table("employees")
    replay(
        partial(start_terminations, register=register),
        read_table(spark, data_dir, "employment_status"),
    )
    return register.read().select(
        "employee_id", "registration", "active", "termination_date"
    )

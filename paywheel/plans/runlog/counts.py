"""Parse and reconcile the row counts that operators pasted from the console after each write."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.operators.ordered import MAX, OrderedGroups
from paywheel.schemas import BACKUP_STEP, IMPORT_STEPS, SYNC_STEP
from paywheel.storage.warehouse import read_tables

# Matches the console's "rows affected" message in English or Portuguese.
ROW_COUNT_PATTERN = (
    r"\(([0-9]{1,18}) (?:row affected|rows affected|linha afetada|linhas afetadas)\)"
)
WRITE_STEPS = (BACKUP_STEP, *IMPORT_STEPS.values(), SYNC_STEP)


def extract_row_count(message: Column | str) -> Column:
    """Return the first row count reported in a message, or null if there is none."""
    return F.nullif(F.regexp_extract(message, ROW_COUNT_PATTERN, 1), F.lit("")).cast(
        "bigint"
    )


def get_successful_writes(run_log: DataFrame) -> DataFrame:
    """Return deduplicated log entries for successful write steps, replacing each message with its parsed row count."""
    return (
        run_log.where((F.col("outcome") == "ok") & F.col("step").isin(*WRITE_STEPS))
        .withColumn("rows_affected", extract_row_count("message"))
        .select(
            "entry_id", "entity_code", "period", "step", "logged_at", "rows_affected"
        )
        .distinct()
    )


def get_counts_with_previous(run_log: DataFrame) -> DataFrame:
    """Return each write's row count with the previous non-null count for the same entity and step."""
    sort_keys = ["logged_at", "entry_id"]
    non_null_count = F.when(
        F.isnotnull("rows_affected"), F.struct(*sort_keys, "rows_affected")
    )
    return (
        OrderedGroups.of(
            get_successful_writes(run_log), ["entity_code", "step"], sort_keys
        )
        .before("previous", MAX, non_null_count)
        .rows()
        .selectExpr(
            "* EXCEPT (logged_at, previous)", "previous.rows_affected AS previous_rows"
        )
    )


def reconcile_row_counts(run_log: DataFrame, earnings: DataFrame) -> DataFrame:
    """Compare logged import counts with the row counts in ``earnings`` per entity, period and payroll type."""
    load_keys = ["entity_code", "period", "payroll_type"]
    payroll_type_by_step = F.map_from_arrays(
        F.lit(list(IMPORT_STEPS.values())), F.lit(list(IMPORT_STEPS))
    )
    logged_counts = (
        get_successful_writes(run_log.where(F.col("step").isin(*IMPORT_STEPS.values())))
        .withColumn("payroll_type", payroll_type_by_step[F.col("step")])
        .groupBy(*load_keys)
        .agg(
            F.try_sum("rows_affected").alias("logged_rows"),
            F.bool_or(F.isnull("rows_affected")).alias("unreadable"),
        )
    )
    stored_counts = earnings.groupBy(*load_keys).agg(F.count("*").alias("stored_rows"))
    status_rules = {
        "unlogged": F.isnull("unreadable"),
        "unreadable": F.col("unreadable"),
        "equal": F.col("logged_rows") == F.col("stored_rows"),
    }
    return (
        logged_counts.join(stored_counts, load_keys, "full")
        .fillna({"stored_rows": 0})
        .select(
            *load_keys,
            "logged_rows",
            "stored_rows",
            first_matching_label(status_rules, otherwise="different").alias("status")
        )
    )


def rows_affected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of logged row counts, each with the previous count for comparison."""
    return get_counts_with_previous(*read_tables(spark, data_dir, "run_log"))


def run_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts logged for past imports against the current earnings table."""
    return reconcile_row_counts(*read_tables(spark, data_dir, "run_log", "earnings"))

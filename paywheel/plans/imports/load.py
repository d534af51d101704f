"""Load a checked extract into earnings, skipping the ids that are already there."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import sum_or_zero
from paywheel.operators.columns import require_same_columns
from paywheel.operators.joins import (
    anti_join,
    filter_to_key_range,
    lookup_join,
    mark_present,
    semi_join,
)
from paywheel.operators.relational import union_all
from paywheel.plans.quarantine import quarantine_rows
from paywheel.schemas import (
    EARNING_ID,
    MONTHLY,
    PAYROLL_TYPES,
    SUPPLEMENTARY,
    THIRTEENTH,
)
from paywheel.sources.extracts import ACCEPTANCE, PRODUCTION, Extracts
from paywheel.storage.table import Table, Version, WriteId
from paywheel.storage.warehouse import create_sandbox


def flag_known_ids(df: DataFrame, earnings: DataFrame) -> DataFrame:
    """Add a ``known`` flag indicating whether the row's id exists in ``earnings``."""
    return mark_present(
        df,
        filter_to_key_range(earnings, df, EARNING_ID),
        EARNING_ID,
        "known",
        isolate=True,
    )


def find_existing_rows(feed: DataFrame, earnings: DataFrame) -> DataFrame:
    """Return the rows of ``earnings`` whose id also appears in ``feed``."""
    return semi_join(
        filter_to_key_range(earnings, feed, EARNING_ID), feed, EARNING_ID, isolate=True
    )


def find_loadable_rows(
    feed: DataFrame, earnings: DataFrame, *order_cols: str
) -> DataFrame:
    """Return the rows of ``feed`` that a sequence of imports would append, scanning ``earnings`` once.

    Imports are ordered by ``order_cols``, then by payroll type in cycle order.
    A new id is loaded by the first import that contains it and skipped by all later ones.
    """
    valid_rows = feed.where(
        F.isnotnull(EARNING_ID) & F.col("payroll_type").isin(*PAYROLL_TYPES)
    )
    load_order = F.struct(
        *order_cols,
        F.array_position(F.lit(list(PAYROLL_TYPES)), F.col("payroll_type")).alias(
            "step"
        ),
    )
    first_loads = valid_rows.groupBy(EARNING_ID).agg(
        F.min(load_order).alias("first_turn")
    )
    new_ids = anti_join(
        first_loads, filter_to_key_range(earnings, valid_rows, EARNING_ID), EARNING_ID
    )
    candidates = lookup_join(valid_rows, new_ids, EARNING_ID, "inner", isolate=True)
    return candidates.where(load_order <= F.col("first_turn")).select(*feed.columns)


def reject_null_ids(extract: DataFrame, rejects: Table) -> Version:
    """Quarantine rows with a null id, since they cannot be loaded idempotently."""
    return quarantine_rows(
        rejects,
        extract.where(F.isnull(EARNING_ID)).withColumn("reason", F.lit("null_id")),
    )


def append_new_ids(
    extract: DataFrame, earnings: Table, write_id: WriteId | None = None
) -> Version:
    """Append rows whose id is non-null and not yet in ``earnings``, without modifying or deduplicating them.

    Besides ``rows_affected``, the version's ``facts`` include ``extracted``, ``rejected`` and ``skipped`` row counts.
    """
    existing = earnings.read()
    require_same_columns(extract.schema, existing.schema)
    metrics = Observation()
    flagged = flag_known_ids(extract.toDF(*existing.columns), existing).observe(
        metrics,
        F.count("*").alias("extracted"),
        F.count_if(F.isnull(EARNING_ID)).alias("rejected"),
        F.count_if("known").alias("skipped"),
    )
    return earnings.append(
        flagged.where(F.isnotnull(EARNING_ID) & ~F.col("known")).drop("known"),
        write_id,
        metrics,
    )


def import_payroll(
    extracts: Extracts,
    environment: str,
    payroll_type: int,
    earnings: Table,
    rejects: Table,
) -> Version:
    """Load one payroll type from one environment. If its columns differ from the table's, nothing is written."""
    extract = extracts.fetch_checked(
        environment, earnings.current().schema, payroll_type
    )
    reject_null_ids(extract, rejects)
    return append_new_ids(extract, earnings)


def dry_run_imports(
    extracts: Extracts, environment: str, earnings_copy: Table
) -> DataFrame:
    """Run all three imports in cycle order and return the load metrics for each."""
    schema = earnings_copy.current().schema
    extract = extracts.fetch_checked(environment, schema, *PAYROLL_TYPES)
    reports = []
    for payroll_type in PAYROLL_TYPES:
        version = append_new_ids(
            extract.where(F.col("payroll_type") == payroll_type), earnings_copy
        )
        counts = {
            name: version.facts[name] for name in ("extracted", "rejected", "skipped")
        }
        reports.append(
            earnings_copy.read(version, version.added).agg(
                F.lit(payroll_type).alias("payroll_type"),
                *(
                    F.lit(count).cast("bigint").alias(name)
                    for name, count in counts.items()
                ),
                F.count("*").alias("loaded"),
                sum_or_zero().alias("loaded_amount"),
                earnings_copy.read(version)
                .agg(F.count("*"))
                .scalar()
                .alias("rows_after"),
            )
        )
    return union_all(reports)


def import_monthly(
    spark: SparkSession, data_dir: str, environment: str = PRODUCTION
) -> DataFrame:
    """Load the monthly payroll into a copy of earnings, and return the whole table."""
    return _import_into_copy(spark, data_dir, environment, MONTHLY)


def import_supplementary(
    spark: SparkSession, data_dir: str, environment: str = PRODUCTION
) -> DataFrame:
    """Load the supplementary payroll into a copy of earnings, and return the table's rows of that type."""
    return _import_into_copy(spark, data_dir, environment, SUPPLEMENTARY).where(
        F.col("payroll_type") == SUPPLEMENTARY
    )


def import_thirteenth(
    spark: SparkSession, data_dir: str, environment: str = PRODUCTION
) -> DataFrame:
    """Load the thirteenth salary into a copy of earnings, and return the table's rows of that type."""
    return _import_into_copy(spark, data_dir, environment, THIRTEENTH).where(
        F.col("payroll_type") == THIRTEENTH
    )


def acceptance_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three imports from the acceptance source against a copy of earnings."""
    earnings_copy = create_sandbox(spark, data_dir, "earnings").table("earnings")
    return dry_run_imports(
        Extracts.in_folder(spark, data_dir), ACCEPTANCE, earnings_copy
    )


def _import_into_copy(
    spark: SparkSession, data_dir: str, environment: str, payroll_type: int
) -> DataFrame:
    sandbox = create_sandbox(spark, data_dir, "earnings")
    earnings = sandbox.table("earnings")
    rejects = sandbox.table("import_rejects")
    import_payroll(
        Extracts.in_folder(spark, data_dir),
        environment,
        payroll_type,
        earnings,
        rejects,
    )
    return earnings.read()

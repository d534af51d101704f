"""Run the backup or the termination sync as a standalone job, outside a cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.plans.backup.incremental import back_up, report_lag
from paywheel.plans.register.terminations import apply_separations
from paywheel.schemas import SCHEMAS
from paywheel.sources.base import Source
from paywheel.storage.table import Table, Version


def run_backup(earnings: Table, backup: Table) -> DataFrame:
    """Back up ``earnings`` and report the pre-backup maximum keys, the rows copied and the final backup row count.

    ``earnings`` is not modified and may be an externally managed plain Parquet directory.
    """
    return _build_report(
        "backup",
        backup,
        back_up(earnings, backup, **report_lag(earnings, backup)),
        counted="*",
    )


def run_sync(register: Table, status_source: Source) -> DataFrame:
    """Sync termination dates from ``status_source``, then report counts of matched employees and non-null dates."""
    status_df = status_source.pin(
        status_source.read(register.spark, SCHEMAS["employment_status"])
    )
    return _build_report(
        "sync",
        register,
        apply_separations(register, status_df),
        counted="termination_date",
    )


def _build_report(
    command: str, target: Table, version: Version, counted: str
) -> DataFrame:
    metrics = {
        name: version.facts.get(name)
        for name in ("source_max", "backup_max", "rows_affected")
    }
    return target.read(version).agg(
        F.lit(command).alias("command"),
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        F.count(counted).alias("stored_after"),
    )

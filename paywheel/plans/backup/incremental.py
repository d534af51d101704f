"""Monthly incremental backup: copy the earnings rows whose key is missing from the backup."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.joins import not_in
from paywheel.operators.relational import max_keys
from paywheel.schemas import EARNING_ID
from paywheel.storage.files import fingerprint_files
from paywheel.storage.table import Part, Table, Version, WriteId
from paywheel.storage.warehouse import Warehouse, read_tables, create_sandbox

log = logging.getLogger(__name__)


def key_lag(source: DataFrame, backup: DataFrame, key: str = EARNING_ID) -> DataFrame:
    """Return the maximum key of each table and the difference between them.

    Keys are not contiguous, so ``key_gap`` is not a row count, and a gap of zero does not guarantee a complete backup.
    """
    max_keys_df = max_keys(key, source_max=source, backup_max=backup)
    return max_keys_df.withColumn("key_gap", F.col("source_max") - F.col("backup_max"))


def report_lag(
    source: Table, backup: Table, key: str = EARNING_ID
) -> dict[str, int | None]:
    """Log the maximum keys and return the ``key_lag`` result as a dict."""
    lag = (
        key_lag(
            source.read(source.content(backup.current().schema)), backup.read(), key
        )
        .first()
        .asDict()
    )
    log.info(
        "highest %s: %s in the table, %s in its backup",
        key,
        lag["source_max"],
        lag["backup_max"],
    )
    return lag


def compared_parts(backup: Version) -> list[str]:
    """Return the states of the source parts already processed as of this backup version."""
    return backup.facts.get("compared_parts", [])


def back_up(
    source: Table,
    backup: Table,
    key: str = EARNING_ID,
    write_id: WriteId | None = None,
    **facts: int | None,
) -> Version:
    """Append the ``source`` rows whose key is ``NOT IN`` ``backup``, across all periods.

    Only keys are compared, so later updates and deletes are not propagated. The backup's metadata tracks which source
    parts have been compared, so the next run reads only newly loaded data. An externally managed directory is
    rescanned if any of its files has changed, and any other change to the backup's rows triggers a full comparison.
    ``source`` may be a plain Parquet directory.
    """
    backup_version = backup.current()
    source_version = source.content(backup_version.schema)
    part_states = _snapshot_part_states(source.spark, source_version)
    pending_df = not_in(
        source.read(
            source_version, _find_uncompared_parts(part_states, backup_version)
        ),
        backup.read(backup_version),
        key,
    )
    new_version = backup.append(
        pending_df, write_id, compared_parts=list(part_states.values()), **facts
    )
    if (
        not new_version.rows_affected
        and not backup.read(backup_version).where(F.isnull(key)).isEmpty()
    ):
        log.warning(
            "%s holds a null %s, which keeps every row from being copied",
            backup.location,
            key,
        )
    return new_version


def backup_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the maximum keys of earnings and its backup to show whether the backup is behind."""
    return key_lag(*read_tables(spark, data_dir, "earnings", "earnings_backup"))


def pending_backup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earnings rows that the next backup would copy."""
    warehouse = Warehouse(spark, data_dir)
    source_version = warehouse.content("earnings")
    backup_version = warehouse.content("earnings_backup")
    parts = (
        _find_uncompared_parts(
            _snapshot_part_states(spark, source_version), backup_version
        )
        if compared_parts(backup_version)
        else source_version.parts
    )
    return not_in(
        warehouse.table("earnings").read(source_version, parts),
        warehouse.read("earnings_backup"),
        EARNING_ID,
    )


def incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental backup in a sandbox and return the updated backup table."""
    sandbox = create_sandbox(spark, data_dir, "earnings", "earnings_backup")
    earnings = sandbox.table("earnings")
    backup = sandbox.table("earnings_backup")
    return backup.read(back_up(earnings, backup, **report_lag(earnings, backup)))


def _snapshot_part_states(spark: SparkSession, source: Version) -> dict[Part, str]:
    """Map each part to an identifier of its current state. Call before reading so late-arriving files are not missed."""
    return {
        part: (
            f"{part.location}#{fingerprint_files(spark, part.location)}"
            if part.adopted
            else part.location
        )
        for part in source.parts
    }


def _find_uncompared_parts(part_states: dict[Part, str], backup: Version) -> list[Part]:
    compared_states = set(compared_parts(backup))
    return [part for part, state in part_states.items() if state not in compared_states]

"""Quarantine rows rejected by a load for manual review."""

from pyspark.sql import DataFrame

from paywheel.operators.joins import anti_join
from paywheel.storage.table import Table, Version


def quarantine_rows(quarantine: Table, rejected: DataFrame) -> Version:
    """Append ``rejected`` to ``quarantine``, skipping rows already quarantined by an earlier run."""
    latest_version = quarantine.latest()
    if latest_version and latest_version.parts:
        rejected = anti_join(
            rejected,
            quarantine.read(latest_version),
            rejected.columns,
            match_nulls=True,
            isolate=True,
        )
    return quarantine.append(rejected)

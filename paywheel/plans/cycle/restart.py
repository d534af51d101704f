"""Simulate failure recovery: interrupt a cycle mid-step, resume it, and summarize the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from paywheel.operators.relational import labelled_union
from paywheel.plans.control_totals import control_totals
from paywheel.plans.cycle.monthly import (
    CHANGED_TABLES,
    TRIAL_CYCLE,
    Cycle,
    Locations,
    run_cycle,
)
from paywheel.schemas import IMPORT_STEPS, MONTHLY
from paywheel.storage.warehouse import create_sandbox


def payroll_cycle_restart(
    spark: SparkSession, data_dir: str, stop_after: str = IMPORT_STEPS[MONTHLY]
) -> DataFrame:
    """Interrupt a sandbox cycle between a data commit and its audit entry, then resume it.

    Returns control totals for earnings and its backup.
    """
    sandbox = create_sandbox(spark, data_dir, *CHANGED_TABLES)
    for committed_step in Cycle(
        spark, Locations.of(sandbox, data_dir), TRIAL_CYCLE
    ).steps():
        if committed_step == stop_after:
            break
    run_cycle(spark, Locations.of(sandbox, data_dir), TRIAL_CYCLE)
    combined_df = labelled_union(
        "table_name",
        {name: sandbox.read(name) for name in ("earnings", "earnings_backup")},
    )
    return control_totals(combined_df, ["table_name", "period", "payroll_type"]).drop(
        "min_id", "max_id"
    )

"""Run a payroll cycle that can be resumed after an interruption at any point."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import TOTAL_TYPE, sum_or_null
from paywheel.plans.backup.incremental import back_up, report_lag
from paywheel.plans.imports.load import append_new_ids, reject_null_ids
from paywheel.plans.register.terminations import (
    apply_separations,
    get_matched_employees,
)
from paywheel.schemas import (
    BACKUP_STEP,
    IMPORT_STEPS,
    MONTHLY,
    SCHEMAS,
    SUPPLEMENTARY,
    SYNC_STEP,
    THIRTEENTH,
)
from paywheel.sources.base import Source, WarehouseSource
from paywheel.sources.extracts import PRODUCTION, Extracts
from paywheel.storage.table import Table, Version, WriteId
from paywheel.storage.warehouse import Warehouse, create_sandbox

log = logging.getLogger(__name__)

CHANGED_TABLES = ("earnings", "earnings_backup", "employees")
TRIAL_CYCLE = "trial"


class CycleSettingsChanged(ValueError):
    """A cycle is resumed with other settings than it was started with."""


@dataclass(frozen=True)
class Locations:
    """Input and output locations of a cycle. The per-entity audit log is written only if ``body_audit`` is set."""

    extracts: Extracts
    status: Source
    earnings: str
    backup: str
    employees: str
    rejects: str
    audit: str
    body_audit: str | None = None

    @classmethod
    def of(
        cls, warehouse: Warehouse, source_dir: str, by_body: bool = False
    ) -> "Locations":
        """Return the default locations in ``warehouse``, with the extracts and status view read from ``source_dir``."""
        return cls(
            extracts=Extracts.in_folder(warehouse.spark, source_dir),
            status=WarehouseSource(source_dir, "employment_status"),
            earnings=warehouse.location("earnings"),
            backup=warehouse.location("earnings_backup"),
            employees=warehouse.location("employees"),
            rejects=warehouse.location("import_rejects"),
            audit=warehouse.location("cycle_audit"),
            body_audit=warehouse.location("cycle_body_audit") if by_body else None,
        )


def run_cycle(
    spark: SparkSession,
    locations: Locations,
    cycle_id: str,
    environment: str = PRODUCTION,
    include_thirteenth: bool = False,
) -> DataFrame:
    """Run or resume the cycle ``cycle_id`` and return its audit log with one row per step."""
    cycle = Cycle(spark, locations, cycle_id)
    for step in cycle.steps(environment, include_thirteenth):
        log.info("cycle %s: %s is stored", cycle_id, step)
    return cycle.audit()


class Cycle:
    """Runs the steps of one cycle. All progress is persisted in the tables rather than in this object.

    Writes are idempotent: each uses a write id derived from the cycle id and step name, and tables skip write ids
    they have already committed. A step interrupted between its data commit and its audit entry therefore neither
    loads duplicates nor loses its row count, and a completed backup is not rerun over newly imported rows.
    """

    def __init__(self, spark: SparkSession, locations: Locations, cycle_id: str):
        self._spark = spark
        self._locations = locations
        self._cycle_id = cycle_id
        self._earnings = Table(spark, locations.earnings)
        self._audit = Table(spark, locations.audit)
        self._settings: dict[str, str | bool] = {}

    def steps(
        self, environment: str = PRODUCTION, include_thirteenth: bool = False
    ) -> Iterator[str]:
        """Run the pending steps in order, yielding each step name after its data commit and before its audit entry.

        A resumed cycle must use the same environment and thirteenth-salary flag. Otherwise it could mix two sources
        or run an import after the sync.
        """
        self._settings = {
            "environment": environment,
            "include_thirteenth": include_thirteenth,
        }
        first_audit_version = self._audit.find(self._write_id(BACKUP_STEP))
        if (
            first_audit_version
            and (
                original_settings := first_audit_version.facts.get(
                    "settings", self._settings
                )
            )
            != self._settings
        ):
            raise CycleSettingsChanged(
                f"cycle {self._cycle_id} was started with {original_settings}; keep that, or take a new id"
            )
        if not first_audit_version:
            backup = Table(self._spark, self._locations.backup)
            backup_fn = partial(
                back_up, self._earnings, backup, **report_lag(self._earnings, backup)
            )
            yield from self._appending_step(BACKUP_STEP, backup, backup_fn)
        yield from self._imports(environment, MONTHLY, SUPPLEMENTARY)
        if include_thirteenth:
            yield from self._imports(environment, THIRTEENTH)
        if not self._finished(SYNC_STEP):
            yield from self._sync()

    def audit(self) -> DataFrame:
        """Return the affected row count and the target table's post-write totals for each completed step."""
        return self._own_rows(self._audit)

    def transfers(self) -> DataFrame:
        """Return each completed step's row counts: fetched from the personnel system, affected, and stored afterwards.

        For the sync, ``stored_after`` counts non-null termination dates. The backup step fetches no rows.
        """
        audit_versions = {
            step: self._audit.find(self._write_id(step))
            for step in (*IMPORT_STEPS.values(), SYNC_STEP)
        }
        fetched_counts = [
            F.when(F.col("step") == step, version and version.facts.get("fetched"))
            for step, version in audit_versions.items()
        ]
        return self.audit().select(
            "step_no",
            "step",
            F.coalesce(*fetched_counts).cast("bigint").alias("remote_rows"),
            "rows_affected",
            F.coalesce("dated_after", "rows_after").alias("stored_after"),
        )

    def body_audit(self) -> DataFrame:
        """Return the affected row count and amount for each completed step and entity."""
        return self._own_rows(Table(self._spark, self._locations.body_audit))

    def _imports(self, environment: str, *payroll_types: int) -> Iterator[str]:
        """Validate the extracts of all pending ``payroll_types``, then load them sequentially."""
        pending_types = [
            payroll_type
            for payroll_type in payroll_types
            if not self._finished(IMPORT_STEPS[payroll_type])
        ]
        if not pending_types:
            return
        extract_df = self._locations.extracts.fetch_checked(
            environment, self._earnings.current().schema, *pending_types
        )
        reject_null_ids(extract_df, Table(self._spark, self._locations.rejects))
        for payroll_type in pending_types:
            load_fn = partial(
                append_new_ids,
                extract_df.where(F.col("payroll_type") == payroll_type),
                self._earnings,
            )
            yield from self._appending_step(
                IMPORT_STEPS[payroll_type], self._earnings, load_fn
            )

    def _appending_step(
        self, step: str, target: Table, append_fn: Callable[..., Version]
    ) -> Iterator[str]:
        version = append_fn(write_id=self._write_id(step))
        yield step
        totals_df = target.read(version).agg(
            F.count("*").alias("rows_after"),
            sum_or_null().alias("amount_after"),
            F.lit(None).cast("bigint").alias("dated_after"),
        )
        self._record(
            step,
            version,
            totals_df,
            target.read(version, version.added),
            version.facts.get("extracted"),
        )

    def _sync(self) -> Iterator[str]:
        register = Table(self._spark, self._locations.employees)
        status_source = self._locations.status
        status_df = status_source.pin(
            status_source.read(self._spark, SCHEMAS["employment_status"])
        )
        version = apply_separations(register, status_df, self._write_id(SYNC_STEP))
        yield SYNC_STEP
        employees = register.read(version)
        null_amount = F.lit(None).cast(TOTAL_TYPE)
        totals_df = employees.agg(
            F.count("*").alias("rows_after"),
            null_amount.alias("amount_after"),
            F.count("termination_date").alias("dated_after"),
        )
        matched_df = get_matched_employees(employees, status_df)
        self._record(
            SYNC_STEP,
            version,
            totals_df,
            matched_df.withColumn("amount", null_amount),
            status_df.count(),
        )

    def _record(
        self,
        step: str,
        version: Version,
        totals_df: DataFrame,
        affected_df: DataFrame,
        fetched_count: int | None,
    ) -> None:
        cycle_id_col = F.lit(self._cycle_id).alias("cycle_id")
        step_col = F.lit(step).alias("step")
        if self._locations.body_audit:
            entity_totals_df = affected_df.groupBy(
                cycle_id_col, step_col, "entity_code"
            ).agg(F.count("*").alias("rows_affected"), sum_or_null().alias("amount"))
            Table(self._spark, self._locations.body_audit).append(
                entity_totals_df, self._write_id(step)
            )
        step_no = 1 + sum(
            map(self._finished, (BACKUP_STEP, *IMPORT_STEPS.values(), SYNC_STEP))
        )
        rows_affected = (
            F.lit(version.rows_affected).cast("bigint").alias("rows_affected")
        )
        audit_entry_df = totals_df.select(
            cycle_id_col, F.lit(step_no).alias("step_no"), step_col, rows_affected, "*"
        )
        self._audit.append(
            audit_entry_df,
            self._write_id(step),
            settings=self._settings,
            fetched=fetched_count,
        )

    def _finished(self, step: str) -> bool:
        return self._audit.find(self._write_id(step)) is not None

    def _write_id(self, step: str) -> WriteId:
        return WriteId(f"cycle {self._cycle_id}: {step}")

    def _own_rows(self, audit_table: Table) -> DataFrame:
        return (
            audit_table.read()
            .where(F.col("cycle_id") == self._cycle_id)
            .drop("cycle_id")
        )


def payroll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a regular monthly cycle (backup, two imports and sync) in a sandbox and return the audit log."""
    return run_cycle(
        spark,
        Locations.of(create_sandbox(spark, data_dir, *CHANGED_TABLES), data_dir),
        TRIAL_CYCLE,
    )


def payroll_cycle_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cycle including the thirteenth salary in a sandbox and return the per-entity audit log."""
    locations = Locations.of(
        create_sandbox(spark, data_dir, *CHANGED_TABLES), data_dir, by_body=True
    )
    run_cycle(spark, locations, TRIAL_CYCLE, include_thirteenth=True)
    return Cycle(spark, locations, TRIAL_CYCLE).body_audit()

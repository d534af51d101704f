from dataclasses import replace

import pytest

from paywheel import jobs
from paywheel.operators.columns import ColumnMismatch
from paywheel.plans.cycle.backlog import catch_up
from paywheel.plans.cycle.monthly import (
    CHANGED_TABLES,
    Cycle,
    CycleSettingsChanged,
    Locations,
    run_cycle,
)
from paywheel.sources.base import FileSource
from paywheel.sources.extracts import ACCEPTANCE, PRODUCTION, Extracts
from paywheel.storage.warehouse import create_sandbox
from tests.messy_tables import generate_messy_tables
from tests.support import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    Employee,
    Payment,
    as_multiset,
    collect_sorted_column,
    run_with_a_crash_after_each_write,
)

FEED = [
    Payment(2),
    Payment(3, period=OCTOBER, payroll_type=1),
    Payment(3),
    Payment(4, payroll_type=1),
    Payment(4, payroll_type=2),
    Payment(5, period=DECEMBER, payroll_type=1),
    Payment(6, period=DECEMBER, payroll_type=9),
    Payment(None),
]
YEAR_END_AUDIT = [
    (1, "backup", 1, 2, 200, None),
    (2, "import_monthly", 1, 3, 300, None),
    (3, "import_supplementary", 1, 4, 400, None),
    (4, "import_thirteenth", 1, 5, 500, None),
    (5, "sync_terminations", 1, 2, None, 1),
]


@pytest.fixture
def data_dir(data_dir_with):
    return data_dir_with(
        earnings=[Payment(1), Payment(2)],
        earnings_backup=[Payment(1)],
        payroll_feed=FEED,
        payroll_feed_acceptance=[Payment(77)],
        employees=[Employee(1, "A"), Employee(2, "B")],
        employment_status=[("A", DECEMBER, None)],
    )


@pytest.fixture
def copies(spark, data_dir):
    return create_sandbox(spark, data_dir, *CHANGED_TABLES)


def ids(warehouse, table_name):
    return collect_sorted_column(warehouse.read(table_name), "earning_id")


def test_cycle_recovers_from_crash_after_each_write(
    spark, data_dir, copies, monkeypatch
):
    locations = Locations.of(copies, data_dir, by_body=True)
    audit_df = run_with_a_crash_after_each_write(
        monkeypatch, lambda: run_cycle(spark, locations, "dec", PRODUCTION, True)
    )
    assert as_multiset(audit_df) == as_multiset(YEAR_END_AUDIT)
    assert as_multiset(Cycle(spark, locations, "dec").body_audit()) == as_multiset(
        [
            (step, "CITY", 1, amount and 100)
            for _, step, _, _, amount, _ in YEAR_END_AUDIT
        ]
    )
    assert ids(copies, "earnings") == [1, 2, 3, 4, 5]
    assert ids(copies, "earnings_backup") == [1, 2]
    assert ids(copies, "import_rejects") == [None]
    assert as_multiset(copies.read("employees")) == as_multiset(
        [Employee(1, "A", termination_date=DECEMBER), Employee(2, "B")]
    )


def test_cycle_is_idempotent_and_next_cycle_backs_up_its_imports(
    spark, data_dir, copies
):
    locations = Locations.of(copies, data_dir)
    assert as_multiset(run_cycle(spark, locations, "dec")) == as_multiset(
        run_cycle(spark, locations, "dec")
    )
    assert (ids(copies, "earnings"), ids(copies, "earnings_backup")) == (
        [1, 2, 3, 4],
        [1, 2],
    )
    next_audit_df = run_cycle(spark, locations, "jan", ACCEPTANCE).orderBy("step_no")
    assert [row.rows_affected for row in next_audit_df.collect()] == [2, 1, 0, 1]
    assert (ids(copies, "earnings"), ids(copies, "earnings_backup")) == (
        [1, 2, 3, 4, 77],
        [1, 2, 3, 4],
    )


def test_cycle_cannot_resume_with_different_settings(spark, data_dir, copies):
    locations = Locations.of(copies, data_dir)
    original_audit = as_multiset(run_cycle(spark, locations, "dec"))
    for environment, include_thirteenth in [(PRODUCTION, True), (ACCEPTANCE, False)]:
        with pytest.raises(CycleSettingsChanged):
            run_cycle(spark, locations, "dec", environment, include_thirteenth)
    assert as_multiset(Cycle(spark, locations, "dec").audit()) == original_audit


def test_preview_matches_actual_cycle_row_counts(spark, data_dir, data_dir_with):
    assert as_multiset(jobs.payroll_cycle_preview(spark, data_dir)) == as_multiset(
        [entry[1:3] for entry in YEAR_END_AUDIT]
    )
    messy_dir = data_dir_with(**generate_messy_tables(seed=4))
    audit_df = run_cycle(
        spark,
        Locations.of(create_sandbox(spark, messy_dir, *CHANGED_TABLES), messy_dir),
        "dec",
        PRODUCTION,
        True,
    )
    assert as_multiset(jobs.payroll_cycle_preview(spark, messy_dir)) == as_multiset(
        audit_df.select("step", "rows_affected")
    )


def test_schema_drift_aborts_cycle_after_backup(spark, data_dir, copies):
    drifted_extracts = Extracts(
        spark, {PRODUCTION: FileSource(f"{data_dir}/employees.parquet")}
    )
    with pytest.raises(ColumnMismatch):
        run_cycle(
            spark,
            replace(Locations.of(copies, data_dir), extracts=drifted_extracts),
            "dec",
        )
    assert collect_sorted_column(copies.read("cycle_audit"), "step") == ["backup"]
    assert (
        copies.table("earnings").current().number
        == copies.table("employees").current().number
        == 1
    )


def test_catch_up_recovers_from_crash_after_each_write(
    spark, data_dir, copies, monkeypatch
):
    extracts = Extracts.in_folder(spark, data_dir)
    audit_df = run_with_a_crash_after_each_write(
        monkeypatch, lambda: catch_up(copies, extracts, "backlog")
    )
    assert as_multiset(audit_df) == as_multiset(
        [
            (OCTOBER, 1, 0, 0, 1, 3, 2),
            (NOVEMBER, 1, 0, 1, 0, 4, 3),
            (DECEMBER, 1, 0, 0, 1, 5, 4),
        ]
    )
    assert (ids(copies, "earnings"), ids(copies, "earnings_backup")) == (
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4],
    )
    assert ids(copies, "import_rejects") == [None]

"""Tests for the run history reports using hand-written log entries."""

from datetime import datetime

from paywheel import jobs
from tests.support import NOVEMBER, Payment, as_multiset

STEPS = "backup check_monthly check_supplementary import_monthly import_supplementary sync_terminations".split()


def timestamp_at(minute):
    return datetime(2024, 12, 2, 9, minute)


def make_log_entry(entry_id, step, message, outcome="ok", body="CITY"):
    return (entry_id, 1, body, NOVEMBER, step, timestamp_at(entry_id), outcome, message)


def test_history_pairs_each_row_count_with_previous_parseable_count(
    spark, data_dir_with
):
    log = [
        *[make_log_entry(1, "backup", "(1 row affected)")] * 2,
        make_log_entry(2, "backup", "(9 rows affected)", "failed"),
        make_log_entry(3, "backup", "(9 Rows affected)"),
        make_log_entry(4, "backup", "done\n(12 linhas afetadas)\n(3 rows affected)"),
        make_log_entry(5, "check_monthly", "(6 rows affected)"),
        make_log_entry(6, "backup", "(7 rows affected)", body="TOWN"),
    ]
    history_df = jobs.rows_affected_history(spark, data_dir_with(run_log=log[::-1]))
    expected = [(1, 1, None), (3, None, 1), (4, 12, 1), (6, 7, None)]
    assert as_multiset(
        history_df.select("entry_id", "rows_affected", "previous_rows")
    ) == as_multiset(expected)


def test_audit_detects_each_step_order_violation(spark, data_dir_with):
    runs = [
        STEPS,
        [*STEPS[1:5], "backup", STEPS[5]],
        STEPS[:2] + STEPS[3:],
        STEPS[5:] + STEPS[:5],
        STEPS[:5],
    ]
    log = [
        (
            10 * run_id + minute,
            run_id,
            "CITY",
            NOVEMBER,
            step,
            timestamp_at(minute),
            "ok",
            None,
        )
        for run_id, steps in enumerate(runs)
        for minute, step in enumerate(steps)
    ]
    findings = enumerate(
        ["no_backup_first", "unchecked_import", "early_sync", "unfinished"], 1
    )
    assert as_multiset(
        jobs.run_order_audit(spark, data_dir_with(run_log=log))
    ) == as_multiset([(*finding, timestamp_at(0)) for finding in findings])


def test_reconciles_logged_counts_with_stored_rows(spark, data_dir_with):
    log = [
        *[make_log_entry(1, "import_monthly", "(1 row affected)")] * 2,
        make_log_entry(2, "import_monthly", "(1 linha afetada)"),
        make_log_entry(3, "import_thirteenth", "(5 rows affected)"),
        make_log_entry(4, "import_supplementary", None),
    ]
    earnings = [
        Payment(1),
        Payment(None),
        Payment(2, payroll_type=2),
        Payment(3, entity_code="TOWN"),
    ]
    report_df = jobs.run_count_reconciliation(
        spark, data_dir_with(run_log=log, earnings=earnings)
    )
    assert as_multiset(report_df.drop("period")) == as_multiset(
        [
            ("CITY", 0, 2, 2, "equal"),
            ("CITY", 1, 5, 0, "different"),
            ("CITY", 2, None, 1, "unreadable"),
            ("TOWN", 0, None, 1, "unlogged"),
        ]
    )

"""Tests for the streaming jobs with worst-case micro-batch boundaries and mid-batch crashes."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from paywheel.operators.columns import ColumnMismatch
from paywheel.schemas import SCHEMAS
from paywheel.session import override_settings
from paywheel.sources.inbox import watch_inbox
from paywheel.streaming.loads import start_backup, start_import, start_terminations
from paywheel.streaming.monitors import (
    merge_sessions,
    start_feed_totals,
    start_run_sessions,
    start_separation_alerts,
)
from paywheel.streaming.replay import replay
from paywheel.streaming.runner import StreamRunner
from tests.support import (
    NOVEMBER,
    OCTOBER,
    Employee,
    Payment,
    as_multiset,
    collect_sorted_column,
    make_df,
    run_with_a_crash_after_each_write,
)


class StreamHarness:
    """Provide an inbox directory per input table and restart a streaming job from its checkpoint on every run."""

    def __init__(self, spark, base_dir, start_query, *table_names):
        self._spark = spark
        self._folder = base_dir
        self._start = start_query
        self._streams = [
            watch_inbox(spark, str(base_dir / name), SCHEMAS[name])
            for name in table_names
        ]

    def deliver(self, **tables):
        for name, rows in tables.items():
            make_df(self._spark, name, rows).write.mode("append").parquet(
                str(self._folder / name)
            )
        return self

    def run(self):
        self._start(
            StreamRunner(self._spark, str(self._folder / "checkpoint")), *self._streams
        ).awaitTermination()


def test_backup_does_not_deduplicate_new_ids_across_batches(
    spark, tmp_path, table_with, monkeypatch
):
    backup = table_with("earnings_backup", [Payment(1), Payment(None)])
    harness = StreamHarness(
        spark, tmp_path, partial(start_backup, backup=backup), "earnings"
    )
    for _ in range(2):
        harness.deliver(earnings=[Payment(1), Payment(2), Payment(None)])
        run_with_a_crash_after_each_write(monkeypatch, harness.run)
    assert collect_sorted_column(backup.read(), "earning_id") == [None, 1, 2, 2]


def test_import_deduplicates_rows(spark, tmp_path, warehouse, table_with, monkeypatch):
    earnings = table_with("earnings", [Payment(1)])
    quarantine = warehouse.table("q")
    outcomes = warehouse.table("o")
    start_query = partial(
        start_import, earnings=earnings, quarantine=quarantine, outcomes=outcomes
    )
    harness = StreamHarness(spark, tmp_path, start_query, "payroll_feed")
    rows = [Payment(1), Payment(2), Payment(None)]
    run_with_a_crash_after_each_write(
        monkeypatch, harness.deliver(payroll_feed=rows).run
    )
    harness.deliver(
        payroll_feed=[*rows, Payment(2, amount=None), Payment(3, payroll_type=9)]
    ).run()
    assert as_multiset(earnings.read()) == as_multiset(
        [Payment(1), Payment(2), Payment(2, amount=None)]
    )
    assert collect_sorted_column(quarantine.read(), "reason") == [
        "null_id",
        "unknown_type",
    ]
    assert collect_sorted_column(outcomes.read(), "outcome") == [
        "known",
        "loaded",
        "loaded",
        "rejected",
        "rejected",
    ]


def test_import_fails_to_start_on_schema_mismatch(
    spark, tmp_path, warehouse, table_with
):
    earnings = table_with("earnings", [])
    start_query = partial(
        start_import,
        earnings=earnings,
        quarantine=warehouse.table("q"),
        outcomes=warehouse.table("o"),
    )
    with pytest.raises(ColumnMismatch):
        StreamHarness(spark, tmp_path, start_query, "run_log").run()


def test_termination_dates_are_current_after_each_batch(spark, tmp_path, table_with):
    employees = table_with(
        "employees",
        [Employee(1, "A", termination_date=date.max), Employee(2, "A", active=0)],
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(start_terminations, register=employees),
        "employment_status",
    )
    for batch_dates, expected in [
        ([None], None),
        ([NOVEMBER], NOVEMBER),
        ([OCTOBER, None], NOVEMBER),
    ]:
        harness.deliver(
            employment_status=[
                ("A", separation_date, None) for separation_date in batch_dates
            ]
        ).run()
        assert as_multiset(employees.read()) == as_multiset(
            [Employee(1, "A", termination_date=expected), Employee(2, "A", active=0)]
        )


def test_batch_rewrites_only_files_with_changed_termination_dates(
    spark, tmp_path, warehouse
):
    employees = warehouse.table("employees")
    for row in (
        Employee(1, "A"),
        Employee(2, "B", termination_date=OCTOBER),
        Employee(3, "C"),
    ):
        employees.append(make_df(spark, "employees", [row]))
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(start_terminations, register=employees),
        "employment_status",
    )
    harness.deliver(
        employment_status=[("A", OCTOBER, None), ("B", OCTOBER, None)]
    ).run()
    assert collect_sorted_column(
        employees.read(parts=employees.current().added), "employee_id"
    ) == [1]
    assert collect_sorted_column(employees.read(), "termination_date") == [
        None,
        OCTOBER,
        OCTOBER,
    ]


def test_batch_rewrites_only_session_files_for_affected_runs(
    spark, tmp_path, warehouse, monkeypatch
):
    sessions = warehouse.table("sittings")
    harness = StreamHarness(
        spark, tmp_path, partial(start_run_sessions, sittings=sessions), "run_log"
    )
    for entry_id, run_id in enumerate([1, 2, 1]):
        harness.deliver(
            run_log=[
                (
                    entry_id,
                    run_id,
                    "CITY",
                    NOVEMBER,
                    "backup",
                    datetime(2024, 12, 2),
                    "ok",
                    None,
                )
            ]
        )
        run_with_a_crash_after_each_write(monkeypatch, harness.run)
        assert collect_sorted_column(
            sessions.read(parts=sessions.current().added), "run_id"
        ) == [run_id]
    assert as_multiset(sessions.read().select("run_id", "n_entries")) == as_multiset(
        [(1, 2), (2, 1)]
    )


def test_replay_batches_rows_by_ascending_id_range(spark, table_with):
    backup = table_with("earnings_backup", [])
    earnings_df = make_df(
        spark, "earnings", [*map(Payment, (5, 1, 9, 3, 7, 2, 8, 4, 6, None))]
    )
    replay(partial(start_backup, backup=backup), earnings_df, in_order_of="earning_id")
    batches = [
        collect_sorted_column(backup.read(parts=version.added), "earning_id")
        for version in backup.history()
        if version.added
    ]
    assert batches == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]


def test_totals_are_current_after_each_batch(spark, tmp_path, warehouse, monkeypatch):
    totals = warehouse.table("totals")
    harness = StreamHarness(
        spark, tmp_path, partial(start_feed_totals, totals=totals), "payroll_feed"
    )
    run_with_a_crash_after_each_write(
        monkeypatch, harness.deliver(payroll_feed=[Payment(None, amount=None)]).run
    )
    assert as_multiset(totals.read()) == as_multiset(
        [("CITY", NOVEMBER, 0, 1, 1, 1, 0, None)]
    )
    harness.deliver(payroll_feed=[Payment(7), Payment(7)]).run()
    assert as_multiset(totals.read()) == as_multiset(
        [("CITY", NOVEMBER, 0, 3, 1, 1, 200, 7)]
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, warehouse):
    totals = warehouse.table("totals")
    inbox = str(tmp_path / "inbox")
    runner = StreamRunner(
        spark, str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    query = start_feed_totals(
        runner,
        watch_inbox(spark, inbox, SCHEMAS["payroll_feed"], max_batch_bytes=2**20),
        totals,
    )
    try:
        for expected_count in (1, 2):
            make_df(spark, "payroll_feed", [Payment(1)]).write.mode("append").parquet(
                inbox
            )
            query.processAllAvailable()
            assert totals.read().first().n_rows == expected_count
    finally:
        query.stop()


def test_alert_is_emitted_once_regardless_of_arrival_order(
    spark, tmp_path, warehouse, monkeypatch
):
    alerts = warehouse.table("alerts")
    start_query = partial(start_separation_alerts, alerts=alerts)
    harness = StreamHarness(
        spark, tmp_path, start_query, "payroll_feed", "employment_status"
    )
    payments = [Payment(1, "A"), Payment(2, "B")]
    separations = [("B", OCTOBER, None), ("A", OCTOBER, None)]
    harness.deliver(
        payroll_feed=payments[:1],
        employment_status=[separations[0], ("A", NOVEMBER, None)],
    ).run()
    assert alerts.read().isEmpty()
    harness.deliver(payroll_feed=payments, employment_status=separations)
    run_with_a_crash_after_each_write(monkeypatch, harness.run)
    assert as_multiset(alerts.read()) == as_multiset(
        [(1, "A", NOVEMBER, 100, OCTOBER), (2, "B", NOVEMBER, 100, OCTOBER)]
    )


def test_late_entry_merges_two_sessions(spark, tmp_path, warehouse):
    def timestamp_at(minutes):
        return datetime(2024, 12, 2, 9, 7) + timedelta(minutes=minutes)

    def make_log_entry(minutes, outcome="ok"):
        return (
            minutes,
            1,
            "CITY",
            NOVEMBER,
            "backup",
            timestamp_at(minutes),
            outcome,
            None,
        )

    sessions = warehouse.table("sittings")
    harness = StreamHarness(
        spark, tmp_path, partial(start_run_sessions, sittings=sessions), "run_log"
    )
    harness.deliver(
        run_log=[make_log_entry(0, "failed"), make_log_entry(60), make_log_entry(91)]
    ).run()
    assert collect_sorted_column(sessions.read(), "started_at") == [
        timestamp_at(0),
        timestamp_at(60),
        timestamp_at(91),
    ]
    harness.deliver(run_log=[make_log_entry(30), make_log_entry(0, "failed")]).run()
    assert as_multiset(sessions.read()) == as_multiset(
        [
            (1, timestamp_at(0), timestamp_at(60), 3, 1),
            (1, timestamp_at(91), timestamp_at(91), 1, 0),
        ]
    )


def test_merge_sessions_ignores_dst_gap_in_spark_time_zone(spark):
    timestamps = [datetime(2018, 11, 4, hour, 15) for hour in (0, 1)]
    schema = "run_id int, started_at timestamp_ntz, ended_at timestamp_ntz, n_entries bigint, n_failed bigint"
    entries_df = make_df(
        spark, schema, [(1, timestamp, timestamp, 1, 0) for timestamp in timestamps]
    )
    with override_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert (
            collect_sorted_column(merge_sessions(entries_df), "started_at")
            == timestamps
        )

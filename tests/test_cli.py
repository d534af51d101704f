import json
import os
from datetime import UTC, date, datetime

import pytest

from paywheel import jobs
from paywheel.cli import main
from paywheel.plans.imports.text_exports import HEADER
from tests.support import (
    DECEMBER,
    Employee,
    Payment,
    as_multiset,
    collect_sorted_column,
    make_df,
)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def connection(spark, database, tmp_path):
    """Create payroll and status tables in a personnel database and return its JDBC config file path."""
    make_df(
        spark, "earnings", [Payment(2), Payment(None), Payment(3, payroll_type=1)]
    ).write.jdbc(database, "payroll")
    make_df(spark, "employment_status", [("A", DECEMBER, None)]).write.jdbc(
        database, "status"
    )
    (tmp_path / "personnel.json").write_text(
        json.dumps({"url": database, "split_by": {"payroll": '"earning_id"'}})
    )
    return tmp_path / "personnel.json"


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == jobs.__all__
    assert all(line.endswith(".") for line in lines)


def test_run_command_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "anywhere", "no_such_job"])
    assert "invalid choice" in capsys.readouterr().err


def test_invalid_directories_exit_with_clear_error(warehouse, data_dir_with):
    source_dir = data_dir_with()
    with pytest.raises(SystemExit, match="no known table"):
        main(["init", warehouse.root, "--from", f"{source_dir}/typo"])
    with pytest.raises(SystemExit, match="no table at"):
        main(["cycle", warehouse.root, "--id", "november", "--deliveries", source_dir])
    main(["init", warehouse.root, "--from", source_dir])
    with pytest.raises(SystemExit, match="already there"):
        main(["init", warehouse.root, "--from", source_dir])


def test_insert_into_catalog_table_requires_compatible_schema(
    spark, data_dir_with, capsys
):
    source_dir = data_dir_with(earnings=[Payment(7)], earnings_backup=[Payment(4)])
    spark.sql(
        "CREATE TABLE lags (newest BIGINT, saved BIGINT, gap BIGINT) USING parquet"
    )
    main(["run", source_dir, "backup_lag", "--insert-into", "lags"])
    assert "lags: 1 rows affected" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="cannot bind"):
        main(["run", source_dir, "pending_backup_rows", "--insert-into", "lags"])
    assert spark.table("lags").collect() == [(7, 4, 3)]


def test_monthly_workflow_end_to_end(spark, tmp_path, warehouse, data_dir_with, capsys):
    def collect_ids(table_name):
        return collect_sorted_column(warehouse.read(table_name), "earning_id")

    feed = [
        Payment(2),
        Payment(3, payroll_type=1),
        Payment(4, period=DECEMBER, payroll_type=1),
    ]
    source_dir = data_dir_with(
        earnings=[Payment(1)], payroll_feed=feed, employees=[Employee(1, "A")]
    )
    main(["init", warehouse.root, "--from", source_dir])
    assert jobs.payroll_extract(spark, warehouse.root).count() == len(feed)
    main(["cycle", warehouse.root, "--id", "november", "--deliveries", source_dir])
    assert (collect_ids("earnings"), collect_ids("earnings_backup")) == ([1, 2], [1])

    main(["catch-up", warehouse.root, "--id", "backlog", "--deliveries", source_dir])
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "city.txt").write_text(
        f"{HEADER}\n5;A;2024-12-01;0;10.00;CITY\n"
    )
    main(["import-files", warehouse.root, "--files", str(tmp_path / "exports")])
    assert (collect_ids("earnings"), collect_ids("earnings_backup")) == (
        [1, 2, 3, 4, 5],
        [1, 2, 3],
    )

    main(
        [
            "run",
            warehouse.root,
            "pending_backup_rows",
            "--output",
            str(tmp_path / "pending"),
        ]
    )
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "pending")), "earning_id"
    ) == [4, 5]
    main(["publish", warehouse.root, "--period", "2024-12-01"])
    assert collect_sorted_column(warehouse.read("portal_payroll"), "year_to_date") == [
        410
    ]

    for command in ("compact", "rollback", "restore"):
        main([command, warehouse.root])
    assert collect_ids("earnings") == collect_ids("earnings_backup") == [1, 2, 3]

    main(["history", warehouse.root, "earnings_backup"])
    stdout = capsys.readouterr().out
    assert "version 2: 1 rows affected" in stdout and "unused: " in stdout


def test_cycle_command_reads_from_jdbc_source(
    warehouse, data_dir_with, connection, result_of
):
    main(
        [
            "init",
            warehouse.root,
            "--from",
            data_dir_with(earnings=[Payment(1)], employees=[Employee(1, "A")]),
        ]
    )
    cycle_args = [
        "cycle",
        warehouse.root,
        "--id",
        "december",
        "--connection",
        connection,
        "--status",
        "status",
    ]
    with pytest.raises(SystemExit, match="both --extract and --status"):
        result_of(*cycle_args)
    with pytest.raises(SystemExit, match="columns differ"):
        result_of(*cycle_args, "--extract", "status", "--thirteenth")
    audit_df = result_of(*cycle_args, "--extract", "payroll", "--thirteenth").select(
        "step_no", "remote_rows", "rows_affected"
    )
    assert as_multiset(audit_df) == as_multiset(
        [(1, None, 1), (2, 2, 1), (3, 0, 0), (4, 1, 1), (5, 1, 1)]
    )
    assert collect_sorted_column(warehouse.read("earnings"), "earning_id") == [1, 2, 3]
    with pytest.raises(SystemExit, match="was started with"):
        result_of(*cycle_args, "--extract", "payroll")


def test_backup_command_reads_externally_loaded_directory(
    spark, tmp_path, table_with, result_of
):
    backup = table_with("earnings_backup", [Payment(1)])
    source_dir = str(tmp_path / "loads")
    reports = []
    for batch in ([Payment(1), Payment(5)], [Payment(3), Payment(3)]):
        make_df(spark, "earnings", batch).write.parquet(source_dir, mode="append")
        reports += result_of("backup", source_dir, backup.location).collect()
    assert reports == [("backup", 5, 1, 1, 2), ("backup", 5, 5, 2, 4)]


def test_sync_command_supports_jdbc_and_file_sources(
    table_with, data_dir_with, connection, result_of
):
    employees = table_with("employees", [Employee(1, "A"), Employee(2, "B")])
    jdbc_report_df = result_of(
        "sync", employees.location, "status", "--connection", connection
    )
    cleared_status_path = f"{data_dir_with(employment_status=[('A', None, None)])}/employment_status.parquet"
    assert jdbc_report_df.collect() == [("sync", None, None, 1, 1)]
    assert result_of("sync", employees.location, cleared_status_path).collect() == [
        ("sync", None, None, 1, 0)
    ]


def test_columns_command_reports_schema_drift_without_failing(
    data_dir_with, connection, result_of
):
    staging_columns = [
        ("REGISTRATION", 1, "string"),
        ("separation_date", 3, "date"),
        ("amount", 2, "int"),
    ]
    data_dir = data_dir_with(staging_columns=staging_columns)
    jdbc_report_df = result_of(
        "columns", data_dir, "status", "--connection", connection
    ).select("column_name", "status")
    assert dict(jdbc_report_df.collect()) == {
        "registration": "ok",
        "separation_date": "position_mismatch",
        "amount": "missing",
        "recorded_at": "unexpected",
    }
    amount_row = (
        result_of("columns", data_dir, f"{data_dir}/payroll_feed.parquet")
        .where("column_name = 'amount'")
        .first()
    )
    assert amount_row[2:] == (2, "int", 5, "decimal(18,2)", "type_mismatch", False)


def test_contacts_command_publishes_from_directory_and_overwrites_from_single_file(
    tmp_path, warehouse, result_of
):
    # These contacts are synthetic.
    rosters_dir = tmp_path / "rosters"
    (rosters_dir / "old").mkdir(parents=True)
    (rosters_dir / "old" / "north 2020-05-01.txt").write_text(
        "CITY\tAna - (a@x)\nTOWN\tTia - (t@x)\n"
    )
    (rosters_dir / "current.txt").write_text(
        "Contacts\r\nCITY\tAná - (A@x)", encoding="utf-8"
    )
    os.utime(
        rosters_dir / "current.txt",
        (0, datetime(2024, 12, 1, 12, tzinfo=UTC).timestamp()),
    )
    city_contact = ("CITY", "a@x", "Aná", None, DECEMBER)
    old_roster_date = date(2020, 5, 1)
    expected = [
        (*city_contact, old_roster_date),
        ("TOWN", "t@x", "Tia", None, old_roster_date, old_roster_date),
    ]
    assert as_multiset(
        result_of("contacts", warehouse.root, "--rosters", rosters_dir)
    ) == as_multiset(expected)
    result_of("contacts", warehouse.root, "--rosters", rosters_dir / "current.txt")
    assert as_multiset(warehouse.read("contact_directory")) == as_multiset(
        [(*city_contact, DECEMBER)]
    )

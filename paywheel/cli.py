"""Command-line interface: ``python -m paywheel <command>`` or ``spark-submit paywheel/__main__.py <command>``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paywheel import jobs
from paywheel.operators.columns import ColumnMismatch
from paywheel.plans.backup.compaction import (
    DEFAULT_FILE_BYTES,
    VerificationFailed,
    compact_by_year,
)
from paywheel.plans.backup.recovery import restore, roll_back, rollback_report
from paywheel.plans.cycle.backlog import catch_up
from paywheel.plans.cycle.monthly import (
    Cycle,
    CycleSettingsChanged,
    Locations,
    run_cycle,
)
from paywheel.plans.cycle.single_steps import run_backup, run_sync
from paywheel.plans.imports.text_exports import load_text_exports
from paywheel.plans.layouts.live import compare_source_schema
from paywheel.plans.portal.publish import publish
from paywheel.plans.roster.directory import publish_directory
from paywheel.schemas import SCHEMAS
from paywheel.session import build_session
from paywheel.sources.base import Source, TableSource
from paywheel.sources.extracts import ACCEPTANCE, PRODUCTION, Extracts
from paywheel.sources.jdbc import JdbcSource
from paywheel.sources.text_files import read_numbered_lines
from paywheel.storage.catalog import insert_into
from paywheel.storage.table import Table
from paywheel.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display or write the DataFrame it returns."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name in jobs.__all__:
            print(f"{name:32}{_docstring_summary(getattr(jobs, name))}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paywheel").setLevel(logging.INFO)
    try:
        result = arguments.command(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
        if result is not None:
            _output_result(result, arguments)
    except (
        ColumnMismatch,
        CycleSettingsChanged,
        FileExistsError,
        FileNotFoundError,
        VerificationFailed,
    ) as error:
        raise SystemExit(f"paywheel: {error}") from error


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    elif arguments.insert_into:
        print(
            f"{arguments.insert_into}: {insert_into(result, arguments.insert_into)} rows affected"
        )
    else:
        result.show(arguments.show, truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a report, or dry-run a write job on copies of the tables."""
    return getattr(jobs, arguments.job)(spark, arguments.warehouse)


def _init(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create a writable warehouse from a directory of tables, sharing their data files."""
    source = Warehouse(spark, arguments.source)
    table_names = [name for name in source.names() if name in SCHEMAS]
    if not table_names:
        raise FileNotFoundError(f"no known table in {arguments.source}")
    source.copy_to(arguments.warehouse, *table_names)


def _cycle(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run or resume a monthly cycle: back up, check, import and sync."""
    if not arguments.deliveries and not (arguments.extract and arguments.status):
        raise SystemExit("paywheel: give --deliveries, or both --extract and --status")
    sources = {}
    if arguments.extract:
        sources["extracts"] = Extracts(
            spark, {arguments.environment: _source(arguments, arguments.extract)}
        )
    if arguments.status:
        sources["status"] = _source(arguments, arguments.status)
    locations = Locations.of(
        Warehouse(spark, arguments.warehouse), arguments.deliveries, by_body=True
    )
    locations = dataclasses.replace(locations, **sources)
    audit_df = run_cycle(
        spark, locations, arguments.id, arguments.environment, arguments.thirteenth
    )
    transfers_df = (
        Cycle(spark, locations, arguments.id)
        .transfers()
        .select("step_no", "remote_rows")
    )
    return audit_df.join(transfers_df, "step_no").orderBy("step_no")


def _backup(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Back up the earnings rows whose keys are not yet in the backup table."""
    return run_backup(Table(spark, arguments.earnings), Table(spark, arguments.backup))


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Update active employees with separation dates from the status view."""
    return run_sync(
        Table(spark, arguments.employees), _source(arguments, arguments.status)
    )


def _columns(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Report schema differences between a source and the staging table without importing data."""
    staging_columns = Warehouse(spark, arguments.warehouse).read("staging_columns")
    report_df = compare_source_schema(
        arguments.source, _source(arguments, arguments.source), staging_columns
    )
    return report_df.orderBy("actual_position", "expected_position")


def _contacts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Publish each body's current payroll contacts from roster text files."""
    return publish_directory(
        arguments.rosters,
        Warehouse(spark, arguments.warehouse).table("contact_directory"),
    )


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run or resume one backup and import cycle for each month in the extract."""
    warehouse = Warehouse(spark, arguments.warehouse)
    extracts = Extracts.in_folder(spark, arguments.deliveries)
    return catch_up(warehouse, extracts, arguments.id, arguments.environment).orderBy(
        "period"
    )


def _import_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load a directory of text exports and count lines by file and outcome."""
    warehouse = Warehouse(spark, arguments.warehouse)
    lines_df = read_numbered_lines(spark, arguments.files)
    outcomes_df = load_text_exports(
        lines_df, warehouse.table("earnings"), warehouse.table("line_quarantine")
    )
    files_df = lines_df.select("file_id", "file").distinct()
    return files_df.join(outcomes_df.groupBy("file_id", "outcome").count(), "file_id")


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the selected periods (all by default) to the portal table."""
    warehouse = Warehouse(spark, arguments.warehouse)
    portal = warehouse.table("portal_payroll")
    publish(
        warehouse.read("earnings"),
        warehouse.read("employees"),
        portal,
        arguments.period,
    )


def _restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Restore deleted and modified earnings rows from the backup."""
    warehouse = Warehouse(spark, arguments.warehouse)
    restore(warehouse.table("earnings"), warehouse.read("earnings_backup"))


def _rollback(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Roll back the earnings loads made since the last backup."""
    warehouse = Warehouse(spark, arguments.warehouse)
    earnings = warehouse.table("earnings")
    removed = warehouse.table("earnings_removed")
    removed_version = roll_back(earnings, warehouse.read("earnings_backup"), removed)
    return rollback_report(
        removed.read(removed_version, removed_version.added), earnings.read()
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compact the backup into one directory per year."""
    return compact_by_year(
        Warehouse(spark, arguments.warehouse).table("earnings_backup"),
        arguments.file_bytes,
    )


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the affected row count per table version, and directories the current version does not reference."""
    table = Warehouse(spark, arguments.warehouse).table(arguments.table)
    for version in table.history():
        print(f"version {version.number}: {version.rows_affected} rows affected")
    for folder in table.unused_folders():
        print(f"unused: {folder}")


def _source(arguments: argparse.Namespace, name: str) -> Source:
    """Return the source for ``name``: a JDBC relation if ``--connection`` is set, otherwise the table at that path."""
    if not arguments.connection:
        return TableSource(name)
    settings = json.loads(arguments.connection.read_text(encoding="utf-8"))
    return JdbcSource(
        relation=name, split_by=settings.pop("split_by", {}).get(name), **settings
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paywheel", description="Monthly payroll loading, backup and auditing."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that 'run' takes.").set_defaults(
        command=None
    )

    def add(name: str, command: Command, **positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for arg_name, help_text in (
            positionals or {"warehouse": "folder of tables"}
        ).items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        output_group.add_argument(
            "--insert-into",
            metavar="TABLE",
            help="append the whole result to a catalog table",
        )
        output_group.add_argument(
            "--show", type=int, default=20, help="print this many rows of the result"
        )
        return subparser

    add("run", _run).add_argument(
        "job", choices=jobs.__all__, metavar="job", help="see the command 'jobs'"
    )
    add("init", _init).add_argument(
        "--from", dest="source", required=True, help="folder of existing tables"
    )
    cycle = add("cycle", _cycle)
    backlog = add("catch-up", _catch_up)
    for subparser in (cycle, backlog):
        subparser.add_argument(
            "--id", required=True, help="names the run; the same name resumes it"
        )
        subparser.add_argument(
            "--deliveries",
            required=subparser is backlog,
            help="folder with extracts and status view",
        )
        subparser.add_argument(
            "--environment", choices=[PRODUCTION, ACCEPTANCE], default=PRODUCTION
        )
    cycle.add_argument(
        "--thirteenth", action="store_true", help="also import the thirteenth salary"
    )
    source_help = "a location or, with --connection, a relation"
    cycle.add_argument("--extract", help=f"the environment's payroll: {source_help}")
    cycle.add_argument("--status", help=f"the status view: {source_help}")
    add(
        "backup",
        _backup,
        earnings="location of the table or Parquet folder",
        backup="location of the backup table",
    )
    sync = add(
        "sync", _sync, employees="location of the register table", status=source_help
    )
    columns = add(
        "columns",
        _columns,
        warehouse="folder with the table staging_columns",
        source=source_help,
    )
    for subparser in (cycle, sync, columns):
        subparser.add_argument(
            "--connection",
            type=Path,
            metavar="FILE",
            help="JSON file with a database's settings",
        )
    add("contacts", _contacts).add_argument(
        "--rosters", required=True, help="a roster text file or a folder of them"
    )
    add("import-files", _import_files).add_argument(
        "--files", required=True, help="folder of text exports"
    )
    add("publish", _publish).add_argument(
        "--period", type=date.fromisoformat, action="append", help="YYYY-MM-01"
    )
    add("restore", _restore)
    add("rollback", _rollback)
    add("compact", _compact).add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="size to aim at"
    )
    add("history", _history).add_argument("table")
    return parser


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]

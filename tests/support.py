"""Helpers for building test data and comparing results. All people, addresses and amounts are synthetic."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywheel.schemas import SCHEMAS
from paywheel.storage.folder import Folder

OCTOBER, NOVEMBER, DECEMBER = (date(2024, month, 1) for month in (10, 11, 12))
_CRASH_MESSAGE = "crash staged by the test"


class Payment(NamedTuple):
    earning_id: int | None
    registration: str | None = "A"
    period: date = NOVEMBER
    payroll_type: int = 0
    amount: Decimal | int | None = 100
    entity_code: str = "CITY"


class Employee(NamedTuple):
    employee_id: int
    registration: str | None = None
    name: str = "Ana Exemplo"
    active: int | None = 1
    termination_date: date | None = None
    entity_code: str = "CITY"
    hire_date: date | None = date(2020, 1, 15)
    job_title: str | None = "clerk I"
    contract_kind: str | None = "permanent"
    person_code: str | None = None
    previous_registration: str | None = None


def arrow_table(rows: list, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is an input table name or a DDL string."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, spark_schema), spark_schema)


def write_tables(output_dir: Path, tables: Mapping[str, list]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def as_multiset(rows: DataFrame | list) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_sorted_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[column_name] for row in df.collect()),
        key=lambda value: (value is not None, value),
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_equals_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and multiset of rows as the query result."""
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput .*", plan)
    ]


@contextmanager
def track_tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numTasks for stage in stages if stage]


def run_with_a_crash_after_each_write(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], Any]
) -> Any:
    """Retry ``job`` until it succeeds, injecting a failure after each commit that adds rows to a table."""
    original_create_text = Folder.create_text
    crashes = []

    def create_and_crash(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        if name.endswith(".json") and json.loads(text)["added"]:
            crashes.append(name)
            raise RuntimeError(_CRASH_MESSAGE)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", create_and_crash)
        while len(crashes) < 40:
            try:
                result = job()
            except (RuntimeError, StreamingQueryException) as exc:
                if _CRASH_MESSAGE not in str(exc):
                    raise
            else:
                assert crashes, "the job wrote nothing"
                return result
    raise AssertionError("the job keeps writing and never finishes")


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))

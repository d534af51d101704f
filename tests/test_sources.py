from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywheel.operators.columns import compare_columns
from paywheel.schemas import EARNINGS, MONTHLY, SUPPLEMENTARY
from paywheel.session import override_settings
from paywheel.sources.base import CatalogSource, FileSource
from paywheel.sources.extracts import ACCEPTANCE, PRODUCTION, Extracts
from paywheel.sources.text_files import read_numbered_lines
from tests.support import Payment, as_multiset, collect_sorted_column, make_df

STATUS_ROWS = [
    ("007", date(1900, 1, 1), datetime(1900, 1, 1)),
    (" 7 ", None, datetime(2018, 11, 4, 0, 30, 0, 123456)),
    ("Ação", date(2024, 12, 31), None),
    ("", date(2024, 2, 29), datetime(2024, 12, 31, 23, 59, 59, 999999)),
    (None, None, None),
    (None, None, None),
]


@pytest.fixture
def machine_in_brazil(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/Sao_Paulo"))
    with override_settings(spark, {"spark.sql.session.timeZone": "Europe/Lisbon"}):
        yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_file_source_reads_each_format_with_declared_schema(
    spark, tmp_path, file_format
):
    rows = [Payment(1, "007"), Payment(None, None, amount=None)]
    make_df(spark, "earnings", rows).write.save(str(tmp_path / "feed"), file_format)
    assert as_multiset(
        FileSource(str(tmp_path / "feed"), file_format).read(spark, EARNINGS)
    ) == as_multiset(rows)


def test_catalog_source_reads_temp_view(spark):
    make_df(spark, "earnings", [Payment(1)]).withColumn(
        "extra", F.lit(0)
    ).createOrReplaceTempView("delivered")
    assert as_multiset(CatalogSource("delivered").read(spark, EARNINGS)) == as_multiset(
        [Payment(1)]
    )


def test_selects_extract_by_environment_and_payroll_type(spark, data_dir_with):
    acceptance_rows = [Payment(2), Payment(3, payroll_type=SUPPLEMENTARY)]
    extracts = Extracts.in_folder(
        spark,
        data_dir_with(
            payroll_feed=[Payment(1)], payroll_feed_acceptance=acceptance_rows
        ),
    )
    assert collect_sorted_column(
        extracts.preview(PRODUCTION, MONTHLY), "earning_id"
    ) == [1]
    assert collect_sorted_column(
        extracts.preview(ACCEPTANCE, SUPPLEMENTARY), "earning_id"
    ) == [3]
    with pytest.raises(ValueError, match="unknown environment"):
        extracts.preview("staging", MONTHLY)
    with pytest.raises(ValueError, match="unknown payroll type"):
        extracts.preview(PRODUCTION, 3)


@pytest.mark.parametrize(
    ("delivered", "faults"),
    [
        ("ID bigint not null, Period date, amount int", {}),
        ("id bigint, period date", {"amount": "missing"}),
        ("id bigint, period date, amount int, bonus int", {"bonus": "unexpected"}),
        ("id bigint, period date, amount int, AMOUNT int", {"AMOUNT": "unexpected"}),
        ("id bigint, period date, amount string", {"amount": "type_mismatch"}),
        (
            "id bigint, amount int, period date",
            {"period": "position_mismatch", "amount": "position_mismatch"},
        ),
    ],
)
def test_compare_columns_reports_schema_mismatches(spark, delivered, faults):
    report = compare_columns(
        StructType.fromDDL(delivered),
        StructType.fromDDL("id bigint, period date, amount int"),
    )
    assert {name: status for name, status in report if status != "ok"} == faults


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [
            f"linha {line_no} ç" if line_no % 7 else "" for line_no in range(1, 500)
        ],
        "short.txt": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, index + 1, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    assert as_multiset(
        [(row.file.rpartition("/")[2], row.line_no, row.value) for row in rows]
    ) == as_multiset(expected)
    assert len({row.file_id for row in rows}) == len(files)

from datetime import datetime
from pathlib import Path

import pytest

from paywheel import jobs
from paywheel.operators.columns import ColumnMismatch
from paywheel.plans.imports.corrections import merge_corrections
from paywheel.plans.imports.load import import_payroll
from paywheel.plans.imports.text_exports import (
    HEADER,
    load_text_exports,
    stage_mapped_lines,
)
from paywheel.plans.imports.validation import split_feed
from paywheel.plans.layouts.mapping import suggest_column_mappings
from paywheel.plans.quality.keys import make_key_unique
from paywheel.schemas import EARNINGS_COLUMNS, MONTHLY
from paywheel.sources.base import FileSource
from paywheel.sources.extracts import PRODUCTION, Extracts
from tests.messy_tables import STAGING_COLUMNS, generate_messy_tables
from tests.support import Payment, as_multiset, make_df


def make_extracts(spark, base_dir: Path, feed_df) -> Extracts:
    feed_df.write.parquet(str(base_dir / "feed"))
    return Extracts(spark, {PRODUCTION: FileSource(str(base_dir / "feed"))})


def test_import_loads_new_ids_rejects_null_ids_and_is_idempotent(
    spark, tmp_path, warehouse, table_with
):
    earnings = table_with("earnings", [Payment(1, payroll_type=2), Payment(None)])
    rejects = warehouse.table("rejects")
    new_rows = [Payment(2), Payment(2), Payment(2, None, amount=None)]
    feed_df = make_df(
        spark,
        "earnings",
        [
            Payment(1),
            Payment(None),
            Payment(None),
            Payment(3, payroll_type=1),
            *new_rows,
        ],
    )
    extracts = make_extracts(
        spark, tmp_path, feed_df.toDF(*map(str.upper, feed_df.columns))
    )

    first_run, second_run = (
        import_payroll(extracts, PRODUCTION, MONTHLY, earnings, rejects)
        for _ in range(2)
    )
    assert first_run.facts == {
        "rows_affected": 3,
        "extracted": 6,
        "rejected": 2,
        "skipped": 1,
    }
    assert second_run.rows_affected == 0
    assert as_multiset(earnings.read()) == as_multiset(
        [Payment(1, payroll_type=2), Payment(None), *new_rows]
    )
    assert as_multiset(rejects.read()) == {(*Payment(None), "null_id"): 2}


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (amount)"],
        ["* EXCEPT (payroll_type)"],
        ["*", "1 AS bonus"],
        [*EARNINGS_COLUMNS[:4], "double(amount) AS amount", "entity_code"],
        [
            "earning_id",
            "entity_code",
            "period",
            "payroll_type",
            "amount",
            "registration",
        ],
    ],
)
def test_schema_drift_aborts_import_before_any_write(
    spark, tmp_path, warehouse, table_with, columns
):
    earnings = table_with("earnings", [])
    rejects = warehouse.table("rejects")
    feed_df = make_df(spark, "earnings", [Payment(1), Payment(None)]).selectExpr(
        *columns
    )
    with pytest.raises(ColumnMismatch):
        import_payroll(
            make_extracts(spark, tmp_path, feed_df),
            PRODUCTION,
            MONTHLY,
            earnings,
            rejects,
        )
    with pytest.raises(ColumnMismatch):
        merge_corrections(feed_df, earnings, rejects)
    assert earnings.current().number == 1 and rejects.latest() is None


def test_merge_reports_upsert_counts_and_quarantines_invalid_rows(
    spark, warehouse, table_with
):
    earnings = table_with("earnings", [*map(Payment, (1, 2, 3, 3, 4, None))])
    conflicting_rows = [Payment(4, amount=1), Payment(4, amount=2)]
    invalid_rows = [Payment(None), Payment(1, payroll_type=9)]
    valid_rows = [Payment(1), Payment(2, amount=None), Payment(3), Payment(5)]
    feed_df = make_df(
        spark, "earnings", valid_rows * 2 + conflicting_rows + invalid_rows
    )
    quarantine = warehouse.table("quarantine")

    assert merge_corrections(feed_df, earnings, quarantine) == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 1,
    }
    merged_version = earnings.current()
    assert merge_corrections(feed_df, earnings, quarantine) == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 4,
    }
    assert earnings.current() == merged_version
    assert as_multiset(earnings.read()) == as_multiset(
        [*valid_rows, Payment(4), Payment(None)]
    )
    reasons = ["disputed_id", "disputed_id", "null_id", "unknown_type"]
    assert as_multiset(quarantine.read()) == as_multiset(
        [
            (*row, reason)
            for row, reason in zip(conflicting_rows + invalid_rows, reasons)
        ]
    )


def test_insert_only_merge_does_not_rewrite_table(spark, warehouse, table_with):
    earnings = table_with("earnings", [Payment(1)])
    merge_corrections(
        make_df(spark, "earnings", [Payment(1), Payment(2)]),
        earnings,
        warehouse.table("quarantine"),
    )
    assert as_multiset(earnings.read(parts=earnings.current().added)) == as_multiset(
        [Payment(2)]
    )
    assert as_multiset(earnings.read()) == as_multiset([Payment(1), Payment(2)])


def test_split_feed_accepts_or_quarantines_every_row(spark, warehouse):
    tables = generate_messy_tables(seed=4)
    accepted = warehouse.table("accepted")
    quarantine = warehouse.table("quarantine")
    split_feed(
        *(make_df(spark, name, tables[name]) for name in ("payroll_feed", "employees")),
        accepted,
        quarantine
    )
    assert as_multiset(accepted.read()) + as_multiset(
        quarantine.read().drop("reasons")
    ) == as_multiset(tables["payroll_feed"])


def test_make_key_unique_deduplicates_and_quarantines_conflicting_or_null_ids(
    spark, warehouse
):
    rows = [
        Payment(1),
        Payment(1),
        Payment(2),
        Payment(2),
        Payment(2, amount=None),
        Payment(None),
    ]
    clean = warehouse.table("clean")
    quarantine = warehouse.table("quarantine")
    make_key_unique(make_df(spark, "earnings", rows), clean, quarantine)
    assert as_multiset(clean.read()) == as_multiset([(*Payment(1), 2)])
    assert as_multiset(quarantine.read()) == as_multiset(
        [(*row, "disputed_id") for row in rows[2:5]] + [(*Payment(None), "null_id")]
    )


def test_text_export_load_is_idempotent_and_preserves_raw_rejected_lines(
    spark, warehouse, table_with
):
    # These lines are synthetic, and some are intentionally malformed.
    valid_line = "2;A;2024-11-01;0;100;CITY"
    existing_id_line = "1;A;2024-11-01;0;7;CITY"
    malformed_line = "3;A;2024-11-01;0;1,5;CITY"
    lines_df = make_df(
        spark,
        "extract_lines",
        [
            (1, 1, HEADER),
            (1, 2, valid_line),
            (1, 3, existing_id_line),
            (1, 4, malformed_line),
            (2, 2, valid_line),
        ],
    )
    earnings = table_with("earnings", [Payment(1)])
    quarantine = warehouse.table("quarantine")
    first_run_df, second_run_df = (
        load_text_exports(lines_df, earnings, quarantine) for _ in range(2)
    )
    assert [
        outcomes_df.where("outcome = 'loaded'").count()
        for outcomes_df in (first_run_df, second_run_df)
    ] == [1, 0]
    assert as_multiset(earnings.read()) == as_multiset([Payment(1), Payment(2)])
    assert as_multiset(quarantine.read()) == as_multiset(
        [(1, 4, malformed_line, "bad_amount"), (2, 2, valid_line, "blocked")]
    )


def test_staging_quarantines_unmappable_lines(spark, warehouse):
    reversed_header = ";".join(EARNINGS_COLUMNS[::-1])
    unmappable_lines = [
        (1, 3, "too;short", "field_count"),
        (2, 1, "amount", "unusable_file"),
        (2, 2, "5", "unusable_file"),
    ]
    lines = [
        (1, 1, reversed_header),
        (1, 2, "f;e;d;c;; a"),
        *(line[:3] for line in unmappable_lines),
    ]
    staging = warehouse.table("staging")
    quarantine = warehouse.table("quarantine")
    stage_mapped_lines(make_df(spark, "extract_lines", lines), staging, quarantine)
    assert as_multiset(staging.read()) == as_multiset(
        [(1, 2, " a", None, "c", "d", "e", "f", True)]
    )
    assert as_multiset(quarantine.read()) == as_multiset(unmappable_lines)


def test_column_mapping_suggests_renamed_columns_but_not_added_columns(spark):
    amount_type = "decimal(18,2)"
    without_amount = [column for column in STAGING_COLUMNS if column[0] != "amount"]
    layouts = [
        [
            *without_amount,
            ("bonus", amount_type),
            ("gross_amount", amount_type),
            ("amount_old", "string"),
        ],
        [*without_amount, ("bonus", amount_type)],
        *[[*STAGING_COLUMNS, ("bonus", amount_type)]] * 4,
        [(None, None)],
        [],
    ]
    rows = [
        (extract_id, "CITY", "production", 0, datetime(2024, 1, 1), layout)
        for extract_id, layout in enumerate(layouts)
    ]
    staging_columns_df = make_df(
        spark,
        "staging_columns",
        [
            (name, index + 1, data_type)
            for index, (name, data_type) in enumerate(STAGING_COLUMNS)
        ],
    )
    suggestions_df = suggest_column_mappings(
        make_df(spark, "extract_layouts", rows), staging_columns_df
    )
    actual_df = suggestions_df.select("extract_id", "staging_column", "extract_column")
    assert as_multiset(actual_df) == as_multiset([(0, "amount", "gross_amount")])


def test_column_mapping_detects_all_renames_in_sample_data(spark, large_dir):
    suggestions_df = (
        jobs.suggest_column_mapping(spark, large_dir)
        .select("extract_column", "staging_column")
        .distinct()
    )
    renames = [
        ("gross_amount", "amount"),
        ("pay_month", "period"),
        ("reg_no", "registration"),
    ]
    assert as_multiset(suggestions_df) == as_multiset(
        [*renames, ("registration ", "registration")]
    )

"""Tests for schema validation and drift detection, using handwritten extract layouts."""

from datetime import datetime

from paywheel import jobs
from paywheel.plans.imports.cleared import approved_payrolls, import_approved
from tests.support import Payment, as_multiset, collect_sorted_column, make_df

STAGING_COLUMNS = [("id", 1, "bigint"), ("pay", 2, "int")]
VALID_LAYOUT = [("ID", "bigint"), ("pay", "int")]


def preview(
    extract_id, layout, body="CITY", payroll_type=0, environment="production", day=1
):
    return (
        extract_id,
        body,
        environment,
        payroll_type,
        datetime(2024, 12, day),
        layout,
    )


def test_column_check_assigns_first_matching_status(spark, data_dir_with):
    layouts = [
        preview(1, VALID_LAYOUT),
        preview(2, [("pay", "int"), ("id", None), ("pay", "int")]),
        preview(3, []),
    ]
    assert as_multiset(
        jobs.column_check(
            spark,
            data_dir_with(extract_layouts=layouts, staging_columns=STAGING_COLUMNS),
        )
    ) == as_multiset(
        [
            (1, 1, 1, "id", "ok", True),
            (1, 2, 2, "pay", "ok", True),
            (2, 1, 2, "id", "type_mismatch", False),
            (2, 2, 1, "pay", "position_mismatch", False),
            (2, 0, 3, "pay", "unexpected", False),
            (3, 1, 0, "id", "missing", False),
            (3, 2, 0, "pay", "missing", False),
        ]
    )


def test_schema_drift_is_tracked_in_extraction_order(spark, data_dir_with):
    layouts = [
        preview(9, VALID_LAYOUT, day=1),
        preview(2, [(None, "int"), ("id", "bigint"), ("pay", "string")], day=2),
        preview(3, [("tax", "int"), ("id", "bigint"), ("id", "int")], day=2),
        preview(4, [], body="TOWN", day=3),
    ]
    assert as_multiset(
        jobs.layout_drift_history(spark, data_dir_with(extract_layouts=layouts))
    ) == as_multiset(
        [
            (2, "id", 9, "moved", "bigint", "bigint", 1, 2),
            (2, "pay", 9, "retyped", "int", "string", 2, 3),
            (3, "pay", 2, "removed", "string", None, 3, None),
            (3, "tax", 2, "added", None, "int", None, 1),
        ]
    )


def test_import_requires_valid_latest_previews_and_is_idempotent(
    spark, warehouse, table_with
):
    layouts = [
        preview(1, []),
        preview(2, VALID_LAYOUT),
        preview(3, VALID_LAYOUT, payroll_type=2),
    ]
    layouts += [
        preview(4, VALID_LAYOUT, "TOWN"),
        preview(5, VALID_LAYOUT, "TOWN", 1),
        preview(6, VALID_LAYOUT, "TOWN", 2, "acceptance"),
    ]
    approved_df = approved_payrolls(
        make_df(spark, "extract_layouts", layouts),
        make_df(spark, "staging_columns", STAGING_COLUMNS),
    )
    feed = [
        *map(Payment, (1, 2, 2, None)),
        Payment(3, payroll_type=1),
        Payment(4, payroll_type=9),
    ]
    feed += [
        Payment(key, payroll_type=payroll_type, entity_code="TOWN")
        for key, payroll_type in [(5, 0), (None, 0), (5, 1), (2, 1)]
    ]
    tables = (
        table_with("earnings", [Payment(1)]),
        warehouse.table("held"),
        warehouse.table("rejects"),
    )
    assert as_multiset(
        import_approved(make_df(spark, "earnings", feed), approved_df, *tables)
    ) == as_multiset(
        [
            ("CITY", 0, True, 0, 1, 1, 2, 3),
            ("CITY", 1, False, 1, 0, 0, 0, 0),
            ("TOWN", 0, False, 2, 0, 0, 0, 0),
            ("TOWN", 1, True, 0, 0, 1, 1, 1),
        ]
    )
    assert set(
        collect_sorted_column(
            import_approved(make_df(spark, "earnings", feed), approved_df, *tables),
            "loaded",
        )
    ) == {0}
    assert [collect_sorted_column(table.read(), "earning_id") for table in tables] == [
        [1, 2, 2, 5],
        [None, 3, 5],
        [None],
    ]

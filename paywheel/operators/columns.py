"""Validate an incoming schema against the target table's schema without reading any rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


class ColumnMismatch(ValueError):
    """Raised when a DataFrame's columns do not match the target table's schema."""


class ColumnStatus(NamedTuple):
    column_name: str
    status: str


def compare_columns(actual: StructType, expected: StructType) -> list[ColumnStatus]:
    """Return a status for each expected column, followed by any unmatched columns in ``actual``.

    Names are matched case-insensitively and nullability is ignored. Statuses, in order of precedence, are ``missing``,
    ``unexpected``, ``type_mismatch``, ``position_mismatch`` and ``ok``.
    """
    unmatched = dict(enumerate(actual))
    report = []
    for position, column in enumerate(expected):
        actual_position = next(
            (
                i
                for i, field in unmatched.items()
                if field.name.lower() == column.name.lower()
            ),
            None,
        )
        if actual_position is None:
            status = "missing"
        elif _type_name(unmatched.pop(actual_position)) != _type_name(column):
            status = "type_mismatch"
        else:
            status = "ok" if actual_position == position else "position_mismatch"
        report.append(ColumnStatus(column.name, status))
    return report + [
        ColumnStatus(column.name, "unexpected") for column in unmatched.values()
    ]


def require_same_columns(actual: StructType, expected: StructType) -> None:
    """Raise ``ColumnMismatch`` listing all mismatches if any column's status is not ``ok``."""
    if mismatches := [
        f"{name}: {status}"
        for name, status in compare_columns(actual, expected)
        if status != "ok"
    ]:
        raise ColumnMismatch(
            f"columns differ from the table's ({', '.join(mismatches)})"
        )


def bind_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Rename columns by position to match ``target``, like an ``INSERT`` without a column list. Types must match."""
    source_types = [_type_name(column) for column in df.schema]
    target_types = [_type_name(column) for column in target]
    if source_types != target_types:
        raise ColumnMismatch(
            f"cannot bind ({', '.join(source_types)}) by position to ({', '.join(target_types)})"
        )
    return df if df.columns == target.names else df.toDF(*target.names)


def _type_name(column: StructField) -> str:
    return column.dataType.simpleString()

"""Build label columns from named conditions. A null condition is treated as no match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule. Later conditions are not evaluated."""
    (name, condition), *rest = rules.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in the order of ``rules``."""
    return F.array_compact(F.array(*_label_columns(rules)))


def concat_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, or an empty string if none match."""
    return F.concat_ws(",", *_label_columns(rules))


def _label_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in rules.items()]

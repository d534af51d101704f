"""Running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. When a group is too large for that, the rows are
range-partitioned into slices by sort order. The window then runs within each slice, and its result is combined with
the prefix aggregate of the preceding slices, computed from a summary with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize

# Maximum group size to process in a single task.
MAX_GROUP_ROWS = 100_000

_SLICE = "_slice"
_WHOLE = "_whole"


class RunningAggregate(NamedTuple):
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MAX = RunningAggregate(F.max, F.greatest)
MIN = RunningAggregate(F.min, F.least)
SUM = RunningAggregate(F.sum, lambda left, right: F.coalesce(left + right, left, right))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on the ``by`` columns and sorted on ``order_by``, which must be unique within a group."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Create ordered groups from ``rows``. An empty ``by`` gives one group, which is always range-partitioned."""
        if not by:
            rows = rows.withColumn(_WHOLE, F.lit(0))
            by = [_WHOLE]
        elif rows.groupBy(*by).count().where(F.col("count") > MAX_GROUP_ROWS).isEmpty():
            return cls(rows, by, order_by, False)
        # Range boundaries are sampled, so materialize the partitions to keep them stable when read twice.
        partitioned = rows.repartitionByRange(*by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(partitioned), by, order_by, True)

    def before(
        self, name: str, agg: RunningAggregate, value: Column
    ) -> "OrderedGroups":
        """Add column ``name``: the aggregate of ``value`` over the group's preceding rows, or null if none exist."""
        return self._scan(name, agg, value, F.asc)

    def after(self, name: str, agg: RunningAggregate, value: Column) -> "OrderedGroups":
        """Add column ``name``: the aggregate of ``value`` over the group's following rows, or null if none exist."""
        return self._scan(name, agg, value, F.desc)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows before computing subsequent aggregates."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the aggregate columns added so far."""
        return self._rows.drop(_SLICE, _WHOLE)

    def _scan(
        self,
        name: str,
        agg: RunningAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> "OrderedGroups":
        def agg_preceding(
            column: Column, by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*by).orderBy(*map(direction, order_by))
            return agg.aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self._sliced:
            return replace(
                self,
                _rows=self._rows.withColumn(
                    name, agg_preceding(value, self._by, self._order)
                ),
            )
        slice_keys = [*self._by, _SLICE]
        totals = self._rows.groupBy(*slice_keys).agg(
            agg.aggregate(value).alias("_total")
        )
        prefixes = totals.select(
            *slice_keys,
            agg_preceding(F.col("_total"), self._by, [_SLICE]).alias("_carried"),
        )
        # Only one group can span a slice boundary, so the broadcast has at most one row per slice.
        prefixes = F.broadcast(prefixes.where(F.isnotnull("_carried")))
        partials = self._rows.withColumn(
            name, agg_preceding(value, slice_keys, self._order)
        )
        joined = lookup_join(partials, prefixes, slice_keys, match_nulls=True)
        combined = joined.withColumn(name, agg.combine(F.col(name), F.col("_carried")))
        return replace(self, _rows=combined.drop("_carried"))

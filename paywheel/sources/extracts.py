"""Read payroll extracts from the personnel system by environment and payroll type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywheel.operators.columns import require_same_columns
from paywheel.schemas import EARNINGS, PAYROLL_TYPES
from paywheel.sources.base import Source, WarehouseSource

PRODUCTION = "production"
ACCEPTANCE = "acceptance"


class Extracts:
    """Extract reader with one source per environment. There is no period filter: the source determines the months."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]):
        self._spark = spark
        self._sources = dict(sources)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Extracts":
        """Create a reader for the production and acceptance extracts in the warehouse at ``data_dir``."""
        sources = {
            PRODUCTION: WarehouseSource(data_dir, "payroll_feed"),
            ACCEPTANCE: WarehouseSource(data_dir, "payroll_feed_acceptance"),
        }
        return cls(spark, sources)

    @property
    def environments(self) -> list[str]:
        """The names of the environments with a configured source."""
        return list(self._sources)

    def preview(self, environment: str, *payroll_types: int) -> DataFrame:
        """Read raw rows for the given payroll types (all rows by default) using the declared schema."""
        return (
            self._source(environment)
            .read(self._spark, EARNINGS)
            .where(_payroll_type_filter(payroll_types))
        )

    def fetch_checked(
        self, environment: str, expected_schema: StructType, *payroll_types: int
    ) -> DataFrame:
        """Return the same rows as ``preview``, ready to load. Raise ``ColumnMismatch`` if schema validation fails."""
        source = self._source(environment)
        type_filter = _payroll_type_filter(payroll_types)
        source_df = source.read(self._spark)
        require_same_columns(source_df.schema, expected_schema)
        return source.pin(source_df.toDF(*expected_schema.names).where(type_filter))

    def _source(self, environment: str) -> Source:
        if environment not in self._sources:
            raise ValueError(
                f"unknown environment {environment!r}; choose from {self.environments}"
            )
        return self._sources[environment]


def _payroll_type_filter(payroll_types: tuple[int, ...]) -> Column:
    if unknown := set(payroll_types) - set(PAYROLL_TYPES):
        raise ValueError(
            f"unknown payroll type {unknown.pop()!r}; choose from {sorted(PAYROLL_TYPES)}"
        )
    return F.col("payroll_type").isin(*payroll_types) if payroll_types else F.lit(True)

"""The source interface and the implementations that need no external connection."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paywheel.storage.table import Table
from paywheel.storage.warehouse import Warehouse


class Source(ABC):
    """A read-only data source maintained by an external system."""

    @abstractmethod
    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the source with ``schema``. Omit it to use the source's own schema, e.g. to detect schema drift."""

    def pin(self, df: DataFrame) -> DataFrame:
        """Return a stable snapshot of ``df``, read from this source, so that repeated scans give the same result."""
        return df


@dataclass(frozen=True)
class FileSource(Source):
    """A file or directory in any format supported by Spark."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        # Merge schemas so that schema validation sees columns present in only some of the files.
        return spark.read.load(
            self.location,
            self.format,
            schema,
            **{"mergeSchema": "true", **self.options}
        )


@dataclass(frozen=True)
class TableSource(Source):
    """A versioned or plain Parquet table at a given location."""

    location: str

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        table = Table(spark, self.location)
        if not table.latest():
            return FileSource(table.location).read(spark, schema)
        return table.read().to(schema) if schema else table.read()


@dataclass(frozen=True)
class WarehouseSource(Source):
    """A named table in a warehouse directory."""

    root: str
    name: str

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return TableSource(Warehouse(spark, self.root).location(self.name)).read(
            spark, schema
        )


@dataclass(frozen=True)
class CatalogSource(Source):
    """A table or view in the session's catalog."""

    name: str

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        df = spark.table(self.name)
        return df.to(schema) if schema else df

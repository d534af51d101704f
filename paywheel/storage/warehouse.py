"""A directory of named tables, with support for temporary sandbox clones."""

from pyspark.sql import DataFrame, SparkSession

from paywheel.schemas import SCHEMAS
from paywheel.storage.folder import Folder
from paywheel.storage.scratch import new_scratch_path
from paywheel.storage.table import Table, Version


class Warehouse:
    """Tables stored at ``<root>/<name>.parquet``, each either read-only plain Parquet or a versioned ``Table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}

    def location(self, name: str) -> str:
        """Return the path of the named table, whether or not it exists."""
        return f"{self.root}/{name}.parquet"

    def names(self) -> list[str]:
        """List the names of existing tables."""
        entries = Folder(self.spark, self.root).names()
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def table(self, name: str) -> Table:
        """Return a handle to the named versioned table, which need not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.location(name))
        return self._tables[name]

    def content(self, name: str) -> Version:
        """Return a table's current version, treating plain Parquet as a single part with the declared schema."""
        table = self.table(name)
        return table.content(SCHEMAS[name]) if name in SCHEMAS else table.current()

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read(self.content(name))

    def copy_to(self, root: str, *names: str) -> "Warehouse":
        """Create writable shallow clones of the named tables under ``root``.

        A clone shares the source's files and stores its own writes separately, so its cost is independent of size.
        """
        target = Warehouse(self.spark, root)
        for name in names:
            target.table(name).create_from(self.content(name))
        return target


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current version of a table in ``data_dir``."""
    return Warehouse(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the current version of each named table in ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def create_sandbox(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the named tables. Writes to it do not affect ``data_dir``."""
    return Warehouse(spark, data_dir).copy_to(
        new_scratch_path(spark, "sandbox"), *names
    )

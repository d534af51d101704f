"""Sets of data files, handled as DataFrames so that collected lists and query plans do not grow with table size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_NAMED_FILES = 1000


class FileSet(NamedTuple):
    """A subset of a table's files, identified by ``file_path``.

    Small sets are held in ``names``, which lets Spark prune files without opening them. Larger sets are stored as a
    table at ``location`` and applied with a join.
    """

    names: Sequence[str] = ()
    location: str | None = None

    @classmethod
    def of(cls, rows: DataFrame, spill_location: str) -> "FileSet":
        """Build the set of file paths in ``rows``, writing it to ``spill_location`` if it exceeds ``MAX_NAMED_FILES``."""
        paths = rows.select("file_path").distinct()
        collected_rows = paths.orderBy("file_path").take(MAX_NAMED_FILES + 1)
        if len(collected_rows) <= MAX_NAMED_FILES:
            return cls([row.file_path for row in collected_rows])
        paths.write.parquet(spill_location)
        return cls(location=spill_location)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``file_path`` row per file."""
        if self.location:
            return spark.read.schema("file_path string").parquet(self.location)
        return spark.sql(
            f"SELECT explode(CAST(array({self._quoted()}) AS array<string>)) AS file_path"
        )

    def filter(self, rows: DataFrame, *, inside: bool) -> DataFrame:
        """Keep the rows whose ``file_path`` is in the set, or exclude them if ``inside`` is false."""
        if self.location:
            paths = self.paths(rows.sparkSession).toDF("_listed")
            return rows.join(
                paths,
                F.col("file_path") == F.col("_listed"),
                "semi" if inside else "anti",
            )
        # A single SQL expression parses quickly regardless of the number of paths.
        is_in_set = (
            F.expr(f"file_path IN ({self._quoted()})") if self.names else F.lit(False)
        )
        return rows.where(is_in_set if inside else ~is_in_set)

    def _quoted(self) -> str:
        return ", ".join("'" + name.replace("'", r"\'") + "'" for name in self.names)


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return ``file_path, length, modificationTime`` for the data files under ``locations`` without opening them."""
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files.select("_metadata.file_path", "length", "modificationTime")


def fingerprint_files(spark: SparkSession, location: str) -> int:
    """Return a metadata hash that changes when a data file under ``location`` is added, removed or rewritten."""
    return (
        list_files(spark, [location])
        .agg(F.zeroifnull(F.bit_xor(F.xxhash64("*"))))
        .first()[0]
    )

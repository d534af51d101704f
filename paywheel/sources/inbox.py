"""Streaming source for a landing directory into which an upstream system moves files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paywheel.storage.folder import Folder


def watch_inbox(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``location``, using the declared ``schema``.

    ``max_batch_bytes`` splits a large backlog into several micro-batches. Files must be complete when they appear.
    """
    Folder(spark, location).make()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(location)

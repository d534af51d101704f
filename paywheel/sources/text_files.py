"""Read text files as numbered lines, the input format for parsing payroll exports and contact rosters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the UTF-8 files under ``location`` as ``file_id, line_no, value, file, changed_at``.

    ``file_id`` is a hash of the path. Large files are read in parallel blocks. Line numbers combine a line's position
    within its block with the cumulative line count of the preceding blocks, so no task has to process a whole file.
    """
    lines = materialize(
        spark.read.text(location, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_modification_time").alias("changed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        F.max("place").alias("last_place"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file").orderBy("block"))
    offsets = blocks.select(
        "file", "block", (last_line_no - F.col("last_place")).alias("offset")
    )
    return lookup_join(lines, offsets, ["file", "block"]).select(
        F.xxhash64("file").alias("file_id"),
        (F.col("place") + F.col("offset")).cast("int").alias("line_no"),
        "value",
        "file",
        "changed_at",
    )

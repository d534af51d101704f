"""Compact the small files left by incremental backup appends into one partition per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywheel.operators.compare import fingerprints
from paywheel.operators.joins import lookup_join
from paywheel.plans.backup.incremental import compared_parts
from paywheel.plans.control_totals import control_totals
from paywheel.schemas import EARNING_ID
from paywheel.session import override_settings
from paywheel.storage.scratch import materialize_with_metrics
from paywheel.storage.table import Table

DEFAULT_FILE_BYTES = 256 * 2**20
# Broadcast the compaction plan for up to this many input files; above that, use a shuffle join.
MAX_BROADCAST_FILES = 500_000
# Keep input partitions small: each task sorts its input, and rows are over ten times larger in memory than on disk.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class VerificationFailed(RuntimeError):
    """Raised when the rows of a rewritten table do not match the original."""


def compact_by_year(
    backup: Table, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact ``backup`` into files of about ``target_file_bytes`` and return control totals and file counts per year.

    Files with adjacent id ranges are merged, which preserves file skipping by id and never increases a year's file
    count. The new files are committed only after their fingerprint is verified against the old ones.

    Rows are sorted by id within each input partition and then streamed to their output file. Each file therefore
    consists of sorted runs that allow page skipping by id, and no task has to hold a whole file's rows in memory.
    """
    if target_file_bytes <= 0:
        raise ValueError("target_file_bytes must be positive")
    original = backup.read()
    with_files = _read_with_year(backup)
    plan, metrics = materialize_with_metrics(
        _merge_plan(with_files, target_file_bytes), files=F.count("*")
    )
    file_mapping = (
        F.broadcast(plan) if metrics["files"] <= MAX_BROADCAST_FILES else plan
    )
    sorted_runs = lookup_join(
        with_files, file_mapping, ["pay_year", "file_path"]
    ).sortWithinPartitions(EARNING_ID)
    rows = _one_task_per_new_file(sorted_runs, plan)
    with override_settings(backup.spark, _SMALL_PARTITION_CONF):
        backup.replace(
            rows.select(*original.columns, "pay_year"),
            partition_by="pay_year",
            verify=lambda rewritten: require_same_rows(original, rewritten),
            compared_parts=compared_parts(backup.current()),
        )
    compacted = _read_with_year(backup)
    files_before = plan.groupBy("pay_year").agg(F.count("*").alias("files_before"))
    files_after = compacted.groupBy("pay_year").agg(
        F.count_distinct("file_path").alias("files_after")
    )
    return (
        control_totals(compacted, ["pay_year"])
        .join(files_before, "pay_year")
        .join(files_after, "pay_year")
    )


def require_same_rows(original: DataFrame, rewritten: DataFrame) -> None:
    """Raise ``VerificationFailed`` unless both DataFrames have the same rows and duplicate counts."""
    before, after = (
        fingerprints(original, []).union(fingerprints(rewritten, [])).collect()
    )
    if before != after:
        raise VerificationFailed(
            f"the {after.n_rows} rewritten rows differ from the {before.n_rows} stored ones"
        )


def _read_with_year(backup: Table) -> DataFrame:
    return backup.read_with_files().withColumn("pay_year", F.year("period"))


def _merge_plan(with_files: DataFrame, target_file_bytes: int) -> DataFrame:
    """Map each (year, input file) pair to ``new_file``, the index of its output file within that year."""
    file_stats = with_files.groupBy("pay_year", "file_path", "file_size").agg(
        F.count("*").alias("n_rows"), F.min(EARNING_ID).alias("min_id")
    )
    file_fraction = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("file_path")
    )
    preceding = (
        Window.partitionBy("pay_year")
        .orderBy("min_id", "file_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_file = F.floor(F.zeroifnull(F.sum("bytes").over(preceding)) / target_file_bytes)
    return (
        file_stats.withColumn("bytes", file_fraction * F.col("file_size"))
        .withColumn("new_file", new_file)
        .withColumn(
            "new_file",
            F.dense_rank().over(Window.partitionBy("pay_year").orderBy("new_file")) - 1,
        )
        .select("pay_year", "file_path", "new_file")
    )


def _one_task_per_new_file(rows: DataFrame, plan: DataFrame) -> DataFrame:
    year_offsets, n_partitions = {}, 0
    for pay_year, max_file_index in (
        plan.groupBy("pay_year").agg(F.max("new_file")).collect()
    ):
        year_offsets[pay_year] = n_partitions
        n_partitions += max_file_index + 1
    if not n_partitions:
        return rows
    offset = F.map_from_arrays(
        F.lit(list(year_offsets)), F.lit(list(year_offsets.values()))
    )[F.col("pay_year")]
    return rows.repartitionById(n_partitions, offset + F.col("new_file"))

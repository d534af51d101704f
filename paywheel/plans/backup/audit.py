"""Audit drift between earnings and its backup, including changes that a key-based backup cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.bits import word_index
from paywheel.functions.money import sum_or_zero, sum_if
from paywheel.functions.rules import first_matching_label
from paywheel.operators.compare import (
    count_rows_per_side,
    find_differing_groups,
    fingerprints,
)
from paywheel.operators.joins import find_missing_rows, semi_join
from paywheel.operators.relational import labelled_union
from paywheel.schemas import EARNING_ID
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_table, read_tables, create_sandbox

ENTITY_PERIOD_KEYS = ["entity_code", "period"]


def find_mismatched_ids(earnings: DataFrame, backup: DataFrame) -> DataFrame:
    """Return each id whose values or duplicate counts differ between the tables, with the mismatch type and size.

    Nearly all rows match, so blocks of 64 ids are compared by fingerprint first, and only mismatched blocks are
    compared row by row.
    """
    sides = [
        df.withColumn("block", word_index(F.col(EARNING_ID)))
        for df in (earnings, backup)
    ]
    diff_blocks = materialize(find_differing_groups(*sides, ["block"]))
    counts = count_rows_per_side(
        *(
            semi_join(df, diff_blocks, "block", isolate=True).drop("block")
            for df in sides
        )
    )
    n_source = F.col("left_rows")
    n_backup = F.col("right_rows")
    per_id = counts.groupBy(EARNING_ID).agg(
        F.sum(n_source).alias("source_rows"),
        F.sum(n_backup).alias("backup_rows"),
        sum_or_zero(
            F.when(n_source != n_backup, F.col("amount") * (n_source - n_backup))
        ).alias("amount_gap"),
        F.bool_or((n_source == 0) | (n_backup == 0)).alias("one_sided"),
        F.bool_or(n_source != n_backup).alias("uneven"),
    )
    status = first_matching_label(
        {
            "not_backed_up": F.col("backup_rows") == 0,
            "only_in_backup": F.col("source_rows") == 0,
            "values_differ": F.col("one_sided"),
        },
        otherwise="copies_differ",
    )
    return per_id.where("uneven").select(
        EARNING_ID, status.alias("status"), "source_rows", "backup_rows", "amount_gap"
    )


def coverage(earnings: DataFrame, backup: DataFrame) -> DataFrame:
    """Count the rows per entity and month that are backed up, missing below the backup's maximum id, or above it."""
    sides = {
        "all": earnings.select(EARNING_ID, *ENTITY_PERIOD_KEYS),
        "unsaved": find_missing_rows(earnings, backup, EARNING_ID),
    }
    combined = labelled_union("side", sides).withColumn(
        "below_top",
        (F.col(EARNING_ID) < backup.agg(F.max(EARNING_ID)).scalar()).eqNullSafe(True),
    )
    is_missing = F.col("side") == "unsaved"
    has_id = F.isnotnull(EARNING_ID)
    return combined.groupBy(*ENTITY_PERIOD_KEYS).agg(
        F.count_if(~is_missing).alias("n_rows"),
        F.count_if(is_missing & ~has_id).alias("null_ids"),
        (F.count_if(~is_missing) - F.count_if(is_missing)).alias("backed_up"),
        F.count_if(is_missing & F.col("below_top")).alias("holes"),
        F.count_if(is_missing & ~F.col("below_top") & has_id).alias("beyond"),
        sum_if(is_missing).alias("amount_at_risk"),
    )


def compare_manifests(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare the source and backup ``fingerprints`` results for each entity and month."""
    source = source.withColumnsRenamed(
        {"n_rows": "source_rows", "fingerprint": "source_fingerprint"}
    )
    backup = backup.withColumnsRenamed(
        {"n_rows": "backup_rows", "fingerprint": "backup_fingerprint"}
    )
    return source.join(backup, ENTITY_PERIOD_KEYS, "full").select(
        *ENTITY_PERIOD_KEYS,
        F.zeroifnull("source_rows").alias("source_rows"),
        F.zeroifnull("backup_rows").alias("backup_rows"),
        "source_fingerprint",
        "backup_fingerprint",
        F.equal_null("source_fingerprint", "backup_fingerprint").alias("same"),
    )


def backup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every id whose rows differ between earnings and its backup."""
    return find_mismatched_ids(
        *read_tables(spark, data_dir, "earnings", "earnings_backup")
    )


def backup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backup coverage per entity and month, distinguishing gaps from normal backup lag."""
    return coverage(*read_tables(spark, data_dir, "earnings", "earnings_backup"))


def backup_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fingerprint manifests for earnings and its backup, then compare only the manifests."""
    sandbox = create_sandbox(spark, data_dir)

    def materialize_manifest(table_name: str) -> DataFrame:
        manifest = sandbox.table(f"{table_name}_manifest")
        return manifest.read(
            manifest.replace(
                fingerprints(
                    read_table(spark, data_dir, table_name), ENTITY_PERIOD_KEYS
                )
            )
        )

    return compare_manifests(
        materialize_manifest("earnings"), materialize_manifest("earnings_backup")
    )

"""Detect missing loads and deleted rows from the key sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.bloom import build_bloom_filter, filter_definitely_absent
from paywheel.operators.key_ranges import find_missing_ranges, find_sequence_gaps
from paywheel.schemas import EARNING_ID
from paywheel.storage.warehouse import read_tables, create_sandbox


def probe_bloom_filter(earnings: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the row count for each id that is definitely absent from the backup's Bloom filter."""
    absent_df = filter_definitely_absent(
        earnings.select(EARNING_ID), bloom_filter, EARNING_ID
    )
    return absent_df.groupBy(EARNING_ID).agg(F.count("*").alias("n_rows"))


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids missing from the backup into ranges, to distinguish missing loads from individual missing rows."""
    ranges_df = find_missing_ranges(
        *read_tables(spark, data_dir, "earnings", "earnings_backup"), EARNING_ID
    )
    return ranges_df.withColumnsRenamed(
        {"first_key": "first_id", "last_key": "last_id", "n_keys": "n_ids"}
    )


def key_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the earnings id sequence. Backup ids within a gap indicate deleted rows."""
    gaps_df = find_sequence_gaps(
        *read_tables(spark, data_dir, "earnings", "earnings_backup"), EARNING_ID
    )
    return gaps_df.selectExpr(
        "gap_start",
        "gap_end",
        "gap_end - gap_start + 1 AS gap_size",
        "other_keys AS ids_in_backup",
    )


def approx_backup_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all ids missing from a remote backup, using a stored Bloom filter of under two bytes per backup row."""
    earnings, backup = read_tables(spark, data_dir, "earnings", "earnings_backup")
    bloom_table = create_sandbox(spark, data_dir).table("backup_key_summary")
    bloom_table.replace(build_bloom_filter(backup, EARNING_ID))
    return probe_bloom_filter(earnings, bloom_table.read())

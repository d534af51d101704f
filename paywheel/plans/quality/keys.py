"""Validate the key constraints that the backup, import and sync jobs rely on but that are not enforced anywhere."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paywheel.functions.bits import bit_mask, has_key, word_index
from paywheel.functions.rules import first_matching_label
from paywheel.functions.text import normalise_registration
from paywheel.operators.compare import deduplicate_by_key
from paywheel.operators.joins import anti_join, lookup_join
from paywheel.operators.packing import pack_keys
from paywheel.operators.relational import labelled_union
from paywheel.schemas import EARNING_ID
from paywheel.storage.scratch import materialize
from paywheel.storage.table import Table
from paywheel.storage.warehouse import read_table, create_sandbox

KEY_COLUMNS = {
    "earnings": EARNING_ID,
    "earnings_backup": EARNING_ID,
    "payroll_feed": EARNING_ID,
    "employees": "registration",
    "employment_status": "registration",
}

# A bitmap with this many slots is at most 4 MB to broadcast, regardless of table size.
_FILTER_SLOTS = 2**24


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of completeness and uniqueness metrics for ``key``.

    Only duplicate keys can have conflicting rows, so keys are first counted per block, and full rows are compared only
    for blocks with more rows than distinct keys.
    """
    block, n_keys = _key_blocks(df, key)
    df = df.withColumn("_block", block)
    key_not_null = F.isnotnull("_block")
    observation = Observation()
    blocks = df.groupBy("_block").agg(
        F.count("*").alias("n_rows"), n_keys.alias("n_keys")
    )
    metrics = {
        "n_rows": F.col("n_rows"),
        "null_keys": F.when(~key_not_null, F.col("n_rows")),
        "distinct_keys": F.when(key_not_null, F.col("n_keys")),
    }
    blocks = blocks.observe(
        observation,
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()),
    )
    duplicate_blocks = materialize(
        blocks.where(key_not_null).where("n_rows > n_keys").select("_block")
    )
    # A key outside those blocks has exactly one row.
    max_rows_per_key = F.coalesce(
        F.max("copies"), F.lit(1 if observation.get["distinct_keys"] else 0)
    )
    return deduplicate_by_key(
        _prefilter_by_blocks(df.where(key_not_null), duplicate_blocks).drop("_block"),
        key,
    ).agg(
        F.lit(key).alias("key_column"),
        *(F.lit(observation.get[name]).cast("bigint").alias(name) for name in metrics),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("disputed").alias("disputed_keys"),
        max_rows_per_key.alias("max_rows_per_key"),
    )


def make_key_unique(earnings: DataFrame, clean_table: Table, quarantine: Table) -> None:
    """Write one row per id whose rows are all identical, and quarantine the rest. Conflicts are not resolved."""
    deduplicated = deduplicate_by_key(
        earnings.where(F.isnotnull(EARNING_ID)), EARNING_ID
    ).where("NOT disputed")
    clean_earnings = clean_table.read(
        clean_table.replace(deduplicated.drop("disputed"))
    )
    reason = first_matching_label(
        {"null_id": F.isnull(EARNING_ID)}, otherwise="disputed_id"
    )
    quarantine.replace(
        anti_join(earnings, clean_earnings, EARNING_ID, isolate=True).withColumn(
            "reason", reason
        )
    )


def find_unknown_registrations(
    tables: Mapping[str, DataFrame], employees: DataFrame
) -> DataFrame:
    """Per table, the registrations that no employee has, with the one that differs only in spaces and zeros."""
    referenced = labelled_union(
        "source_table", {name: df.select("registration") for name, df in tables.items()}
    )
    counts = (
        referenced.where(F.isnotnull("registration"))
        .groupBy(*referenced.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    join_key = normalise_registration("registration").alias("core")
    unique_match = F.when(
        F.min("registration") == F.max("registration"), F.min("registration")
    )
    suggestions = employees.groupBy(join_key).agg(
        unique_match.alias("suggested_registration")
    )
    return lookup_join(
        anti_join(counts, employees, "registration").select("*", join_key),
        suggestions,
        "core",
    ).drop("core")


def key_constraint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's key for nulls and duplicates."""
    profiles = {
        name: profile_key(read_table(spark, data_dir, name), key)
        for name, key in KEY_COLUMNS.items()
    }
    return labelled_union("table_name", profiles)


def dedupe_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return earnings deduplicated by id, quarantining null ids and conflicting duplicates."""
    sandbox = create_sandbox(spark, data_dir)
    clean_table = sandbox.table("earnings_clean")
    make_key_unique(
        read_table(spark, data_dir, "earnings"),
        clean_table,
        sandbox.table("earnings_quarantine"),
    )
    return clean_table.read()


def unmatched_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations that an exact join to the register misses, with the number probably meant."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("earnings", "payroll_feed", "employment_status")
    }
    return find_unknown_registrations(tables, read_table(spark, data_dir, "employees"))


def _key_blocks(df: DataFrame, key: str) -> tuple[Column, Column]:
    """Return expressions for a key's block and the distinct key count per block.

    Integer keys are grouped 64 to a block; other types get one block per key.
    """
    if isinstance(df.schema[key].dataType, IntegralType):
        return word_index(F.col(key)), F.bit_count(F.bit_or(bit_mask(F.col(key))))
    return F.col(key), F.lit(1)


def _prefilter_by_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter ``df`` to ``blocks`` with a broadcast bitmap, without shuffling it.

    Hash collisions can cause false positives, but each block is kept or dropped in full.
    """
    slot = F.pmod(F.xxhash64("_block"), _FILTER_SLOTS)
    is_bit_set = (F.col("_word") == word_index(slot)) & has_key(F.col("_bits"), slot)
    return df.join(
        F.broadcast(pack_keys(blocks, slot).toDF("_word", "_bits")),
        is_bit_set,
        "left_semi",
    )

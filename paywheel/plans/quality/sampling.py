"""Sample payments for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.operators.packing import distinct_keys
from paywheel.schemas import EARNING_ID
from paywheel.storage.warehouse import read_table

_STRATUM = ["entity_code", "period"]


def draw_stratified_sample(earnings: DataFrame, seed: int, size: int) -> DataFrame:
    """Uniformly sample up to ``size`` distinct ids per entity and month.

    Ids are ranked by a seeded hash, so the sample is deterministic for a given seed regardless of row order or retries.
    Spark applies the limit per partition before the shuffle, so a large entity is never shuffled in full to one task.
    """
    ids = distinct_keys(earnings, EARNING_ID, by=_STRATUM)
    sample_window = Window.partitionBy(*_STRATUM).orderBy(
        F.xxhash64(F.lit(seed), *_STRATUM, EARNING_ID), EARNING_ID
    )
    ranked = ids.select(
        *_STRATUM, F.row_number().over(sample_window).alias("draw_no"), EARNING_ID
    )
    stratum_sizes = ids.groupBy(*_STRATUM).agg(F.count("*").alias("stratum_ids"))
    return ranked.where(F.col("draw_no") <= size).join(stratum_sizes, _STRATUM)


def audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, size: int = 5
) -> DataFrame:
    """Draw a reproducible random sample of payments, stratified by entity and month."""
    return draw_stratified_sample(read_table(spark, data_dir, "earnings"), seed, size)

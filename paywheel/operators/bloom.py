"""A distributed Bloom filter stored as a DataFrame, so it does not have to fit on a single machine.

Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one block of eight 64-bit words and
sets one bit per word. The filter is built by aggregating by block and probed by joining on block.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.functions.bits import bit_mask, has_key
from paywheel.operators.joins import lookup_join
from paywheel.operators.packing import distinct_keys

# Each block takes 72 bytes including its index (1.8 bytes per key), with a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40
_WORDS = [f"word{index}" for index in range(8)]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of non-null integer keys: one row per non-empty block, with the size in ``n_blocks``."""
    key_col = F.col(key)
    n_blocks = F.lit(df.count() // KEYS_PER_BLOCK + 1).cast("bigint")
    return (
        distinct_keys(df, key)
        .select(key, _block_index(key_col, n_blocks))
        # A task rarely has two keys in the same block, so raw keys are cheaper to shuffle than partial aggregates.
        .repartition("block")
        .groupBy("block")
        .agg(
            *(
                F.bit_or(bit_mask(bit_hash)).alias(word)
                for word, bit_hash in _bit_hashes(key_col).items()
            )
        )
        .withColumn("n_blocks", n_blocks)
    )


def filter_definitely_absent(
    df: DataFrame, bloom_filter: DataFrame, key: str
) -> DataFrame:
    """Return rows whose non-null key is definitely not in the filter. False positives exclude a few absent keys."""
    key_col = F.col(key)
    n_blocks = F.coalesce(bloom_filter.select("n_blocks").limit(1).scalar(), F.lit(1))
    probe_df = df.where(F.isnotnull(key)).select("*", _block_index(key_col, n_blocks))
    maybe_present = reduce(
        and_,
        (
            has_key(F.col(word), bit_hash)
            for word, bit_hash in _bit_hashes(key_col).items()
        ),
    )
    return (
        lookup_join(probe_df, bloom_filter.drop("n_blocks"), "block", isolate=True)
        .where(~maybe_present)
        .select(*df.columns)
    )


def _block_index(key: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), n_blocks).alias("block")


def _bit_hashes(key: Column) -> dict[str, Column]:
    """Return one hash per word, whose lowest six bits give the key's bit position in that word."""
    key_hash = F.xxhash64(F.lit("bits"), key.cast("bigint"))
    return {
        word: F.shiftright(key_hash, 6 * index) for index, word in enumerate(_WORDS)
    }

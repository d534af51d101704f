"""Bitmaps of integer keys in 64-bit words: key ``k`` is bit ``k & 63`` of word ``k >> 6``.

Sequentially assigned keys are dense, so a bitmap is up to 64 times smaller than a list of keys.
Sparse and negative keys are also supported, without the space saving.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(key: Column) -> Column:
    """Return the index of the word containing ``key``."""
    return F.shiftright(key.cast("bigint"), 6)


def bit_mask(key: Column) -> Column:
    """Return a mask with only the bit for ``key`` set."""
    return _shift_left_by_key(key, 1)


def has_key(bits: Column, key: Column) -> Column:
    """Return whether the bit for ``key`` is set in ``bits``; false if either is null."""
    return F.coalesce(bits.bitwiseAND(bit_mask(key)) != 0, F.lit(False))


def without(bits: Column, mask: Column) -> Column:
    """Return ``bits`` with the bits set in ``mask`` cleared."""
    return bits.bitwiseAND(F.bitwise_not(mask))


def bits_below(bits: Column, key: Column) -> Column:
    """Return ``bits`` with the bit for ``key`` and all higher bits cleared."""
    return without(bits, _shift_left_by_key(key, -1))


def highest_key(word_idx: Column, bits: Column) -> Column:
    """Return the highest key set in a word, or null if no bits are set."""
    return F.when(bits != 0, F.shiftleft(word_idx, 6) + (F.length(F.bin(bits)) - 1))


def _shift_left_by_key(key: Column, pattern: int) -> Column:
    return F.call_function(
        "shiftleft", F.lit(pattern).cast("bigint"), key.bitwiseAND(63).cast("int")
    )

"""Skew-resistant joins for data where a hot key or the null key accounts for a large share of the rows.

Adaptive query execution (AQE) splits skewed partitions based on their size in bytes. This misses skew caused by
duplicate rows, which compress to almost nothing. When the left side is a stored, uncleaned table, pass
``isolate=True``: hot keys are then detected by sampling, and rows with a hot or null key bypass the shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paywheel.functions.bits import has_key, without, word_index
from paywheel.operators.packing import pack_keys, pack_both_sides
from paywheel.operators.relational import labelled_union
from paywheel.operators.sizing import (
    fits_broadcast,
    find_hot_keys,
    is_small,
    shuffle_partitions,
    should_broadcast,
)
from paywheel.storage.scratch import materialize, materialize_with_metrics

Keys = str | Sequence[str]

_PRESENT = "_present"
# Target rows per salt bucket. For a given key, a task joins about this many rows from each side.
_ROWS_PER_SLICE = 2000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    match_nulls: bool = False,
    isolate: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have at most one row per key, preserving the column order of ``rows``.

    Only ``rows`` can be skewed, and AQE splits skewed partitions only if both sides come directly from a shuffle.
    ``lookup`` is usually an aggregate on the join key, so with ``=`` Spark would reuse its partitioning and skip the
    skew optimization. Null-safe equality requires a different partitioning, which keeps the optimization available.

    Callers that have already separated out the hot keys can instead set the partition count with ``tasks``. Input
    that already has that many partitions on the join key is not reshuffled.
    """
    if tasks and (match_nulls or isolate):
        raise ValueError("tasks cannot be combined with match_nulls or isolate")
    aliases = {key: f"_lookup_{key}" for key in _as_list(on)}
    if not match_nulls:
        for key in aliases:
            lookup = lookup.where(F.isnotnull(key))
    lookup = lookup.withColumnsRenamed(aliases)
    null_safe_eq = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]

    null_key = F.lit(False) if match_nulls else reduce(or_, map(F.isnull, aliases))
    if how in ("inner", "left_semi"):
        rows, null_key = rows.where(~null_key), F.lit(False)
    if isolate and not (is_small(lookup) or is_small(rows)):
        key_hash = F.xxhash64(*aliases)
        hot_hashes = find_hot_keys(rows.where(~null_key), key_hash)
        lookup_keys = [
            F.col(alias).try_cast(rows.schema[key].dataType)
            for key, alias in aliases.items()
        ]
        # The broadcast is small: one row per hot key. If there are none, Spark removes this join from the plan.
        hot_lookup = F.broadcast(
            lookup.where(F.xxhash64(*lookup_keys).isin(hot_hashes))
        )
        is_hot = null_key | key_hash.isin(hot_hashes)
        hot_joined = rows.where(is_hot).join(hot_lookup, null_safe_eq, how)
        joined = hot_joined.union(rows.where(~is_hot).join(lookup, null_safe_eq, how))
    elif tasks:
        keys_eq = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        joined = rows.repartition(tasks, *aliases).join(
            lookup.repartition(tasks, *aliases.values()), keys_eq, how
        )
    else:
        joined = rows.join(lookup, null_safe_eq, how)
    return joined.drop(*aliases.values())


def mark_present(
    rows: DataFrame,
    others: DataFrame,
    on: Keys,
    flag_col: str,
    *,
    match_nulls: bool = False,
    isolate: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``others``, without duplicating rows.

    The keys of ``others`` are deduplicated before the shuffle; a single integer key is packed into 64-bit bitmap words.
    """
    keys = _as_list(on)
    if match_nulls or len(keys) > 1 or not _has_integral_key(rows, others, keys[0]):
        distinct_keys = (
            others.select(*keys).distinct().withColumn(flag_col, F.lit(True))
        )
        joined = lookup_join(
            rows,
            distinct_keys,
            keys,
            match_nulls=match_nulls,
            isolate=isolate,
            tasks=tasks,
        )
        return joined.withColumn(flag_col, F.isnotnull(flag_col))
    key = F.col(keys[0])
    bitmap = pack_keys(others, key).toDF("_word", "_bits")
    if isolate and should_broadcast(bitmap, to=rows, row_bytes=16, best_reduction=16):
        bitmap, isolate = F.broadcast(bitmap), False
    joined = lookup_join(
        rows.withColumn("_word", word_index(key)),
        bitmap,
        "_word",
        isolate=isolate,
        tasks=tasks,
    )
    return joined.withColumn(flag_col, has_key(F.col("_bits"), key)).drop(
        "_word", "_bits"
    )


def semi_join(
    rows: DataFrame, others: DataFrame, on: Keys, **options: bool | int
) -> DataFrame:
    """Return the rows whose key exists in ``others``. ``options`` are passed to ``mark_present``."""
    return (
        mark_present(rows, others, on, _PRESENT, **options)
        .where(_PRESENT)
        .drop(_PRESENT)
    )


def anti_join(
    rows: DataFrame, others: DataFrame, on: Keys, **options: bool | int
) -> DataFrame:
    """Return the rows whose key is not in ``others``. Null keys are kept unless matched through ``match_nulls``."""
    return (
        mark_present(rows, others, on, _PRESENT, **options)
        .where(~F.col(_PRESENT))
        .drop(_PRESENT)
    )


def semi_join_bitmap(rows: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is set in ``bitmap`` (``word, bits``), adding any extra numeric columns it has.

    The bitmap is materialized and counted. If it is small enough to broadcast, ``rows`` is not shuffled.
    """
    bitmap, metrics = materialize_with_metrics(
        bitmap.withColumnsRenamed({"word": "_word", "bits": "_bits"}), n=F.count("*")
    )
    can_broadcast = fits_broadcast(bitmap, 8 * len(bitmap.columns) * metrics["n"])
    indexed = rows.withColumn("_word", word_index(F.col(key)))
    joined = lookup_join(
        indexed,
        F.broadcast(bitmap) if can_broadcast else bitmap,
        "_word",
        "inner",
        isolate=not can_broadcast,
    )
    return joined.where(has_key(F.col("_bits"), F.col(key))).drop("_word", "_bits")


def find_missing_rows(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Anti-join two large DataFrames that share most of their keys, such as a table and its backup.

    Keys above the maximum in ``others`` need only a filter, which is pushed down to the scan. For the rest, the key
    bitmaps of both sides are compared, and only words with a missing key are joined back to ``rows``.
    """
    if not _has_integral_key(rows, others, key) or is_small(others.select(key)):
        return anti_join(rows, others, key, isolate=True)
    max_key = others.agg(F.max(key)).first()[0]
    if max_key is None:
        return rows
    in_range = rows.where(F.col(key) <= max_key)
    out_of_range = rows.where(F.isnull(key) | (F.col(key) > max_key))
    missing = pack_both_sides(in_range, others, key).select(
        "word", without(F.col("own"), F.col("other")).alias("bits")
    )
    return out_of_range.union(
        semi_join_bitmap(in_range, missing.where("bits <> 0"), key)
    )


def not_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows that satisfy SQL's ``key NOT IN (SELECT key FROM others)``.

    If ``others`` is empty, all rows are returned, including null keys; if it contains a null key, none are. Spark
    would run the SQL form by broadcasting all keys of ``others``, regardless of size. Here two EXISTS subqueries
    handle the special cases, and ``find_missing_rows`` handles the rest.
    """
    has_rows = others.exists()
    has_null_key = others.where(F.isnull(key)).exists()
    passes_null_check = ~has_null_key & (F.isnotnull(key) | ~has_rows)
    return find_missing_rows(rows, filter_to_key_range(others, rows, key), key).where(
        passes_null_check
    )


def filter_to_key_range(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter ``existing`` to the rows between the minimum and maximum key of ``incoming``, inclusive.

    The bounds are pushed down to the Parquet reader, so if keys increase with each load, other loads are skipped.
    """
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return existing.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def inner_equi_join(
    left: DataFrame, right: DataFrame, on: Keys, condition: Column | None = None
) -> DataFrame:
    """Inner join on non-null keys and filter by ``condition``, returning the left columns followed by the right ones.

    A key with many rows on both sides produces far more output than AQE expects from its input size. Rows are
    therefore counted per key, and hot keys are salted on both sides so that any task can join any pair of buckets.
    """
    keys = _as_list(on)
    sides = {"left": left, "right": right}
    n_buckets = {
        side: F.ceil(F.count_if(F.col("_side") == side) / _ROWS_PER_SLICE)
        for side in sides
    }
    buckets = labelled_union(
        "_side", {side: rows.select(*keys).dropna() for side, rows in sides.items()}
    ).groupBy(*keys)
    buckets = buckets.agg(
        *(count.alias(f"_{side}_slices") for side, count in n_buckets.items())
    )
    hot_keys = buckets.where("_left_slices * _right_slices > 1")
    if hot_keys.isEmpty():
        joined = left.join(right, keys)
    else:
        hot_keys = materialize(hot_keys)
        salted_keys = [*keys, "_left_slice", "_right_slice"]
        salted = (
            _sliced(left, hot_keys, "left", "right")
            .repartition(shuffle_partitions(left), *salted_keys)
            .hint("merge")
        )
        salted = salted.join(
            _sliced(right, hot_keys, "right", "left").repartition(
                shuffle_partitions(left), *salted_keys
            ),
            salted_keys,
        )
        joined = left.join(hot_keys, keys, "anti").join(
            right.join(hot_keys, keys, "anti"), keys
        )
        joined = joined.unionByName(salted.select(*joined.columns))
    joined = joined.select(
        *left.columns, *(column for column in right.columns if column not in keys)
    )
    return joined if condition is None else joined.where(condition)


def _sliced(rows: DataFrame, hot_keys: DataFrame, side: str, other: str) -> DataFrame:
    """Assign each hot-key row to a salt bucket on its own side and replicate it for every bucket of the other side."""
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), f"_{side}_slices")
    # Duplicate rows differ only by position, so materialize their salts to keep them stable across task retries.
    salted = materialize(
        rows.join(hot_keys, hot_keys.columns[:-2]).withColumn(f"_{side}_slice", salt)
    )
    salted = salted.withColumn(
        f"_{other}_slice",
        F.explode(F.sequence(F.lit(0), F.col(f"_{other}_slices") - 1)),
    )
    return salted.drop("_left_slices", "_right_slices")


def _has_integral_key(rows: DataFrame, others: DataFrame, key: str) -> bool:
    return all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (rows, others)
    )


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)

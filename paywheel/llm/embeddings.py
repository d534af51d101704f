"""Near-duplicate vector detection with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel 2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance epsilon. Distinct vectors are
projected onto the top principal axes, sorted by their cell in a grid of width epsilon, and self-joined: a pair of
intervals is pruned if their bounding boxes are more than epsilon apart, and split recursively otherwise. Projection
never increases a distance, so there are no false negatives. The upper levels of the recursion run as Spark joins and
the lower levels run inside tasks.

How much is pruned depends on the data. If a group's vectors are spread evenly over many dimensions, little can be
pruned and the cost is quadratic in the group size, though the work is still distributed across all tasks.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.llm.arrays import ragged_indices, iter_slices
from paywheel.llm.batches import SLICE_BYTES, apply_kernel
from paywheel.llm.groups import merge_roots, with_component_ids
from paywheel.operators.joins import lookup_join
from paywheel.operators.sizing import shuffle_partitions
from paywheel.storage.scratch import materialize, materialize_with_metrics

_N_AXES = 8
_FAN_OUT = 32
_LEAF_SIZE = 256
# Each block is shuffled once per nearby block, so large tables use larger blocks, up to this many vector components.
_BLOCK_COMPONENTS = 1 << 20
_MIN_BLOCK_SIZE = 2048
# monotonically_increasing_id() puts the partition id in the upper bits and the row position in this many lower bits.
_POSITION_BITS = 33


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Link all vectors whose cosine similarity, computed in double precision, is at least ``min_cosine``.

    Returns one row per input row with the id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether that is the row's own id). A null id is never
    kept, and duplicate rows link to each other.

    Vectors are only compared if they have the same dimension and, when ``within`` is set, the same non-null value in
    that column. Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Each task holds two blocks of ``block_size`` distinct vectors at a time, at most a few megabytes by default.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_float32 = df.select(vector).dtypes[0][1] == "array<float>"
    df = df.select(
        F.col(vec_id).alias("id"),
        (F.col(within) if within else F.lit(0)).alias("label"),
        F.col(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "vector").alias(salt) for salt in "ab")
    )

    distinct = df.where(is_valid).groupBy("label", "vector")
    distinct = distinct.agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        digest.alias("digest"),
    )
    # Add a tolerance so rounding errors cannot prune a true match.
    epsilon = sqrt(2 - 2 * min_cosine) + 1e-6
    ordered, n_blocks = _with_grid_order(distinct, epsilon, block_size)
    linked = materialize(_join_blocks(ordered, n_blocks, min_cosine, epsilon))

    links = linked.select(F.col("node").alias("a"), F.col("root").alias("b"))
    nodes = with_component_ids(
        ordered.select("node", "first_id", "copies", "digest"), links
    )
    nodes = lookup_join(
        nodes, linked.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    keyed = materialize(df.select("id", F.when(is_valid, digest).alias("digest")))
    joined = lookup_join(keyed, materialize(nodes), "digest", isolate=True)
    component_id = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(vec_id),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as columns, zero-padded if ``n_dims`` is too small."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            for chunk in iter_slices(batch["vector"], SLICE_BYTES):
                augmented = np.column_stack(
                    [_unit_vectors(chunk, n_dims), np.ones(len(chunk))]
                )
                sums += augmented.T @ augmented
        indices = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"entry": indices, "sum": sums.ravel()[indices]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_moments, "entry long, sum double"
    )
    indices, totals = partial_sums.groupBy("entry").sum("sum").toArrow().columns
    sums = np.zeros((n_dims + 1, n_dims + 1))
    sums.flat[indices.to_numpy()] = totals.to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.pad(np.linalg.eigh(scatter, "L")[1][:, ::-1], ((0, 0), (0, _N_AXES)))[
        :, :_N_AXES
    ]


def candidate_interval_pairs(
    boxes: DataFrame, n_intervals: int, epsilon: float
) -> DataFrame:
    """Return ``group, a, b`` for each group's interval pairs ``a <= b`` with bounding boxes within ``epsilon``.

    Each box spans ``low`` to ``high``. Child intervals are only paired if their parents are a candidate pair.
    """
    if n_intervals == 1:
        return boxes.select(
            "group", F.col("interval").alias("a"), F.col("interval").alias("b")
        )
    children = boxes.select(
        "group",
        F.expr(f"`interval` div {_FAN_OUT}").alias("whole"),
        "interval",
        "low",
        "high",
    )
    pairs = candidate_interval_pairs(
        _bounding_boxes(children, "whole", "low", "high"),
        ceil(n_intervals / _FAN_OUT),
        epsilon,
    )
    for side in "ab":
        pairs = pairs.join(
            children.toDF("group", side, f"part_{side}", f"low_{side}", f"high_{side}"),
            ["group", side],
        )
    gaps = (
        f"greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0)"
        for axis in range(_N_AXES)
    )
    candidates = pairs.where("part_a <= part_b").where(
        sum(F.expr(gap) ** 2 for gap in gaps) <= epsilon**2
    )
    return candidates.select("group", "part_a", "part_b").toDF("group", "a", "b")


def candidate_leaf_pairs(
    points: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals from ``a`` and ``b`` that may contain points within ``epsilon`` of each other.

    ``a`` must equal or precede ``b``.
    """
    gaps = np.maximum(
        points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
    )
    if a.start > b.start or np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    child_pairs = [
        (left, right) for left in _split_interval(a) for right in _split_interval(b)
    ]
    if len(child_pairs) == 1:
        yield a, b
    else:
        for left, right in child_pairs:
            yield from candidate_leaf_pairs(points, left, right, epsilon)


def _with_grid_order(
    distinct: DataFrame, epsilon: float, block_size: int | None
) -> tuple[DataFrame, int]:
    """Sort vectors in grid order, adding ``group``, the projected ``point``, and ``node`` and ``block`` ids."""
    distinct, metrics = materialize_with_metrics(
        distinct, vectors=F.count("*"), width=F.max(F.size("vector"))
    )
    axes = principal_axes(distinct, metrics["width"] or 1)
    vectors_per_task = metrics["vectors"] // shuffle_partitions(distinct)
    block_size = block_size or max(
        _MIN_BLOCK_SIZE, min(vectors_per_task // 2, _BLOCK_COMPONENTS // len(axes))
    )

    def project(vectors: pa.Array) -> tuple[pa.Array]:
        return (
            pa.FixedSizeListArray.from_arrays(
                (_unit_vectors(vectors, len(axes)) @ axes).ravel(), _N_AXES
            ),
        )

    projected = apply_kernel(distinct, F.col("vector"), project, "point array<double>")
    projected = projected.withColumn(
        "group", F.struct("label", F.size("vector").alias("width"))
    ).drop("label")
    cells = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    numbered = projected.orderBy("group", cells, "point", "digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    partition = F.shiftright("node", _POSITION_BITS)
    block = F.expr(f"node % {1 << _POSITION_BITS} div {block_size}")
    ordered, max_ids = materialize_with_metrics(
        numbered, partition=F.max(partition), block=F.max(block)
    )
    n_partitions, blocks_per_partition = (
        (max_ids[name] or 0) + 1 for name in ("partition", "block")
    )
    return (
        ordered.withColumn("block", partition * blocks_per_partition + block),
        n_partitions * blocks_per_partition,
    )


def _join_blocks(
    ordered: DataFrame, n_blocks: int, min_cosine: float, epsilon: float
) -> DataFrame:
    """Compare candidate block pairs and return ``node, links, root`` for each linked vector in each pair."""
    members = F.sort_array(
        F.collect_list(F.struct("node", "copies", "point", "vector"))
    )
    blocks = ordered.groupBy("group", "block").agg(members)
    pairs = candidate_interval_pairs(
        materialize(_bounding_boxes(ordered, "block", "point", "point")),
        n_blocks,
        epsilon,
    )
    for side in "ab":
        pairs = pairs.join(
            blocks.toDF("group", side, f"members_{side}").hint("merge"), ["group", side]
        )
    tiles = pairs.select(
        "members_a",
        F.when(F.col("a") != F.col("b"), F.col("members_b")).alias("members_b"),
    )
    return tiles.mapInArrow(
        partial(_link_tiles, min_cosine, epsilon), "node long, links long, root long"
    )


def _link_tiles(
    min_cosine: float, epsilon: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        block_a, block_b = (block.flatten() for block in tile.columns)
        nodes, copies, points, vectors = (
            pa.concat_arrays(pair) for pair in zip(block_a.flatten(), block_b.flatten())
        )
        nodes = nodes.to_numpy()
        copies = copies.to_numpy()
        points = points.flatten().to_numpy().reshape(-1, _N_AXES)
        normalized = _unit_vectors(vectors, len(vectors[0]))
        n_links = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        left = slice(0, len(block_a))
        for a, b in candidate_leaf_pairs(
            points,
            left,
            slice(len(block_a), len(nodes)) if len(block_b) else left,
            epsilon,
        ):
            is_similar = normalized[a] @ normalized[b].T >= min_cosine
            i, j = np.nonzero(np.triu(is_similar, 1) if a == b else is_similar)
            i, j = i + a.start, j + b.start
            np.add.at(n_links, i, copies[j])
            np.add.at(n_links, j, copies[i])
            roots = merge_roots(roots, i, j)
        yield pa.record_batch(
            {"node": nodes, "links": n_links, "root": nodes[roots]}
        ).filter(pa.array(n_links > 0))


def _bounding_boxes(
    df: DataFrame, interval_col: str, low_col: str, high_col: str
) -> DataFrame:
    def aggregate_per_axis(agg_func, column: str) -> Column:
        return F.array(*(agg_func(F.col(column)[axis]) for axis in range(_N_AXES)))

    grouped = df.groupBy("group", F.col(interval_col).alias("interval"))
    return grouped.agg(
        aggregate_per_axis(F.min, low_col).alias("low"),
        aggregate_per_axis(F.max, high_col).alias("high"),
    )


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_SIZE
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def _unit_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Zero-pad the vectors to ``n_dims`` and L2-normalize them. Scaling in two steps avoids overflow and underflow."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[ragged_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

from math import inf, nan

import numpy as np
import pytest

from paywheel.llm.embeddings import (
    candidate_interval_pairs,
    candidate_leaf_pairs,
    find_near_duplicate_vectors,
    principal_axes,
)
from paywheel.llm.queries import embedding_groups
from paywheel.llm.statements import EMBEDDING_GROUPS_SQL
from paywheel.session import override_settings
from tests.llm.support import (
    assert_matches_sql,
    reference_components,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_clusters(vectors, labels, min_cosine):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_components(len(unit_vectors), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (n_links, root) in enumerate(zip(adjacency.sum(axis=1), roots))
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_size"), [(3, 0.995, 16), (64, 0.93, None)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, width, min_cosine, block_size
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(300, width))[rng.integers(300, size=1500)] + rng.normal(
        0, 0.27, (1500, width)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    labels = (rng.random(1500) < 0.2).astype(int)
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(zip(range(1500), vectors.tolist(), labels.tolist()))
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = find_near_duplicate_vectors(
            vectors_df, min_cosine, within="label", block_size=block_size
        ).collect()
    assert sorted(actual) == brute_force_clusters(vectors, labels, min_cosine)


def test_first_principal_axis_has_highest_variance(spark):
    vectors_df = make_df(
        spark, "vector array<double>", [([5, y, 0.01 * (y % 2)],) for y in range(-3, 4)]
    )
    axes = principal_axes(vectors_df, 3)
    assert abs(axes[1, 0]) > 0.99 and np.allclose(axes @ axes.T, np.eye(3))


def test_prunes_distant_intervals_at_every_level(spark):
    bounding_boxes = [
        (0, i, [float(i)] + [0.0] * 7, [i + 0.7] + [0.0] * 7) for i in range(100)
    ]
    schema = "group int, interval long, low array<double>, high array<double>"
    pairs_df = candidate_interval_pairs(
        make_df(spark, schema, bounding_boxes), n_intervals=100, epsilon=0.5
    )
    assert as_multiset(pairs_df) == as_multiset(
        [(0, a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    )
    collinear_points = np.arange(2048.0)[:, None]
    full_slice = slice(0, 2048)
    assert (
        len(list(candidate_leaf_pairs(collinear_points, full_slice, full_slice, 1.0)))
        == 8 + 7
    )


def test_invalid_vectors_have_no_links(spark, tmp_path, medium_dir):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            [*invalid_vectors, [1.0, 0.0], [3e38, 1e37], [1e-45, -0.0], [1.0]]
        )
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, -0.0], 1),
    ]
    with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    groups_df = embedding_groups(spark, str(tmp_path))
    assert as_multiset(groups_df.where("n_links > 0")) == as_multiset(
        [(vec_id, 3, 12, vec_id == 12) for vec_id in (12, 13, 14, 23)]
    )
    assert_matches_sql(groups_df, str(tmp_path), "embeddings", EMBEDDING_GROUPS_SQL)
    assert_matches_sql(
        embedding_groups(spark, medium_dir),
        medium_dir,
        "embeddings",
        EMBEDDING_GROUPS_SQL,
    )


def test_handles_null_ids_duplicate_ids_and_extreme_doubles(spark):
    rows = [
        (None, [1e300, 0.0]),
        (4, [1e-300, 0.0]),
        (4, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    groups_df = find_near_duplicate_vectors(
        make_df(spark, "vec_id int, embedding array<double>", rows)
    )
    assert as_multiset(groups_df) == as_multiset(
        [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
    )

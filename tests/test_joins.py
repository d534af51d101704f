import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywheel.operators.joins import (
    anti_join,
    inner_equi_join,
    lookup_join,
    mark_present,
    not_in,
    semi_join,
)
from paywheel.session import override_settings
from tests.support import as_multiset, collect_sorted_column, make_df

KEYS = st.lists(
    st.one_of(
        st.none(), st.integers(-130, 130), st.sampled_from([-(2**63), 2**63 - 1])
    ),
    max_size=12,
)


def keys(spark, values, key_type="bigint"):
    return make_df(spark, "k bigint", [(value,) for value in values]).withColumn(
        "k", F.col("k").cast(key_type)
    )


@pytest.mark.parametrize("key_type", ["bigint", "int", "string"])
@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        pytest.param(
            [1, 2, 3], [1, 3], [2], id="a hole below the highest key is found"
        ),
        pytest.param([1, 2, 2], [1, 1], [2, 2], id="repeats are kept"),
        pytest.param([1, 2, None], [1], [2], id="a null key is unknown"),
        pytest.param([1, 2], [1, None], [], id="a null on the right blocks everything"),
        pytest.param(
            [1, None], [], [None, 1], id="an empty right side admits everything"
        ),
        pytest.param([], [1], [], id="nothing comes of nothing"),
    ],
)
def test_not_in(spark, key_type, left, right, expected):
    result = not_in(keys(spark, left, key_type), keys(spark, right, key_type), "k")
    assert collect_sorted_column(result.selectExpr("bigint(k) AS k"), "k") == expected


@settings(max_examples=20, deadline=None, derandomize=True)
@given(KEYS, KEYS, st.sampled_from(["10m", "-1"]))
def test_not_in_matches_sql_semantics(spark, left, right, broadcast_threshold):
    left_df = keys(spark, left)
    right_df = keys(spark, right)
    expected = spark.sql(
        "SELECT * FROM {rows} WHERE k NOT IN (SELECT k FROM {others})",
        rows=left_df,
        others=right_df,
    )
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        assert as_multiset(not_in(left_df, right_df, "k")) == as_multiset(expected)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(KEYS, KEYS)
def test_mark_present_matches_set_membership(spark, left, right):
    marked_df = mark_present(keys(spark, left), keys(spark, right), "k", "found")
    assert as_multiset(marked_df) == as_multiset(
        [(key, key is not None and key in right) for key in left]
    )


def test_null_keys_match_only_with_match_nulls(spark):
    left_df = keys(spark, [1, 2, None])
    right_df = keys(spark, [1, 1, None])
    assert collect_sorted_column(semi_join(left_df, right_df, "k"), "k") == [1]
    assert collect_sorted_column(anti_join(left_df, right_df, "k"), "k") == [None, 2]
    assert collect_sorted_column(
        anti_join(left_df, right_df, "k", match_nulls=True), "k"
    ) == [2]


def test_joins_preserve_column_order(spark):
    df = make_df(spark, "v string, k bigint", [("a", 1)])
    lookup_df = make_df(spark, "k bigint, w string", [(1, "b")])
    assert (
        lookup_join(df, lookup_df, "k").columns
        == inner_equi_join(df, lookup_df, "k").columns
        == ["v", "k", "w"]
    )
    assert not_in(df, lookup_df, "k").columns == ["v", "k"]


def test_inner_join_returns_all_pairs_matching_condition(spark):
    left_df = make_df(
        spark, "k string, flag int", [("a", 1), ("a", None), ("a ", 1), (None, 1)]
    )
    right_df = make_df(spark, "k string, n int", [("a", 7), ("a", 7), (None, 8)])
    assert as_multiset(inner_equi_join(left_df, right_df, "k", F.col("flag") == 1)) == {
        ("a", 1, 7): 2
    }

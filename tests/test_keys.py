"""Tests for key profiling results and query plans, using handwritten data."""

import re

import pytest

from paywheel.plans.quality.keys import profile_key
from paywheel.storage.scratch import materialize
from tests.support import as_multiset, make_df


def max_stage_row_count(stage_type, executed_df):
    plan = executed_df.sparkSession._jvm.PythonSQLUtils.explainString(
        executed_df._jdf.queryExecution(), "formatted"
    )
    return max(map(float, re.findall(rf"{stage_type} .*rowCount=([\d.E+]+)", plan)))


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("bigint", (63, -(2**63), -1, 0, 2**63 - 1)),
        ("int", (1, 2, 3, 4, 64)),
        ("string", ("", " ", "a", "A", "a ")),
    ],
)
def test_distinguishes_duplicates_conflicts_and_null_keys(spark, key_type, keys):
    values = [("x", "x"), (None, None), (None, "", ""), ("x",), ("x",)]
    rows = [
        (key, value) for key, key_values in zip(keys, values) for value in key_values
    ] + [(None, "x"), (None, "y")] * 2
    profile = profile_key(
        make_df(spark, f"k {key_type}, v string", rows).repartition(4), "k"
    )
    assert as_multiset(profile) == as_multiset([("k", 13, 4, 5, 3, 1, 3)])


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], (0, 0, 0, 0, 0, 0)),
        ([None, None], (2, 2, 0, 0, 0, 0)),
        ([1, 2, None], (3, 1, 2, 0, 0, 1)),
    ],
)
def test_profiles_tables_without_duplicate_keys(spark, key_type, keys, expected):
    df = make_df(spark, "k int, v string", [(key, "x") for key in keys]).selectExpr(
        f"{key_type}(k) AS k", "v"
    )
    assert as_multiset(profile_key(df, "k")) == as_multiset([("k", *expected)])


def test_shuffles_full_rows_only_for_blocks_with_duplicate_keys(spark):
    df = materialize(
        spark.range(20_001).selectExpr("id % 20000 AS k", "string(id) AS v")
    )
    profile = profile_key(df, "k")
    assert as_multiset(profile) == as_multiset([("k", 20_001, 0, 20_000, 1, 1, 2)])
    assert max_stage_row_count("ShuffleQueryStage", profile) <= 65


def test_saturated_filter_stays_bounded_and_profile_stays_exact(spark, monkeypatch):
    monkeypatch.setattr("paywheel.plans.quality.keys._FILTER_SLOTS", 128)
    df = materialize(
        spark.range(15_000).selectExpr("id % 10000 * 5000 AS k", "id < 100 AS v")
    )
    profile = profile_key(df, "k")
    assert as_multiset(profile) == as_multiset(
        [("k", 15_000, 0, 10_000, 5_000, 100, 2)]
    )
    assert max_stage_row_count("BroadcastQueryStage", profile) == 2

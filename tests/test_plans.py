"""Tests for physical plan properties that jobs rely on with large tables or skewed keys."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paywheel import jobs
from paywheel.operators.joins import (
    anti_join,
    filter_to_key_range,
    inner_equi_join,
    lookup_join,
    not_in,
)
from paywheel.operators.key_ranges import find_missing_ranges
from paywheel.operators.sizing import find_hot_keys
from paywheel.operators.updates import update_from
from paywheel.plans.portal.publish import build_portal_rows
from paywheel.schemas import EARNINGS
from paywheel.session import override_settings
from paywheel.storage.scratch import materialize
from tests.support import (
    Employee,
    Payment,
    arrow_table,
    as_multiset,
    executed_plan,
    make_df,
    physical_plan,
    shuffled_columns,
)

# These settings make Spark plan small tables as if they were very large.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda left_df, right_df: lookup_join(
                left_df, right_df.groupBy("k").count(), "k"
            ),
            id="lookup",
        ),
        pytest.param(
            lambda left_df, right_df: anti_join(left_df, right_df, "k"), id="anti_join"
        ),
    ],
)
def test_skew_on_both_sides_uses_skew_join_without_broadcast(spark, join, key_type):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 7, id)) AS k", "xxhash64(id) AS v"
    )
    plan = executed_plan(join(skewed_df, skewed_df.where("v > 0")))
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_isolated_hot_keys_bypass_shuffle_without_changing_results(
    spark, how, match_nulls
):
    skewed_key_expr = (
        "CASE id % 6 WHEN 0 THEN 8 WHEN 1 THEN 9 WHEN 2 THEN NULL ELSE id END AS k"
    )
    df = materialize(spark.range(30_000).selectExpr(skewed_key_expr))
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "int(nullif(id, 0)) AS k", "-id AS v"
    )
    isolated_df = lookup_join(
        df, lookup_df, "k", how, match_nulls=match_nulls, isolate=True
    )
    assert as_multiset(isolated_df) == as_multiset(
        lookup_join(df, lookup_df, "k", how, match_nulls=match_nulls)
    )
    hot_keys = re.search(
        r"NOT xxhash64\(k#\w+, 42\) IN \(([-\d,]+)\)", physical_plan(isolated_df)
    )[1]
    assert len(hot_keys.split(",")) == (3 if match_nulls else 2)


@pytest.mark.parametrize(("how", "isolate"), [("left", True), ("inner", False)])
def test_null_keys_bypass_shuffle_even_when_rare(spark, how, isolate):
    df = materialize(spark.range(1000).selectExpr("nullif(id, 0) AS k"))
    joined_df = lookup_join(
        df,
        spark.range(500).selectExpr("id AS k", "-id AS v"),
        "k",
        how,
        isolate=isolate,
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Filter isnotnull\(k#", physical_plan(joined_df)
    )
    assert joined_df.count() == (1000 if how == "left" else 499)


def test_hot_key_threshold_depends_on_partition_count(spark):
    df = spark.range(2_000_000).selectExpr("if(id % 200 = 0, -1, id) AS k")
    assert find_hot_keys(df, F.col("k")) == []
    with override_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert find_hot_keys(df, F.col("k")) == [-1]


def test_hot_key_on_both_sides_is_distributed_across_tasks_without_losing_pairs(spark):
    left_df = spark.range(9_000).selectExpr("if(id < 8000, 0, id) AS k", "id AS v")
    joined_df = inner_equi_join(left_df, left_df.select("k"), "k")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.sum("v").alias("v"))
        .collect()
    )
    assert sum(stats.n for stats in partition_stats) == 8000**2 + 1000
    assert sum(stats.v for stats in partition_stats) == 8000 * sum(range(8000)) + sum(
        range(8000, 9000)
    )
    assert max(stats.n for stats in partition_stats) < 8000**2 / 4


@pytest.mark.parametrize(("threshold", "shuffles_rows"), [("20k", False), ("1k", True)])
@pytest.mark.parametrize("job", [jobs.pending_backup_rows, jobs.backup_coverage])
def test_earnings_are_not_shuffled_when_missing_key_bitmap_is_broadcastable(
    spark, large_dir, job, threshold, shuffles_rows
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected = as_multiset(job(spark, large_dir))
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        df = job(spark, large_dir)
        assert (
            any("amount" in columns for columns in shuffled_columns(df))
            == shuffles_rows
        )
        assert as_multiset(df) == expected


def test_missing_ids_are_aggregated_only_after_join(spark, small_dir):
    ranges_df = find_missing_ranges(spark.range(1000), spark.range(0, 1000, 2), "id")
    for df, key in (
        (ranges_df, "key"),
        (jobs.approx_backup_probe(spark, small_dir), "earning_id"),
    ):
        plan_above_join, _, plan_below_join = physical_plan(df).partition("Join ")
        aggregate_pattern = rf"HashAggregate\(keys=\[[^]]*\b{key}#"
        assert re.search(aggregate_pattern, plan_above_join) and not re.search(
            aggregate_pattern, plan_below_join
        )


def test_portal_shuffles_unskewed_earnings_once_and_preaggregates_hot_keys(spark):
    employees = make_df(
        spark, "employees", [Employee(1, "A"), Employee(2, "POOL", "Pooled payees")]
    )
    unskewed_payments = [Payment(1, "A"), Payment(2, "B")]
    shuffles = shuffled_columns(
        build_portal_rows(make_df(spark, "earnings", unskewed_payments), employees)
    )
    assert sum("period" in columns for columns in shuffles) == 1
    portal_df = build_portal_rows(
        materialize(
            make_df(
                spark, "earnings", unskewed_payments + [Payment(3, "POOL")] * 10_000
            )
        ),
        employees,
    )
    assert re.search(r"NOT \(registration#\d+ = POOL\)", physical_plan(portal_df))
    expected = [
        ("A", "Ana Exemplo", 100),
        ("B", None, 100),
        ("POOL", "Pooled payees", 1_000_000),
    ]
    assert as_multiset(
        portal_df.select("registration", "name", "year_to_date")
    ) == as_multiset(expected)


def test_update_isolates_key_that_is_hot_on_both_sides(spark):
    df = spark.range(30_000).selectExpr("string(greatest(id, 10000)) AS k", "id AS v")
    updated_df = update_from(df, df, "k", "v", F.max("v"), F.lit(True))
    assert physical_plan(updated_df).count("BroadcastHashJoin") == 1
    assert as_multiset(updated_df) == as_multiset(
        [(str(max(i, 10_000)), max(i, 10_000), True) for i in range(30_000)]
    )


def test_not_in_broadcasts_only_hot_keys_of_large_table(spark):
    right_df = spark.range(0, 60_000, 2).toDF("k")
    assert "Broadcast" not in executed_plan(
        not_in(spark.range(60_000).toDF("k"), right_df, "k")
    )
    unmatched_df = not_in(
        spark.range(60_000).selectExpr("if(id < 20000, 7, id) AS k"), right_df, "k"
    )
    assert physical_plan(unmatched_df).count("BroadcastHashJoin") == 1
    assert as_multiset(unmatched_df) == {(7,): 20_000} | {
        (key,): 1 for key in range(20_001, 60_000, 2)
    }


@pytest.mark.parametrize(
    ("step", "broadcast"), [(1, True), (64, False)], ids=["dense", "sparse"]
)
def test_packed_keys_are_broadcast_based_on_measured_size(spark, step, broadcast):
    right_df = spark.range(0, 20_000 * step, step)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            "Broadcast"
            in physical_plan(
                anti_join(spark.range(100_000), right_df, "id", isolate=True)
            )
        ) == broadcast


@pytest.mark.parametrize("job", [jobs.top_earners, jobs.audit_sample])
def test_rank_limits_apply_before_shuffle(spark, small_dir, job):
    assert re.search("WindowGroupLimit.*Partial", physical_plan(job(spark, small_dir)))


@pytest.mark.parametrize("job", [jobs.column_check, jobs.payroll_extract])
def test_row_wise_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in physical_plan(job(spark, small_dir))


def test_backup_scan_is_pruned_to_key_column(spark, small_dir):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = physical_plan(jobs.pending_backup_rows(spark, small_dir))
    schemas = {
        line.rpartition("ReadSchema: ")[2]
        for line in plan.splitlines()
        if "earnings_backup.parquet" in line
    }
    assert schemas == {"struct<earning_id:bigint>", "struct<>"}


def test_key_range_filter_prunes_parquet_row_groups(spark, tmp_path):
    pq.write_table(
        arrow_table([*map(Payment, range(1000))], EARNINGS),
        tmp_path / "stored.parquet",
        row_group_size=100,
    )
    incoming_df = make_df(
        spark, "earnings", [Payment(850), Payment(None), Payment(899)]
    )
    in_range_df = filter_to_key_range(
        spark.read.parquet(str(tmp_path)), incoming_df, "earning_id"
    )
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(in_range_df.collect()) == 50
    scan = in_range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100

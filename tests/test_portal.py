from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.sql import functions as F

from paywheel import jobs
from paywheel.plans.portal.estimates import (
    QUANTILES,
    merge_payee_summaries,
    estimate_trailing_payees,
)
from paywheel.plans.portal.publish import publish
from paywheel.plans.quality.sampling import draw_stratified_sample
from paywheel.storage.warehouse import read_table
from tests.messy_tables import generate_messy_tables
from tests.support import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    Employee,
    Payment,
    as_multiset,
    make_df,
    fetch_sql_rows,
)


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, large_dir, data_dir_with):
    if request.param == "sample":
        return large_dir
    return data_dir_with(
        **(generate_messy_tables(seed=5) if request.param == "messy" else {})
    )


def test_republishing_overwrites_only_selected_partitions(spark, warehouse):
    portal = warehouse.table("portal")
    employees = make_df(spark, "employees", [Employee(1, "A")])
    publish(
        make_df(
            spark,
            "earnings",
            [Payment(1, period=p) for p in (OCTOBER, NOVEMBER, DECEMBER)],
        ),
        employees,
        portal,
    )
    corrected_df = make_df(
        spark,
        "earnings",
        [Payment(1, period=OCTOBER, amount=1), Payment(2, period=NOVEMBER, amount=2)],
    )
    publish(corrected_df, employees, portal, [NOVEMBER, DECEMBER])
    published_df = portal.read().select("period", "total_amount", "year_to_date")
    assert as_multiset(published_df) == as_multiset(
        [(OCTOBER, 100, 100), (NOVEMBER, 2, 3)]
    )
    november_df = portal.read_partition("2024-11-01")
    assert november_df.count() == len(november_df.inputFiles()) == 1


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_sql = """
        SELECT entity_code, year(period), list(amount ORDER BY amount)
        FROM earnings WHERE payroll_type = 0 AND amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        (entity, year): amounts
        for entity, year, amounts in fetch_sql_rows(data_dir, amounts_sql)
    }
    for row in jobs.approx_pay_quantiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop((row.entity_code, row.pay_year))
        assert row.n_rows == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_trailing_payee_counts_are_exact_for_typical_entity_sizes(spark, data_dir):
    exact_counts_sql = """
        SELECT m.entity_code, m.period, count(*), count(DISTINCT e.registration)
        FROM (SELECT DISTINCT entity_code, period FROM earnings) m
        JOIN earnings e ON e.entity_code = m.entity_code AND e.period BETWEEN m.period - INTERVAL 11 MONTH AND m.period
        GROUP BY ALL
    """
    assert as_multiset(jobs.approx_distinct_payees(spark, data_dir)) == as_multiset(
        fetch_sql_rows(data_dir, exact_counts_sql)
    )


def test_high_cardinality_sketch_stays_small_and_merges_incrementally(spark, warehouse):
    def make_batch(start, end):
        payees = spark.range(start, end).selectExpr(
            "string(id) AS registration", "'STATE' AS entity_code"
        )
        return payees.withColumn("period", F.lit(NOVEMBER))

    full_table = warehouse.table("at_once")
    incremental_table = warehouse.table("in_parts")
    merge_payee_summaries(full_table, make_batch(0, 200_000))
    for bounds in [(150_000, 200_000), (0, 160_000)]:
        merge_payee_summaries(incremental_table, make_batch(*bounds))
    full_estimate = estimate_trailing_payees(full_table.read()).first()
    incremental_estimate = estimate_trailing_payees(incremental_table.read()).first()
    assert (
        full_estimate.payees
        == incremental_estimate.payees
        == pytest.approx(200_000, rel=0.04)
    )
    assert (
        incremental_estimate.n_rows == 210_000
        and len(incremental_table.read().first().sketch) < 70_000
    )


def test_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    strata_sql = """
        SELECT entity_code, period, list(DISTINCT earning_id ORDER BY earning_id)
        FROM earnings WHERE earning_id IS NOT NULL GROUP BY ALL
    """
    ids_by_stratum = {
        (entity, period): ids
        for entity, period, ids in fetch_sql_rows(data_dir, strata_sql)
    }
    sampled_rows = jobs.audit_sample(spark, data_dir).collect()
    expected_draws = [
        (*stratum, i + 1, len(ids))
        for stratum, ids in ids_by_stratum.items()
        for i in range(min(5, len(ids)))
    ]
    assert as_multiset(
        [(*row[:3], row.stratum_ids) for row in sampled_rows]
    ) == as_multiset(expected_draws)
    assert len({(*row[:2], row.earning_id) for row in sampled_rows}) == len(
        sampled_rows
    )
    relative_ranks = [
        (ids_by_stratum[row[:2]].index(row.earning_id) + 0.5) / row.stratum_ids
        for row in sampled_rows
    ]
    assert (
        not relative_ranks
        or abs(mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, small_dir):
    earnings = read_table(spark, small_dir, "earnings")
    sample = as_multiset(draw_stratified_sample(earnings, seed=1, size=5))
    assert (
        as_multiset(
            draw_stratified_sample(
                earnings.union(earnings).orderBy("amount"), seed=1, size=5
            )
        )
        == sample
    )
    assert as_multiset(draw_stratified_sample(earnings, seed=2, size=5)) != sample

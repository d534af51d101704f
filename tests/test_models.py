"""Tests that evaluate the models on held-out data and check for data leakage."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from paywheel import jobs
from paywheel.operators.joins import anti_join
from paywheel.plans.models.anomalies import score_feed_anomalies
from paywheel.plans.models.forecast import forecast_totals, check_feed_against_forecast
from paywheel.plans.models.peer_pay import expected_pay
from paywheel.plans.models.separation import predict_separation_risk
from paywheel.storage.warehouse import read_tables
from tests.messy_tables import generate_messy_tables
from tests.support import (
    DECEMBER,
    Employee,
    Payment,
    as_multiset,
    make_df,
    fetch_sql_rows,
)

PAST_MONTHS = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(23)]

PAID_LAST_MONTH_SQL = """
    SELECT registration, sum(amount) AS pay FROM earnings SEMI JOIN employees USING (registration)
    WHERE payroll_type = 0 AND period = (SELECT max(period) FROM earnings) GROUP BY ALL HAVING pay > 0
"""
EMPLOYED_IN_2024_SQL = """
    SELECT employee_id, coalesce(year(max(separation_date)) = 2024, false)
    FROM employees JOIN employment_status USING (registration) WHERE hire_date <= DATE '2023-12-31'
    GROUP BY employee_id HAVING coalesce(max(separation_date) > DATE '2023-12-31', true)
"""
HELD_OUT_TOTALS_SQL = """
    WITH totals AS (
        SELECT entity_code, period, sum(amount) AS total,
               period > (SELECT max(period) FROM earnings) - INTERVAL 3 MONTH AS held_out
        FROM earnings WHERE payroll_type = 0 GROUP BY entity_code, period HAVING total > 0
    ),
    known AS (
        SELECT entity_code, arg_max(total, period) AS last
        FROM totals WHERE NOT held_out GROUP BY ALL HAVING count(*) >= 12
    )
    SELECT entity_code, period, total, last FROM totals JOIN known USING (entity_code) WHERE held_out
"""
LATEST_FEED_ENTITIES_SQL = """
    SELECT DISTINCT entity_code FROM payroll_feed
    WHERE payroll_type = 0 AND period = (SELECT max(period) FROM payroll_feed)
"""
VALID_PAYMENTS_SQL = """
    WITH single AS (FROM payroll_feed WHERE payroll_type = 0 QUALIFY count(*) OVER (PARTITION BY registration) = 1)
    SELECT f.* FROM single f
    JOIN (FROM employees QUALIFY count(*) OVER (PARTITION BY registration) = 1) e USING (registration, entity_code)
    JOIN (SELECT registration, median(amount) AS typical FROM earnings
          WHERE payroll_type = 0 AND year(period) = 2024 GROUP BY ALL) USING (registration)
    WHERE active = 1 AND termination_date IS NULL AND amount BETWEEN 0.7 * typical AND 1.4 * typical
      AND earning_id IN (SELECT earning_id FROM payroll_feed GROUP BY ALL HAVING count(*) = 1)
      AND NOT EXISTS (FROM earnings WHERE earnings.earning_id = f.earning_id)
    ORDER BY earning_id
"""


@pytest.fixture(params=["medium_dir", "large_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


def test_peer_pay_model_outperforms_median_baseline(spark, sample_dir):
    rows = jobs.peer_pay_model(spark, sample_dir).collect()
    assert as_multiset([row[:2] for row in rows]) == as_multiset(
        fetch_sql_rows(sample_dir, PAID_LAST_MONTH_SQL)
    )
    median_pay = median(row.actual_pay for row in rows)
    baseline_error = median(abs(row.actual_pay - median_pay) for row in rows)
    assert median(
        abs(float(row.actual_pay) - row.expected_pay) for row in rows
    ) <= 0.4 * float(baseline_error)


def test_expected_pay_does_not_depend_on_own_pay(spark):
    employees = make_df(spark, "employees", [Employee(i, str(i)) for i in range(30)])

    def predict_pay(own_pay):
        rows = [
            Payment(0, "0", amount=own_pay),
            *(Payment(i, str(i), amount=100 + i) for i in range(1, 30)),
        ]
        return (
            expected_pay(make_df(spark, "earnings", rows), employees)
            .where("registration = '0'")
            .first()
            .expected_pay
        )

    assert predict_pay(100) == pytest.approx(predict_pay(1_000_000), rel=1e-12)


def test_separation_risk_meets_auc_and_calibration_thresholds(spark, sample_dir):
    rows = jobs.separation_risk(spark, sample_dir).collect()
    assert as_multiset([row[:2] for row in rows]) == as_multiset(
        fetch_sql_rows(sample_dir, EMPLOYED_IN_2024_SQL)
    )
    negative_scores = sorted(row.risk for row in rows if not row.separated)
    positive_ranks = [
        (
            bisect_left(negative_scores, row.risk)
            + bisect_right(negative_scores, row.risk)
        )
        / 2
        for row in rows
        if row.separated
    ]
    assert mean(positive_ranks) / len(negative_scores) >= 0.8
    assert abs(mean(row.risk for row in rows) - len(positive_ranks) / len(rows)) <= 0.04


def test_separation_risk_has_no_leakage_from_target_year(spark, small_dir):
    employees, status = read_tables(spark, small_dir, "employees", "employment_status")
    masked_status = status.withColumn(
        "separation_date",
        F.when(F.year("separation_date") < 2024, F.col("separation_date")),
    )
    masked_risk_df = predict_separation_risk(
        employees.drop("active", "termination_date"), masked_status, 2024
    ).select("employee_id", "risk")
    unmasked_risk_df = predict_separation_risk(employees, status, 2024).select(
        "employee_id", "risk"
    )
    assert dict(unmasked_risk_df.collect()) == pytest.approx(
        dict(masked_risk_df.collect())
    )


def test_forecast_is_comparable_to_naive_baseline_and_intervals_cover_actuals(
    spark, large_dir
):
    expected = fetch_sql_rows(large_dir, HELD_OUT_TOTALS_SQL)
    rows = jobs.payroll_forecast(spark, large_dir).collect()
    assert as_multiset([row[:3] for row in rows]) == as_multiset(
        [row[:3] for row in expected]
    )
    assert all(0 <= row.low <= row.forecast <= row.high < math.inf for row in rows)
    baseline_error = median(
        float(abs(last_total - total) / total) for _, _, total, last_total in expected
    )
    assert (
        median(abs(row.forecast / float(row.actual_total) - 1) for row in rows)
        <= 1.25 * baseline_error
    )
    assert mean(row.low <= row.actual_total <= row.high for row in rows) >= 0.8
    assert median((row.high - row.low) / float(row.actual_total) for row in rows) <= 0.5


@pytest.mark.parametrize("held_out_amount", [1000, 5])
def test_forecast_ignores_outlier_and_held_out_months(spark, held_out_amount):
    amounts = [1000] * 14 + [100_000] + [held_out_amount] * 3
    rows = [
        Payment(1, period=month, amount=amount)
        for month, amount in zip(PAST_MONTHS, amounts)
    ]
    forecasts = forecast_totals(make_df(spark, "earnings", rows)).collect()
    assert [row.forecast for row in forecasts] == [1000] * 3


def test_flags_partial_and_doubled_feeds(spark):
    row_counts = {"WHOLE": 4, "PARTIAL": 2, "DOUBLED": 8, "SILENT": 0}
    earnings = [
        Payment(1, period=month, entity_code=entity)
        for entity in row_counts
        for month in PAST_MONTHS
    ] * 4
    feed = [
        Payment(2, period=DECEMBER, entity_code=entity)
        for entity, count in row_counts.items()
        for _ in range(count)
    ]
    skipped_rows = [
        Payment(earning_id, period=DECEMBER, entity_code="WHOLE")
        for earning_id in (None, 1)
    ]
    verdicts = check_feed_against_forecast(
        make_df(spark, "earnings", feed + skipped_rows),
        make_df(spark, "earnings", earnings),
    )
    assert as_multiset(
        verdicts.select("entity_code", "delivered_total", "verdict")
    ) == as_multiset(
        [
            ("WHOLE", 400, "plausible"),
            ("PARTIAL", 200, "too_low"),
            ("DOUBLED", 800, "too_high"),
        ]
    )


def test_feed_check_covers_entities_with_invalid_rows_or_short_history(spark):
    # Entity code -> (months of history, field overrides for its single feed row, expected verdict).
    cases = {
        "ZERO": (23, {"amount": 0}, "too_low"),
        "NEGATIVE": (23, {"amount": -100}, "too_low"),
        "NO AMOUNT": (23, {"amount": None}, "too_low"),
        "NO ID": (23, {"earning_id": None}, "too_low"),
        "YOUNG": (2, {}, "plausible"),
        "YOUNG AND HIGH": (1, {"amount": 300}, "too_high"),
        "NEW": (0, {}, "no_history"),
    }
    entity_months = [
        (entity, month)
        for entity, case in cases.items()
        for month in PAST_MONTHS[::-1][: case[0]]
    ]
    earnings = [
        Payment(1, period=month, entity_code=entity) for entity, month in entity_months
    ]
    feed = [
        Payment(2, period=DECEMBER, entity_code=entity)._replace(**case[1])
        for entity, case in cases.items()
    ]
    verdicts = check_feed_against_forecast(
        make_df(spark, "earnings", feed), make_df(spark, "earnings", earnings)
    )
    assert as_multiset(verdicts.select("entity_code", "verdict")) == as_multiset(
        [(entity, case[2]) for entity, case in cases.items()]
    )


def test_anomaly_scoring_uses_full_history_and_flags_conflicting_resent_ids(spark):
    old_payments = [Payment(i, "A", month) for i, month in enumerate(PAST_MONTHS[:3])]
    recent_payments = [Payment(10, "B"), Payment(11, "C")]
    feed = make_df(
        spark,
        "earnings",
        [
            Payment(20, "A", DECEMBER, amount=5000),
            recent_payments[0],
            Payment(11, "C", amount=101),
        ],
    )
    employees = make_df(
        spark,
        "employees",
        [Employee(i, name, job_title=name) for i, name in enumerate("ABC")],
    )

    def score_feed(history):
        rows = score_feed_anomalies(
            feed, make_df(spark, "earnings", history), employees
        ).collect()
        return {row.registration: (row.reasons, row.score > 0) for row in rows}

    assert score_feed(recent_payments) == {
        "A": ("", False),
        "B": ("", False),
        "C": ("resent_with_other_values", True),
    }
    assert score_feed(old_payments + recent_payments)["A"] == ("over_tenfold_pay", True)


def test_old_separations_contribute_to_risk(spark):
    employees = make_df(
        spark,
        "employees",
        [Employee(i, str(i), hire_date=date(2005, 1, 1)) for i in range(2)],
    )
    status = make_df(
        spark, "employment_status", [("0", None, None), ("1", date(2010, 6, 30), None)]
    )
    assert (
        predict_separation_risk(employees, status, 2024, half_life_years=10)
        .first()
        .risk
        > 0.005
    )


@pytest.mark.parametrize("messy", [True, False], ids=["messy", "empty"])
def test_models_score_all_eligible_rows_on_messy_or_empty_input(
    spark, data_dir_with, messy
):
    tables = generate_messy_tables(seed=6) if messy else {}
    data_dir = data_dir_with(**tables)
    pay_rows = jobs.peer_pay_model(spark, data_dir).collect()
    risk_rows = jobs.separation_risk(spark, data_dir).collect()
    assert as_multiset([row[:2] for row in pay_rows]) == as_multiset(
        fetch_sql_rows(data_dir, PAID_LAST_MONTH_SQL)
    )
    assert as_multiset([row[:2] for row in risk_rows]) == as_multiset(
        fetch_sql_rows(data_dir, EMPLOYED_IN_2024_SQL)
    )
    assert all(0 < row.expected_pay < math.inf for row in pay_rows) and all(
        0 <= row.risk <= 1 for row in risk_rows
    )
    assert jobs.payroll_forecast(spark, data_dir).count() == len(
        fetch_sql_rows(data_dir, HELD_OUT_TOTALS_SQL)
    )
    assert as_multiset(
        jobs.delivery_check(spark, data_dir).select("entity_code")
    ) == as_multiset(fetch_sql_rows(data_dir, LATEST_FEED_ENTITIES_SQL))
    scored_rows = jobs.feed_anomaly_scores(spark, data_dir).collect()
    assert as_multiset([row[:6] for row in scored_rows]) == as_multiset(
        tables.get("payroll_feed", [])
    )
    assert all(
        row.review_rank == 1 + sum(other.score > row.score for other in scored_rows)
        for row in scored_rows
    )


def test_injected_anomalies_rank_above_all_valid_rows(spark, medium_dir):
    feed, earnings, employees = read_tables(
        spark, medium_dir, "payroll_feed", "earnings", "employees"
    )
    valid_payments = [
        Payment(*row) for row in fetch_sql_rows(medium_dir, VALID_PAYMENTS_SQL)
    ]
    # Each override injects an anomaly into one valid payment.
    overrides_by_reason = {
        "over_tenfold_pay": {"amount": 1_000_000},
        "negative_amount": {"amount": -1000},
        "unknown_registration": {"registration": "nobody"},
        "other_body": {"entity_code": "ELSEWHERE"},
        "unknown_type": {"payroll_type": 7},
    }
    anomalies = {
        reason: valid_payments.pop()._replace(**overrides)
        for reason, overrides in overrides_by_reason.items()
    }
    unchanged_df = anti_join(
        feed, make_df(spark, "earnings", list(anomalies.values())), "earning_id"
    )
    scored_df = score_feed_anomalies(
        unchanged_df.union(make_df(spark, "earnings", list(anomalies.values()))),
        earnings,
        employees,
    )
    rows_by_id = {row.earning_id: row for row in scored_df.collect()}
    assert len(valid_payments) > 500 and not any(
        rows_by_id[payment.earning_id].reasons for payment in valid_payments
    )
    min_valid_rank = min(
        rows_by_id[payment.earning_id].review_rank for payment in valid_payments
    )
    for reason, payment in anomalies.items():
        assert rows_by_id[payment.earning_id].reasons == reason
        assert rows_by_id[payment.earning_id].review_rank < min_valid_rank

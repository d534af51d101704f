"""Score extract rows for anomalies to prioritize review before the import.

The score is a histogram-based outlier score (Goldstein and Dengel, 2012). Each row has a few categorical features.
Each feature contributes its surprisal, log(count of the most frequent value / count of the row's value), computed over
all past payments of the same payroll type. The baseline is learned from the data, and every score is explainable.
"""

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.money import TOTAL_TYPE
from paywheel.functions.periods import latest_period, month_number
from paywheel.functions.rules import first_matching_label
from paywheel.operators.joins import lookup_join, mark_present
from paywheel.operators.ordered import SUM, OrderedGroups
from paywheel.plans.imports.load import find_existing_rows
from paywheel.plans.register.records import get_current_records, is_active
from paywheel.schemas import EARNING_ID, MONTHLY, PAYROLL_TYPES
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

# Half-life of the exponential decay weights used to estimate baseline pay from an employee's full history.
HALF_LIFE_MONTHS = 6
# The first month is often prorated, so a baseline built from fewer payments than this is unreliable.
MIN_OWN_PAYMENTS = 3
# A feature value is reported as a reason if it is at least about 20 times rarer than the most frequent value.
SURPRISAL_THRESHOLD = 3.0

_NORMAL = "ordinary"


def score_feed_anomalies(
    feed: DataFrame, earnings: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add ``usual_amount``, ``score``, ``reasons`` and ``review_rank`` (1 is the most anomalous) to ``feed``."""
    profiles = materialize(_build_payee_profiles(earnings, employees))
    frequencies = _count_feature_values(
        _with_features(earnings.withColumn("altered", F.lit(False)), profiles)
    )
    surprisals = {
        feature: _surprisal(feature, frequencies[feature])
        for feature in _feature_rules()
    }
    reasons = [
        F.when(surprisal >= SURPRISAL_THRESHOLD, F.col(feature))
        for feature, surprisal in surprisals.items()
    ]
    # Among rows with identical features, a larger deviation from the baseline amount ranks first.
    deviation = F.zeroifnull(F.abs(F.log10(_ratio_to_usual_amount())))
    scored = materialize(
        _with_features(_flag_altered_rows(feed, earnings), profiles).select(
            *feed.columns,
            "usual_amount",
            F.round(sum(surprisals.values(), deviation), 2).alias("score"),
            F.concat_ws(",", *reasons).alias("reasons"),
        )
    )
    return lookup_join(scored, _rank_scores(scored), "score", isolate=True)


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the extract's rows by anomaly score, based on past earnings and the employee register."""
    return score_feed_anomalies(
        *read_tables(spark, data_dir, "payroll_feed", "earnings", "employees")
    )


def _flag_altered_rows(feed: DataFrame, earnings: DataFrame) -> DataFrame:
    """Flag rows as ``altered`` if their id is loaded but no loaded row is identical. Imports skip such changes."""
    existing = materialize(find_existing_rows(feed, earnings))
    flagged = mark_present(
        feed, existing, feed.columns, "same", match_nulls=True, isolate=True
    )
    flagged = mark_present(flagged, existing, EARNING_ID, "known", isolate=True)
    return materialize(
        flagged.select(*feed.columns, F.expr("known AND NOT same").alias("altered"))
    )


def _build_payee_profiles(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each employee's record with their weighted median monthly pay, or the peer median if history is short."""
    age_months = month_number(latest_period(earnings)) - month_number("period")
    monthly_pay = (
        earnings.where((F.col("payroll_type") == MONTHLY) & (F.col("amount") > 0))
        .groupBy("registration", "period")
        .agg(F.max("amount").alias("amount"))
        .withColumn(
            "weight", F.floor(1000 * 0.5 ** (age_months / HALF_LIFE_MONTHS)) + 1
        )
    )
    # An exact median is cheap here: it buffers at most one amount per calendar month for each employee.
    median = F.percentile("amount", 0.5, F.col("weight")).cast(TOTAL_TYPE)
    baselines = monthly_pay.groupBy("registration").agg(
        F.when(F.count("*") >= MIN_OWN_PAYMENTS, median).alias("own_amount")
    )
    peer_keys = ["job_title", "contract_kind"]
    records = get_current_records(
        employees, "entity_code", "active", "hire_date", "termination_date", *peer_keys
    )
    payees = records.join(baselines, "registration", "left")
    peer_medians = payees.groupBy(*peer_keys).agg(
        F.percentile_approx("own_amount", 0.5).alias("job_amount")
    )
    return lookup_join(payees, peer_medians, peer_keys).selectExpr(
        "registration",
        "entity_code AS employer",
        "active",
        "hire_date",
        "termination_date",
        "coalesce(own_amount, job_amount) AS usual_amount",
    )


def _ratio_to_usual_amount() -> Column:
    return F.col("amount").cast("double") / F.col("usual_amount")


def _feature_rules() -> dict[str, dict[str, Column]]:
    amount = F.col("amount")
    ratio = _ratio_to_usual_amount()
    period = F.col("period")
    return {
        "size": {
            "no_amount": F.isnull(amount),
            "negative_amount": amount < 0,
            "zero_amount": amount == 0,
            "over_tenfold_pay": ratio > 10,
            "over_triple_pay": ratio > 3,
            "high_pay": ratio > 1.5,
            "under_a_tenth_of_pay": ratio < 1 / 10,
            "under_a_third_of_pay": ratio < 1 / 3,
            "low_pay": ratio < 1 / 1.5,
        },
        "standing": {
            "unknown_registration": F.isnull("employer"),
            "before_hire": F.last_day(period) < F.col("hire_date"),
            "after_termination": period > F.col("termination_date"),
            "inactive_employee": ~is_active(),
        },
        "payer": {"other_body": F.col("entity_code") != F.col("employer")},
        "repetition": {"paid_again_in_month": F.col("paid_again")},
        "identity": {"resent_with_other_values": F.col("altered")},
        "form": {
            "unknown_type": ~F.col("payroll_type").isin(*PAYROLL_TYPES),
            "null_id": F.isnull(EARNING_ID),
        },
    }


def _with_features(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the feature columns and ``kind``, the payroll type to score against (monthly if the type is unknown)."""
    payslip_keys = ["registration", "period", "payroll_type"]
    duplicates = materialize(payments.groupBy(*payslip_keys).count().where("count > 1"))
    flagged = mark_present(
        payments, duplicates, payslip_keys, "paid_again", isolate=True
    )
    payroll_type = F.when(
        F.col("payroll_type").isin(*PAYROLL_TYPES), F.col("payroll_type")
    ).otherwise(MONTHLY)
    features = {
        feature: first_matching_label(rules, otherwise=_NORMAL)
        for feature, rules in _feature_rules().items()
    }
    return lookup_join(flagged, profiles, "registration", isolate=True).withColumns(
        {"kind": payroll_type, **features}
    )


def _count_feature_values(history: DataFrame) -> dict[str, dict[int, Counter]]:
    """Count each feature's values by payroll type. At most a few thousand combinations are collected to the driver."""
    features = list(_feature_rules())
    frequencies = {feature: defaultdict(Counter) for feature in features}
    for row in (
        history.groupBy("kind", *features).agg(F.count("*").alias("n_rows")).collect()
    ):
        for feature in features:
            frequencies[feature][row.kind][row[feature]] += row.n_rows
    return frequencies


def _surprisal(feature: str, frequencies: dict[int, Counter]) -> Column:
    """Return a feature value's surprisal: 0 if it is normal, and at least ``SURPRISAL_THRESHOLD`` if it is unseen."""
    surprisal = F.when(F.col(feature) == _NORMAL, 0.0)
    for payroll_type, counts in frequencies.items():
        matches_type, max_count = F.col("kind") == payroll_type, max(counts.values())
        score_map = F.map_from_arrays(
            F.lit(list(counts)),
            F.lit([math.log(max_count / n) for n in counts.values()]),
        )
        unseen_score = F.lit(max(math.log(2 * max_count), SURPRISAL_THRESHOLD))
        surprisal = surprisal.when(
            matches_type,
            F.coalesce(F.try_element_at(score_map, F.col(feature)), unseen_score),
        )
    return surprisal.otherwise(SURPRISAL_THRESHOLD)


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank each score using the cumulative count of higher-scoring rows, avoiding a global sort of all rows."""
    score_counts = OrderedGroups.of(
        scored.groupBy("score").count(), [], ["score"]
    ).after("higher", SUM, F.col("count"))
    return score_counts.rows().selectExpr(
        "score", "zeroifnull(higher) + 1 AS review_rank"
    )

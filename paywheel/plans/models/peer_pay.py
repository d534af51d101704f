"""Estimate expected pay from the pay of comparable employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.periods import latest_period
from paywheel.operators.effects import Factor, fit_and_predict
from paywheel.plans.imports.validation import aggregate_monthly_pay
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

FOLDS = 5

# Effects on log pay. The limits tighten as the fit improves, reducing the influence of prorated months and errors.
PAY_FACTORS = (
    Factor([]),
    Factor(["job_title"], prior_rows=0.2, limit=2.0),
    Factor(["contract_kind", "hire_cohort"], prior_rows=3.0, limit=0.5),
    Factor(["entity_code"], prior_rows=1.0, limit=0.4),
    Factor(["job_title"], prior_rows=1.0, limit=0.25),
)


def expected_pay(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Each registration's monthly pay in the latest period, beside what its job, contract, body and seniority suggest.

    The registrations are divided into folds, and each is predicted by a model fitted to the other folds only. So a
    wrong payment cannot vouch for itself.
    """
    pay = aggregate_monthly_pay(
        earnings.where(F.col("period") == latest_period(earnings))
    ).where("pay > 0")
    hire_cohort = F.floor(F.year("hire_date") / 3).alias("hire_cohort")
    features = F.struct(
        "employee_id", "job_title", "contract_kind", "entity_code", hire_cohort
    )
    first_records = employees.groupBy("registration").agg(
        F.min(features).alias("traits")
    )
    dataset = materialize(
        pay.join(first_records, "registration").select(
            "registration", "pay", "traits.*"
        )
    )

    is_held_out = F.col("model") == F.pmod(F.xxhash64("registration"), FOLDS)
    examples = dataset.withColumn(
        "model", F.explode(F.lit(list(range(FOLDS))))
    ).withColumn("log_pay", F.when(~is_held_out, F.log("pay")))
    return (
        fit_and_predict(examples, "log_pay", PAY_FACTORS, within=["model"])
        .where(is_held_out)
        .selectExpr(
            "registration", "pay AS actual_pay", "exp(prediction) AS expected_pay"
        )
    )


def peer_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each employee's pay from comparable employees, so it can be validated without a pay history."""
    return expected_pay(*read_tables(spark, data_dir, "earnings", "employees"))

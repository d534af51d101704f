"""Predict each employee's probability of separation within a year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.effects import Factor, fit_and_predict
from paywheel.operators.joins import lookup_join
from paywheel.plans.register.records import get_latest_separations
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_tables

# Separation rate factors, from coarse to fine. Estimates for small groups are shrunk towards the previous level.
RISK_FACTORS = (
    Factor([]),
    Factor(["contract_kind"], prior_rows=5.0),
    Factor(["contract_kind", "tenure_band"], prior_rows=25.0),
    Factor(["contract_kind", "job_title"], prior_rows=500.0),
    Factor(["contract_kind", "entity_code"], prior_rows=500.0),
)


def predict_separation_risk(
    employees: DataFrame, status: DataFrame, year: int, half_life_years: float = 1.0
) -> DataFrame:
    """Return the separation probability and actual outcome in ``year`` for everyone employed at its start.

    The model trains on one example per employee at the start of each earlier year, so no labels from ``year`` are
    used. Sample weights halve every ``half_life_years`` because rates drift and the register tends to omit employees
    who left long ago (survivorship bias). The register's active flag and termination date are excluded to avoid
    target leakage.
    """
    records = employees.select(
        "employee_id",
        "registration",
        "hire_date",
        "contract_kind",
        "job_title",
        "entity_code",
    )
    first_year = F.year("hire_date") + 1
    last_year = F.least(F.year("separation_date"), F.lit(year))
    tenure = F.col("year") - first_year
    employee_years = materialize(
        lookup_join(
            records,
            get_latest_separations(status),
            "registration",
            "inner",
            isolate=True,
        )
        .where(first_year <= last_year)
        .withColumn("year", F.explode(F.sequence(first_year, last_year)))
        .withColumns(
            {
                # One-year buckets for early tenure, when contracts typically expire; five-year buckets afterwards.
                "tenure_band": F.when(tenure < 5, tenure).otherwise(
                    F.least(F.floor(tenure / 5) * 5, F.lit(40))
                ),
                "separated": F.year("separation_date").eqNullSafe(F.col("year")),
            }
        )
        .drop("registration", "hire_date", "separation_date")
    )
    examples = employee_years.withColumn(
        "outcome", F.when(F.col("year") < year, F.col("separated").cast("double"))
    )
    return (
        fit_and_predict(
            examples,
            "outcome",
            RISK_FACTORS,
            weight=0.5 ** ((year - 1 - F.col("year")) / half_life_years),
        )
        .where(F.col("year") == year)
        .selectExpr(
            "employee_id", "separated", "least(greatest(prediction, 0D), 1D) AS risk"
        )
    )


def separation_risk(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Estimate each current employee's probability of separation within a year from historical separations."""
    return predict_separation_risk(
        *read_tables(spark, data_dir, "employees", "employment_status"), year
    )

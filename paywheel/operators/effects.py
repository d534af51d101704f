"""An additive model of group effects, fitted with aggregates and applied with joins.

The effects are tables rather than a coefficient vector, so a factor may have any number of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.storage.scratch import materialize


@dataclass(frozen=True)
class Factor:
    """A categorical factor with one effect per combination of values in ``columns``. Null is a regular value.

    ``prior_rows`` shrinks the effect of a small group toward zero, as if it had that many extra zero-residual rows.
    ``limit`` clips each row's residual so that outliers don't distort the group's effect.
    """

    columns: Sequence[str]
    prior_rows: float = 0.0
    limit: float = float("inf")


def fit_and_predict(
    df: DataFrame,
    target: str,
    factors: Sequence[Factor],
    within: Sequence[str] = (),
    weight: Column | float = 1.0,
) -> DataFrame:
    """Fit each of ``factors`` to the residuals of the previous ones and add their summed effects as ``prediction``.

    Rows with a null ``target`` are excluded from fitting but still get a prediction; a group with only null targets
    has zero effect. A separate model is fitted for each group of the ``within`` columns, all in the same passes.
    ``weight`` is the frequency weight of each row.
    """
    df = df.withColumn("prediction", F.lit(0.0))
    residual = F.col(target) - F.col("prediction")
    for factor in factors:
        keys = [*within, *factor.columns]
        clipped = F.least(
            F.greatest(residual, F.lit(-factor.limit)), F.lit(factor.limit)
        )
        effect = F.try_divide(
            F.sum(clipped * weight), F.sum(F.lit(weight)) + factor.prior_rows
        ).alias("_effect")
        effects = df.where(F.isnotnull(target)).groupBy(*keys).agg(effect)
        if keys:
            df = lookup_join(df, materialize(effects), keys, match_nulls=True)
        else:
            df = df.withColumn("_effect", F.lit(effects.first()[0]).cast("double"))
        df = df.withColumn(
            "prediction", F.col("prediction") + F.zeroifnull("_effect")
        ).drop("_effect")
    return df

"""Forecast each entity's monthly payroll total."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.money import sum_or_zero, sum_or_null
from paywheel.functions.periods import latest_period, month_number
from paywheel.functions.rules import first_matching_label
from paywheel.operators.joins import lookup_join
from paywheel.operators.relational import union_all
from paywheel.plans.imports.load import find_loadable_rows
from paywheel.schemas import MONTHLY
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_table, read_tables

# Minimum number of historical totals for an entity to be included in the published forecast.
MIN_HISTORY = 12
# A total further than this (in log space) from the median of the last three is an outlier, not a level shift.
SLIP = 0.2
# Minimum number of backtest errors for a size class to get its own prediction interval.
MIN_ERROR_SAMPLES = 100


def forecast_totals(
    earnings: DataFrame, months: int = 3, coverage: float = 0.9
) -> DataFrame:
    """Forecast each entity's totals for the last ``months`` months from earlier data, and return them with actuals.

    The forecast starts from the entity's last outlier-adjusted total. Growth and the prediction interval are the median
    and tail quantiles of that rule's backtest errors over all earlier months of all entities. Small entities are more
    volatile than large ones, so errors are pooled by size. ``coverage`` is the target share of totals in the interval.
    """
    totals = materialize(_aggregate_monthly_totals(earnings))
    flagged = totals.withColumn(
        "held_out", F.col("period") > latest_period(totals, -months)
    ).where("actual_total > 0")
    return _forecast_holdout(flagged, months, coverage, MIN_HISTORY)


def check_feed_against_forecast(
    feed: DataFrame, earnings: DataFrame, coverage: float = 0.98
) -> DataFrame:
    """Compare post-import totals with the forecast for each entity with monthly rows in the feed's latest month.

    The prediction interval uses only earlier months, however few. ``verdict`` is ``too_low`` if the total is below the
    interval or not positive (e.g. no row is loadable or has an amount). Otherwise it is ``too_high``, ``plausible``,
    or ``no_history`` if there is no interval.
    """
    feed_period = latest_period(feed)
    is_latest_monthly = (F.col("period") == feed_period) & (
        F.col("payroll_type") == MONTHLY
    )
    after_import = earnings.unionByName(find_loadable_rows(feed, earnings)).where(
        F.col("period") <= feed_period
    )
    totals = materialize(_aggregate_monthly_totals(after_import))
    holdout = (
        union_all(
            [
                feed.where(is_latest_monthly).select(
                    "entity_code", "period", "payroll_type"
                ),
                totals,
            ]
        )
        .groupBy("entity_code", "period")
        .agg(
            sum_or_zero("actual_total").alias("actual_total"),
            (F.count("payroll_type") > 0).alias("held_out"),
        )
        .where("held_out")
    )
    history = totals.where(
        (F.col("period") < feed_period) & (F.col("actual_total") > 0)
    ).withColumn("held_out", F.lit(False))
    forecasts = _forecast_holdout(
        union_all([history, holdout]), months=1, coverage=coverage, min_history=1
    )
    delivered_total = F.col("delivered_total")
    status_rules = {
        "too_low": (delivered_total <= 0) | (delivered_total < F.col("low")),
        "too_high": delivered_total > F.col("high"),
        "no_history": F.isnull("forecast"),
    }
    return (
        holdout.selectExpr("entity_code", "period", "actual_total AS delivered_total")
        .join(forecasts.drop("actual_total"), ["entity_code", "period"], "left")
        .withColumn(
            "verdict", first_matching_label(status_rules, otherwise="plausible")
        )
    )


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before the import, flag entities whose delivered monthly total falls outside the prediction interval."""
    return check_feed_against_forecast(
        *read_tables(spark, data_dir, "payroll_feed", "earnings")
    )


def payroll_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entity's monthly payroll total with a prediction interval, as a baseline for validating loads."""
    return forecast_totals(read_table(spark, data_dir, "earnings"))


def _aggregate_monthly_totals(earnings: DataFrame) -> DataFrame:
    amount = F.when(F.col("payroll_type") == MONTHLY, F.col("amount"))
    by_month = earnings.groupBy("entity_code", "period")
    return by_month.agg(
        sum_or_null(amount).alias("actual_total"), F.count(amount).alias("payments")
    )


def _forecast_holdout(
    totals: DataFrame, months: int, coverage: float, min_history: int
) -> DataFrame:
    """Return a forecast and interval for each ``held_out`` total whose entity has ``min_history`` or more totals."""
    pairs = _build_backtest_pairs(totals, months)
    error_stats = materialize(
        _estimate_error_stats(pairs.where("NOT held_out"), coverage)
    )
    global_stats = error_stats.where(F.isnull("size_class")).select("errors").scalar()
    stats_by_size = error_stats.where(F.col("n_errors") >= MIN_ERROR_SAMPLES)

    errors = F.col("errors")
    horizon = F.col("horizon")
    log_forecast = F.col("level") + errors.growth * horizon
    lower, upper = (F.col("level") + errors.spread[i] * F.sqrt(horizon) for i in (0, 1))
    log_estimates = {
        "forecast": log_forecast,
        "low": F.least(log_forecast, lower),
        "high": F.greatest(log_forecast, upper),
    }
    return (
        lookup_join(
            pairs.where(F.col("held_out") & (F.col("history") >= min_history)),
            stats_by_size,
            "size_class",
        )
        .withColumn("errors", F.coalesce(errors, global_stats))
        .select(
            "entity_code",
            "period",
            "actual_total",
            # Round to cents so that a constant total falls inside its interval despite floating-point error.
            *(
                F.round(F.exp(log_value), 2).alias(name)
                for name, log_value in log_estimates.items()
            ),
        )
    )


def _build_backtest_pairs(totals: DataFrame, months: int) -> DataFrame:
    """Pair each total with the ``level`` at its forecast origin, ``horizon`` months earlier.

    Holdout totals are paired with the last level before the holdout period, and training totals with each of the
    previous ``months`` levels. Each window partition holds only one row per month.
    """
    window = Window.partitionBy("entity_code").orderBy("period")
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_total = F.log("actual_total")
    rolling_median = _median_of_three(
        log_total, F.lag(log_total, 1).over(window), F.lag(log_total, 2).over(window)
    )
    state = F.struct(
        F.when(F.abs(log_total - rolling_median) > SLIP, rolling_median)
        .otherwise(log_total)
        .alias("level"),
        F.floor(F.log2("payments")).alias("size_class"),
        month_number("period").alias("month"),
        F.row_number().over(window).alias("history"),
    )
    origins = F.when(
        F.col("held_out"),
        F.array(F.last("state", ignorenulls=True).over(expanding_window)),
    ).otherwise(
        F.array(*(F.lag("state", offset + 1).over(window) for offset in range(months)))
    )
    return (
        totals.withColumn("state", F.when(~F.col("held_out"), state))
        .withColumn("origins", origins)
        .select(
            "entity_code",
            "period",
            "actual_total",
            "held_out",
            F.inline(F.array_compact("origins")),
        )
        .withColumn("horizon", month_number("period") - F.col("month"))
    )


def _estimate_error_stats(backtest_pairs: DataFrame, coverage: float) -> DataFrame:
    """Estimate monthly ``growth`` and one-month ``spread`` from backtest errors, per size class and overall (null)."""
    error = F.log("actual_total") - F.col("level")
    tail_prob = (1 - coverage) / 2
    error_stats = F.struct(
        F.percentile_approx(error / F.col("horizon"), 0.5).alias("growth"),
        F.percentile_approx(
            error / F.sqrt("horizon"), [tail_prob, 1 - tail_prob]
        ).alias("spread"),
    )
    return backtest_pairs.rollup("size_class").agg(
        error_stats.alias("errors"), F.count("*").alias("n_errors")
    )


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, or null if any of them is null."""
    return (
        first
        + second
        + third
        - F.least(first, second, third)
        - F.greatest(first, second, third)
    )

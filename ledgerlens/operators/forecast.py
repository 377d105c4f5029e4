"""Trend lines, forecasts and the spending back-test.

Least-squares fits use the SQL regression aggregates (``regr_slope``,
``regr_intercept``), which combine partial states across tasks, so a fit over an
owner's rows never needs the rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.budget import with_budget
from ledgerlens.operators.ledger import expense_rows

OWNER = ("user_id",)


def with_position(monthly: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Add ``x`` = 0, 1, ... in month order per key; gaps between months are ignored."""
    w = Window.partitionBy(*by).orderBy("month")
    return monthly.withColumns({"x": (F.row_number().over(w) - 1).cast("double"),
                                "y": F.col("net_flow").cast("double")})


def net_flow_trend(monthly: DataFrame, by: Sequence[str] = OWNER, min_months: int = 2) -> DataFrame:
    """Slope and intercept of net flow against month position (keys with >= 2 months)."""
    pos = with_position(monthly, by)
    return (pos.groupBy(*by)
            .agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                 F.count(F.lit(1)).alias("n_months"),
                 F.max_by("month", "month").alias("last_month"))
            .filter(F.col("n_months") >= min_months))


def net_flow_forecast(monthly: DataFrame, horizon: int = 6, by: Sequence[str] = OWNER,
                      z: float = 1.96, min_months: int = 3) -> DataFrame:
    """Extend the trend over the next ``horizon`` calendar months with a constant band
    of ``z`` population standard deviations of the residuals."""
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must lie in 1..12")
    pos = with_position(monthly, by)
    trend = net_flow_trend(monthly, by, min_months)
    resid = (pos.join(trend, list(by), "inner")
             .groupBy(*by)
             .agg(F.stddev_pop(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
                  .alias("__sd")))
    return (trend.join(resid, list(by), "inner")
            .select(*by, "slope", "intercept", "n_months", "last_month", "__sd",
                    F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .withColumns({
                "month": F.add_months("last_month", F.col("step")),
                "forecast": F.col("intercept") + F.col("slope") * (F.col("n_months") - 1 + F.col("step")),
                "__band": F.col("__sd") * z})
            .withColumns({"lower": F.col("forecast") - F.col("__band"),
                          "upper": F.col("forecast") + F.col("__band")})
            .select(*by, "month", "step", "forecast", "lower", "upper"))


def forecast_insights(monthly: DataFrame, horizon: int = 6, by: Sequence[str] = OWNER,
                      recent: int = 3) -> DataFrame:
    """Mean forecast, gap to the mean of the last ``recent`` months, outlook,
    percent change and trend direction."""
    fc = net_flow_forecast(monthly, horizon, by)
    summary = fc.groupBy(*by).agg(
        F.avg("forecast").alias("mean_forecast"),
        F.min_by("forecast", "step").alias("__first"),
        F.max_by("forecast", "step").alias("__last"))
    w = Window.partitionBy(*by).orderBy(F.col("month").desc())
    recent_mean = (monthly.withColumn("__r", F.row_number().over(w))
                   .filter(F.col("__r") <= recent)
                   .groupBy(*by)
                   .agg((F.sum("net_flow").cast("double") / F.count(F.lit(1))).alias("recent_mean")))
    out = summary.join(recent_mean, list(by), "inner")
    return out.select(
        *by, "mean_forecast", "recent_mean",
        (F.col("mean_forecast") - F.col("recent_mean")).alias("gap"),
        F.when(F.col("mean_forecast") > 0, "Positive").otherwise("Negative").alias("outlook"),
        F.when(F.col("recent_mean") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("mean_forecast") / F.abs("recent_mean") - 1) * 100).alias("change_pct"),
        F.when(F.col("__last") > F.col("__first"), "Improving").otherwise("Declining").alias("trend"))


def day_ordinal(day_col: str = "day"):
    """Proleptic Gregorian day number, 0001-01-01 being 1."""
    return (F.datediff(F.col(day_col), F.lit("0001-01-01").cast("date")) + 1).cast("double")


def _split_rows(ledger: DataFrame, holdout_mod: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) with ``x``, the day, and ``y``, the withdrawal."""
    held = (F.col("id") % holdout_mod) == 0
    staged = ledger.withColumns({"x": day_ordinal(), "y": F.col("withdrawal").cast("double")})
    return staged.filter(~held), staged.filter(held)


def _spend_line(train: DataFrame, by: Sequence[str]) -> DataFrame:
    """Slope and intercept of withdrawal over days per key; without two distinct days, the mean."""
    coef = train.groupBy(*by).agg(
        F.regr_slope("y", "x").alias("__s"), F.regr_intercept("y", "x").alias("__i"),
        F.min("x").alias("__lo"), F.max("x").alias("__hi"),
        (F.sum("withdrawal").cast("double") / F.count(F.lit(1))).alias("__mean"))
    flat = (F.col("__lo").isNull()) | (F.col("__lo") == F.col("__hi"))
    return coef.select(*by,
                       F.when(flat, F.lit(0.0)).otherwise(F.col("__s")).alias("slope"),
                       F.when(flat, F.col("__mean")).otherwise(F.col("__i")).alias("intercept"))


def _predicted() -> Column:
    return F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * F.col("x")


def spend_regression(ledger: DataFrame, by: Sequence[str] = OWNER, holdout_mod: int = 5) -> DataFrame:
    """Back-test: fit withdrawal ~ day ordinal on rows with ``id % holdout_mod != 0``,
    predict the others. Fewer than two distinct training days give slope 0 and the
    training mean."""
    train, held = _split_rows(ledger, holdout_mod)
    return held.join(_spend_line(train, by), list(by), "left").select(
        "id", *by, "day", F.col("y").alias("actual"), _predicted().alias("predicted"))


def prediction_summary(ledger: DataFrame, by: Sequence[str] = OWNER, holdout_mod: int = 5) -> DataFrame:
    """Mean back-test prediction against mean withdrawal over all rows, per key.

    Predictions lie on a line, so their mean is the prediction for the mean day."""
    train, held = _split_rows(ledger, holdout_mod)
    pred = held.groupBy(*by).agg(F.avg("x").alias("x")).join(_spend_line(train, by), list(by), "left").select(
        *by, _predicted().alias("mean_predicted"))
    actual = ledger.groupBy(*by).agg(
        (F.sum("withdrawal").cast("double") / F.count(F.lit(1))).alias("mean_actual"))
    return (pred.join(actual, list(by), "inner")
            .withColumn("pct_change",
                        F.when(F.col("mean_actual") > 0,
                               (F.col("mean_predicted") - F.col("mean_actual")) / F.col("mean_actual") * 100)
                        .otherwise(F.lit(0.0))))


def spending_forecast(ledger: DataFrame, budgets: DataFrame, horizon: int = 6, by: Sequence[str] = OWNER) -> DataFrame:
    """``net_flow_forecast`` of the expenses of each category, with its budget and whether it is passed.

    A category has a value in each month of the key, 0 where nothing was spent, so the forecasts
    of all categories add up to that of all expenses. ``over`` allows for less than a cent.
    """
    by = list(by)
    slot = F.struct("category").alias("slot")  # a NULL category joins like any other
    spent = expense_rows(ledger).groupBy(*by, "month", slot).agg(F.sum("withdrawal").alias("spent"))
    months = ledger.select(*by, "month").distinct()
    grid = spent.select(*by, "slot").distinct().join(months, by).join(spent, [*by, "slot", "month"], "left")
    monthly = grid.withColumn("net_flow", F.coalesce("spent", F.lit(0)))
    forecast = net_flow_forecast(monthly, horizon, [*by, "slot"]).withColumn("category", F.col("slot.category"))
    return with_budget(forecast, budgets, by).withColumn(
        "over", F.coalesce(F.col("forecast") >= F.col("budget_limit").cast("double") + 0.01, F.lit(False)))

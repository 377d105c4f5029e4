"""Spending patterns by weekday, hour, month of the year and quarter.

Grids (seven weekdays, twelve months, weekday x hour) are built per key with
``explode(sequence(...))`` over the distinct keys, a fixed-factor expansion,
then left-joined to the aggregated cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import expense_rows

OWNER = ("user_id",)


def weekday_of(col: str = "day") -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(F.col(col))


def calendar_features(ledger: DataFrame, ts: str = "date") -> DataFrame:
    t = F.col(ts)
    return ledger.withColumns({
        "year_month": F.date_format(t, "yyyy-MM"),
        "weekday_name": F.date_format(t, "EEEE"),
        "weekday": F.weekday(t),
        "hour": F.hour(t),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "quarter": F.quarter(t),
    })


def _spine(keys: DataFrame, name: str, lo: int, hi: int) -> DataFrame:
    return keys.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(name))


def weekday_avg_spend(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Mean withdrawal per weekday over all rows; NULL for a weekday without rows."""
    cells = (ledger.groupBy(*by, weekday_of().alias("weekday"))
             .agg((F.sum("withdrawal").cast("double") / F.count(F.lit(1))).alias("avg_withdrawal")))
    keys = ledger.select(*by).distinct()
    return _spine(keys, "weekday", 0, 6).join(cells, [*by, "weekday"], "left")


def weekday_expense_profile(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Sum, mean and count of expenses per weekday; NULLs for a weekday without any."""
    exp = expense_rows(ledger)
    cells = (exp.groupBy(*by, weekday_of().alias("weekday"))
             .agg(F.sum("withdrawal").alias("total"), F.count(F.lit(1)).alias("n"))
             .withColumn("mean", F.col("total").cast("double") / F.col("n")))
    keys = exp.select(*by).distinct()
    return _spine(keys, "weekday", 0, 6).join(cells, [*by, "weekday"], "left")


def _weekday_matrix(rows: DataFrame, by: Sequence[str], other: str) -> DataFrame:
    """Totals by weekday and ``other``: every weekday x the ``other`` values of the
    key; 0 for an empty cell of a weekday with rows, NULL for a weekday without."""
    by = list(by)
    keys = [f"__k{i}" for i in range(len(by))]
    cells = rows.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)],
                         weekday_of().alias("__cw"), F.col(other).alias("__co")).agg(
        F.sum("withdrawal").alias("__total"))
    values = cells.select(*[F.col(k).alias("__g" + k) for k in keys], F.col("__co").alias("__o")) \
        .distinct()
    present = cells.select(*[F.col(k).alias("__p" + k) for k in keys], F.col("__cw").alias("__pw")) \
        .distinct().withColumn("__has", F.lit(True))
    grid = _spine(values, "__wd", 0, 6)
    cond = [F.col("__g" + k) == F.col(k) for k in keys] + [
        F.col("__wd") == F.col("__cw"), F.col("__o").eqNullSafe(F.col("__co"))]
    out = grid.join(cells, cond, "left")
    cond2 = [F.col("__g" + k) == F.col("__p" + k) for k in keys] + [F.col("__wd") == F.col("__pw")]
    out = out.join(present, cond2, "left")
    zero = F.lit(0).cast(out.schema["__total"].dataType)
    return out.select(*[F.col("__g" + k).alias(c) for c, k in zip(by, keys)],
                      F.col("__wd").alias("weekday"), F.col("__o").alias(other),
                      F.when(F.col("__has"), F.coalesce("__total", zero)).alias("total"))


def weekday_hour_matrix(ledger: DataFrame, by: Sequence[str] = OWNER, ts: str = "date") -> DataFrame:
    rows = expense_rows(ledger).withColumn("hour", F.hour(ts))
    return _weekday_matrix(rows, by, "hour")


def weekday_category_matrix(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return _weekday_matrix(ledger, by, "category")


def seasonal_avg_spend(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Mean withdrawal per month of the year, years pooled; NULL for empty months."""
    cells = (ledger.groupBy(*by, F.month("day").alias("month_of_year"))
             .agg((F.sum("withdrawal").cast("double") / F.count(F.lit(1))).alias("avg_withdrawal")))
    keys = ledger.select(*by).distinct()
    return _spine(keys, "month_of_year", 1, 12).join(cells, [*by, "month_of_year"], "left")


def seasonal_extremes(seasonal: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Highest and lowest month of the year by mean; the smaller month wins a tie."""
    known = seasonal.filter(F.col("avg_withdrawal").isNotNull())
    return known.groupBy(*by).agg(
        F.min_by("month_of_year", F.struct(-F.col("avg_withdrawal"), F.col("month_of_year")))
        .alias("peak_month"),
        F.max("avg_withdrawal").alias("peak_avg"),
        F.min_by("month_of_year", F.struct(F.col("avg_withdrawal"), F.col("month_of_year")))
        .alias("low_month"),
        F.min("avg_withdrawal").alias("low_avg"))


def seasonal_total_spend(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Expense total per month of the year; 0 for empty months."""
    exp = expense_rows(ledger)
    cells = exp.groupBy(*by, F.month("day").alias("month_of_year")).agg(
        F.sum("withdrawal").alias("total"))
    keys = exp.select(*by).distinct()
    out = _spine(keys, "month_of_year", 1, 12).join(cells, [*by, "month_of_year"], "left")
    return out.withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(28,2)")))


def quarterly_spend(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return ledger.groupBy(*by, F.quarter("day").alias("quarter")).agg(
        F.sum("withdrawal").alias("total"))

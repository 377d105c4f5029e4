"""Headline KPIs, the savings gauge and the one-row-per-owner overview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWNER = ("user_id",)


def _rate(income: Column, expenses: Column) -> Column:
    return F.when(income > 0, (income - expenses).cast("double") / income.cast("double") * 100) \
        .otherwise(F.lit(0.0))


def _pct(cur: Column, prev: Column) -> Column:
    return F.when(prev > 0, (cur - prev).cast("double") / prev.cast("double") * 100) \
        .otherwise(F.lit(0.0))


def executive_kpis(ledger: DataFrame, by: Sequence[str] = OWNER, days: int = 30) -> DataFrame:
    """Eight KPIs per key.

    T is the key's latest ``date``; M its calendar month and P the month before,
    whether or not P has rows. Balances follow file order (id). Rows of one moment are
    added up first; the anchors are joined to these sums, then one conditional aggregate.
    """
    by = list(by)
    has_bal = F.when(F.col("balance").isNotNull(), F.col("id"))
    ledger = ledger.groupBy(*by, "month", "date").agg(
        F.sum("deposit").alias("deposit"), F.sum("withdrawal").alias("withdrawal"),
        F.min(has_bal).alias("__first"), F.min_by("balance", has_bal).alias("__first_balance"),
        F.max(has_bal).alias("__last"), F.max_by("balance", has_bal).alias("__last_balance"))
    anchors = ledger.groupBy(*by).agg(F.max("date").alias("__t")).withColumns({
        "__m": F.trunc(F.to_date("__t"), "MM")}).withColumn("__p", F.add_months("__m", -1))
    staged = ledger.join(anchors, by, "inner")
    recent = F.col("date") > F.col("__t") - F.expr(f"INTERVAL {int(days)} DAYS")
    zero = F.lit(0).cast("decimal(28,2)")

    def in_month(m: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month") == F.col(m), F.col(c))), zero)

    agg = staged.groupBy(*by).agg(
        F.max_by("__last_balance", "__last").alias("current_balance"),
        (F.max_by("__last_balance", F.when(recent, F.col("__last")))
         - F.min_by("__first_balance", F.when(recent, F.col("__first")))).alias("balance_change_30d"),
        in_month("__m", "deposit").alias("income"),
        in_month("__m", "withdrawal").alias("expenses"),
        in_month("__p", "deposit").alias("__pi"),
        in_month("__p", "withdrawal").alias("__pe"))
    sr = _rate(F.col("income"), F.col("expenses"))
    psr = _rate(F.col("__pi"), F.col("__pe"))
    return agg.select(
        *by, "current_balance", "balance_change_30d", "income", "expenses",
        sr.alias("savings_rate"),
        _pct(F.col("income"), F.col("__pi")).alias("income_change_pct"),
        _pct(F.col("expenses"), F.col("__pe")).alias("expenses_change_pct"),
        (sr - psr).alias("savings_rate_change"))


def savings_gauge(kpis: DataFrame, by: Sequence[str] = OWNER, target: float = 20.0) -> DataFrame:
    sr = F.col("savings_rate")
    return kpis.select(
        *by, "savings_rate", F.lit(float(target)).alias("target"),
        (sr - target).alias("gap"),
        F.when(sr < 0, "negative").when(sr < target, "below_target").otherwise("on_target")
        .alias("band"))

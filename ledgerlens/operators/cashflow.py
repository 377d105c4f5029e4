"""Cash flow: monthly and daily roll-ups and the series built on them.

Every operator takes the ledger view (``operators.ledger.ledger_view``) and
grouping keys ``by`` (default: the owner). The ledger is reduced once by a
partially-aggregated ``groupBy``; windows then run over one row per owner and
month, which is small whatever the size of the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OWNER = ("user_id",)


def monthly_cash_flow(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Income, expenses and net flow per key and month that has rows."""
    return (ledger.groupBy(*by, "month")
            .agg(F.sum("deposit").alias("income"), F.sum("withdrawal").alias("expenses"))
            .withColumn("net_flow", F.col("income") - F.col("expenses")))


def monthly_statement(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Monthly cash flow plus closing balance (highest id with a balance) and counts."""
    has_bal = F.col("balance").isNotNull()
    return (ledger.groupBy(*by, "month")
            .agg(F.sum("deposit").alias("income"),
                 F.sum("withdrawal").alias("expenses"),
                 F.max_by(F.col("balance"), F.when(has_bal, F.col("id"))).alias("closing_balance"),
                 F.count(F.lit(1)).alias("n_txn"),
                 F.count("description").alias("n_described"))
            .withColumn("net_flow", F.col("income") - F.col("expenses")))


def _by_month(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("month")


def cumulative_net_flow(monthly: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    w = _by_month(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cum_net_flow", F.sum("net_flow").over(w))


def rolling_volatility(monthly: DataFrame, by: Sequence[str] = OWNER, months: int = 3) -> DataFrame:
    """Sample std of net flow over this and the previous ``months - 1`` rows."""
    w = _by_month(by).rowsBetween(-(months - 1), Window.currentRow)
    return monthly.withColumn("volatility", F.stddev_samp(F.col("net_flow").cast("double")).over(w))


def risk_metrics(monthly: DataFrame, by: Sequence[str] = OWNER,
                 medium: float = 1000.0, high: float = 3000.0) -> DataFrame:
    """Volatility, max drawdown of cumulative net flow and a risk level (>= 2 months)."""
    run = _by_month(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (monthly.withColumn("__c", F.sum("net_flow").over(run))
              .withColumn("__p", F.max("__c").over(run)))
    vol = F.stddev_samp(F.col("net_flow").cast("double"))
    out = (staged.groupBy(*by)
           .agg(vol.alias("volatility"),
                F.max(F.col("__p") - F.col("__c")).cast("double").alias("max_drawdown"),
                F.count(F.lit(1)).alias("__n"))
           .filter(F.col("__n") >= 2).drop("__n"))
    return out.withColumn(
        "risk_level",
        F.when(F.col("volatility") < medium, "Low").when(F.col("volatility") < high, "Medium")
        .otherwise("High"))


def cash_flow_waterfall(monthly: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Each month a step from the sum of earlier months; one total row per key."""
    before = _by_month(by).rowsBetween(Window.unboundedPreceding, -1)
    steps = (monthly.withColumn("start", F.coalesce(F.sum("net_flow").over(before),
                                                    F.lit(0).cast("decimal(38,2)")))
             .withColumn("change", F.col("net_flow"))
             .withColumn("end", F.col("start") + F.col("change"))
             .withColumn("direction", F.when(F.col("change") >= 0, "up").otherwise("down"))
             .withColumn("is_total", F.lit(False))
             .select(*by, "month", "start", "change", "end", "direction", "is_total"))
    totals = (monthly.groupBy(*by).agg(F.sum("net_flow").alias("change"))
              .select(*by, F.lit(None).cast("date").alias("month"),
                      F.lit(0).cast("decimal(38,2)").alias("start"), "change",
                      F.col("change").alias("end"), F.lit("total").alias("direction"),
                      F.lit(True).alias("is_total")))
    return steps.unionByName(totals)


def cash_flow_summary(monthly: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Mean monthly income, expenses and net; total net; savings rate."""
    agg = monthly.groupBy(*by).agg(
        (F.sum("income").cast("double") / F.count(F.lit(1))).alias("avg_income"),
        (F.sum("expenses").cast("double") / F.count(F.lit(1))).alias("avg_expenses"),
        (F.sum("net_flow").cast("double") / F.count(F.lit(1))).alias("avg_net"),
        F.sum("net_flow").alias("total_net"))
    return agg.withColumn(
        "savings_rate",
        F.when(F.col("avg_income") > 0, F.col("avg_net") / F.col("avg_income") * 100)
        .otherwise(F.lit(0.0)))


def _growth(last, first):
    return F.when(first == 0, F.lit(0.0)).otherwise(
        (last - first).cast("double") / first.cast("double") * 100)


def cash_flow_growth(monthly: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Percent growth of income and expenses from the first to the last month (>= 2)."""
    agg = monthly.groupBy(*by).agg(
        F.min_by("income", "month").alias("fi"), F.max_by("income", "month").alias("li"),
        F.min_by("expenses", "month").alias("fe"), F.max_by("expenses", "month").alias("le"),
        F.count(F.lit(1)).alias("n"))
    return agg.filter(F.col("n") >= 2).select(
        *by, _growth(F.col("li"), F.col("fi")).alias("income_growth"),
        _growth(F.col("le"), F.col("fe")).alias("expense_growth"))


def daily_activity(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return ledger.groupBy(*by, "day").agg(
        F.sum("deposit").alias("deposits"), F.sum("withdrawal").alias("withdrawals"),
        F.count(F.lit(1)).alias("n_txn"))


def daily_closing_balance(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Balance of each day's highest-id row that has one."""
    has_bal = F.col("balance").isNotNull()
    return ledger.groupBy(*by, "day").agg(
        F.max_by(F.col("balance"), F.when(has_bal, F.col("id"))).alias("closing_balance"))


def ledger_totals(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Income, expenses, net, count, first and last date, mean withdrawal."""
    return (ledger.groupBy(*by)
            .agg(F.sum("deposit").alias("income"), F.sum("withdrawal").alias("expenses"),
                 F.count(F.lit(1)).alias("n_txn"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .withColumn("net", F.col("income") - F.col("expenses"))
            .withColumn("mean_withdrawal", F.col("expenses").cast("double") / F.col("n_txn")))


def net_flow_series(ledger: DataFrame) -> DataFrame:
    """Per row: time, deposit, withdrawal, net flow and the stored balance."""
    return ledger.withColumn("net_flow", F.col("deposit") - F.col("withdrawal"))


def trailing_window(ledger: DataFrame, days: int = 30, by: Sequence[str] = OWNER,
                    day_col: str = "day") -> DataFrame:
    """Rows whose day is within ``days`` of the key's latest day (inclusive).

    The anchor is the data, not today. The per-key bounds are one small
    aggregate joined back; Catalyst turns the join into a broadcast when the
    number of keys is small, and into a shuffle join otherwise.
    """
    bounds = ledger.groupBy(*by).agg(F.max(day_col).alias("__last"), F.min(day_col).alias("__first"))
    lo = F.greatest(F.date_sub("__last", days), F.col("__first"))
    return (ledger.join(bounds, list(by), "inner")
            .filter((F.col(day_col) >= lo) & (F.col(day_col) <= F.col("__last")))
            .drop("__last", "__first"))


def recent_activity_summary(ledger: DataFrame, days: int = 30, by: Sequence[str] = OWNER) -> DataFrame:
    """Totals over the last ``days`` of each key's data, from its daily totals."""
    daily = ledger.groupBy(*by, "day").agg(
        F.sum("deposit").alias("deposit"), F.sum("withdrawal").alias("withdrawal"), F.count(F.lit(1)).alias("n"))
    return (trailing_window(daily, days, by).groupBy(*by)
            .agg(F.sum("deposit").alias("income"), F.sum("withdrawal").alias("expenses"),
                 F.sum("n").alias("n_txn"), F.min("day").alias("start_day"),
                 F.max("day").alias("end_day"))
            .withColumn("net", F.col("income") - F.col("expenses"))
            .withColumn("mean_withdrawal", F.col("expenses").cast("double") / F.col("n_txn")))

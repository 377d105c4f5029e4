"""Spending-pattern, distribution, budget and KPI jobs over the transaction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.schema import conform
from ledgerlens.operators import budget as bg
from ledgerlens.operators import distribution as ds
from ledgerlens.operators import kpi
from ledgerlens.operators import patterns as pt
from ledgerlens.operators.ledger import expense_rows
from ledgerlens.plans.cashflow import ledger
from ledgerlens.sources.tables import read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.calendar_features(ledger(spark, data_dir)),
                   "id bigint, year_month string, weekday_name string, weekday int, hour int, "
                   "month int, month_name string, quarter int")


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spent and share of the owner's total withdrawal per category (NULL included)."""
    per = ledger(spark, data_dir).groupBy("user_id", "category").agg(
        F.sum("withdrawal").alias("spent"))
    total = F.sum("spent").over(Window.partitionBy("user_id"))
    out = per.withColumn("share", F.when(total == 0, F.lit(None).cast("double"))
                         .otherwise(F.col("spent").cast("double") / total.cast("double")))
    return conform(out, "user_id bigint, category string, spent decimal(28,2), share double")


def weekday_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.weekday_avg_spend(ledger(spark, data_dir)),
                   "user_id bigint, weekday int, avg_withdrawal double")


def weekday_expense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.weekday_expense_profile(ledger(spark, data_dir)),
                   "user_id bigint, weekday int, total decimal(28,2), mean double, n bigint")


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.weekday_hour_matrix(ledger(spark, data_dir)),
                   "user_id bigint, weekday int, hour int, total decimal(28,2)")


def weekday_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.weekday_category_matrix(ledger(spark, data_dir)),
                   "user_id bigint, weekday int, category string, total decimal(28,2)")


def seasonal_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.seasonal_avg_spend(ledger(spark, data_dir)),
                   "user_id bigint, month_of_year int, avg_withdrawal double")


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.seasonal_extremes(pt.seasonal_avg_spend(ledger(spark, data_dir))),
                   "user_id bigint, peak_month int, peak_avg double, low_month int, low_avg double")


def seasonal_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.seasonal_total_spend(ledger(spark, data_dir)),
                   "user_id bigint, month_of_year int, total decimal(28,2)")


def quarterly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(pt.quarterly_spend(ledger(spark, data_dir)),
                   "user_id bigint, quarter int, total decimal(28,2)")


HISTOGRAM_COLUMNS = "user_id bigint, bin int, bin_low double, bin_high double, count bigint"


def amount_histogram(spark: SparkSession, data_dir: str, n_bins: int = 20) -> DataFrame:
    exp = expense_rows(ledger(spark, data_dir))
    return conform(ds.equal_width_histogram(exp, "withdrawal", n_bins, scale=100), HISTOGRAM_COLUMNS)


def describe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(ds.describe_ledger(ledger(spark, data_dir)),
                   "user_id bigint, measure string, n bigint, mean double, std double, min double, "
                   "q25 double, q50 double, q75 double, max double")


def expense_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(ds.expense_distribution(ledger(spark, data_dir)),
                   "user_id bigint, n bigint, mean double, median double, std double, p90 double")


def expense_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(ds.expense_box_stats(ledger(spark, data_dir)),
                   "user_id bigint, q1 double, median double, q3 double, iqr double, "
                   "lower_whisker double, upper_whisker double, n_outliers bigint")


def approx_expense_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(ds.approx_expense_percentiles(ledger(spark, data_dir)),
                   "user_id bigint, n bigint, p25 double, p50 double, p75 double, p90 double")


BUDGET_COLUMNS = ("category string, spent decimal(28,2), budget_limit decimal(18,2), "
                  "remaining decimal(29,2), usage_pct double, over boolean, band string")


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bg.budget_vs_actual(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"))
    return conform(out, "user_id bigint, " + BUDGET_COLUMNS)


def monthly_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bg.budget_vs_actual(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"),
                              period=("month",))
    return conform(out, "user_id bigint, month date, " + BUDGET_COLUMNS)


def budget_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    vs = bg.budget_vs_actual(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"))
    return conform(bg.budget_compliance(vs),
                   "user_id bigint, tracked bigint, n_over bigint, compliance double")


def track_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    out = bg.track_budget(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"))
    return conform(out, "id bigint, user_id bigint, category string, budget_limit decimal(18,2), "
                        "category_spent decimal(28,2), over boolean")


KPI_COLUMNS = ("user_id bigint, current_balance decimal(28,2), balance_change_30d decimal(29,2), "
               "income decimal(28,2), expenses decimal(28,2), savings_rate double, "
               "income_change_pct double, expenses_change_pct double, savings_rate_change double")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(kpi.executive_kpis(ledger(spark, data_dir)), KPI_COLUMNS)


def savings_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(kpi.savings_gauge(kpi.executive_kpis(ledger(spark, data_dir))),
                   "user_id bigint, savings_rate double, target double, gap double, band string")

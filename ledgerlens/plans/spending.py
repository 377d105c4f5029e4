"""Jobs on where the money goes: filters in one call, allocation, recurring payments,
repeated imports and the dashboards of saved views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.schema import conform
from ledgerlens.operators import filters as fl
from ledgerlens.operators import forecast as fc
from ledgerlens.operators import spending as sp
from ledgerlens.plans.cashflow import ledger
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table, stored_txns

#: Weekday card payments from 10 to 200 for food and shopping in 2023.
CARD_SPENDING = {"start_date": "2023-01-01", "end_date": "2023-12-31",
                 "categories": ("food_dining", "shopping"), "withdrawal_range": (10, 200),
                 "day_type": "weekdays", "search_query": "card"}


def apply_filters(spark: SparkSession, data_dir: str, specification: dict | None = None) -> DataFrame:
    """Ledger rows that meet a filter specification (the arguments of ``filters.apply_filters``)."""
    chosen = CARD_SPENDING if specification is None else specification
    return conform(fl.apply_filters(ledger(spark, data_dir), **chosen),
                   "id bigint, user_id bigint, date timestamp_ntz, description string, deposit decimal(18,2), "
                   "withdrawal decimal(18,2), category string, balance decimal(28,2)")


def expense_allocation(spark: SparkSession, data_dir: str,
                       by: Sequence[str] = ("user_id", "category")) -> DataFrame:
    """Expense total, share and count per owner and category, or per other columns."""
    out = sp.expense_allocation(ledger(spark, data_dir), by)
    return out.select(*by, F.col("spent").cast("decimal(28,2)").alias("spent"), "share", "n_expenses")


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an owner pays again and again, how often, since when and at what interval."""
    return conform(sp.recurring_payments(ledger(spark, data_dir)),
                   "user_id bigint, description string, withdrawal decimal(18,2), n_days bigint, "
                   "first_day date, last_day date, mean_gap_days double")


def reimported_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that repeat an earlier one and so count twice in every total."""
    return conform(sp.reimported_transactions(stored_txns(spark, data_dir)),
                   "id bigint, user_id bigint, first_id bigint")


def saved_view_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline figures of every saved view. Its monthly cash flow, its spending per
    category and the views whose pattern is invalid are written beside them."""
    out_dir = out_dir or work_dir(spark, "saved-views")
    requests = read_table(spark, data_dir, "search_requests")
    kept, invalid = fl.apply_saved_filters(spark, ledger(spark, data_dir), requests, summed=True)
    sp.view_totals(kept).write.mode("errorifexists").parquet(f"{out_dir}/totals")
    totals = spark.read.parquet(f"{out_dir}/totals")
    totals.groupBy("request_id", "user_id", "month").agg(
        F.sum("income").alias("income"), F.sum("expenses").alias("expenses")
    ).withColumn("net_flow", F.col("income") - F.col("expenses")).write.mode("errorifexists").parquet(
        f"{out_dir}/monthly_cash_flow")
    spent = totals.groupBy("request_id", "user_id", "category").agg(F.sum("expenses").alias("spent"))
    all_spent = totals.groupBy("request_id").agg(F.sum("expenses").alias("total"))
    spent.join(all_spent, "request_id").withColumn(
        "share", F.when(F.col("total") != 0, F.col("spent").cast("double") / F.col("total").cast("double"))
    ).drop("total").write.mode("errorifexists").parquet(f"{out_dir}/category_spend")
    invalid.write.mode("errorifexists").parquet(f"{out_dir}/invalid_patterns")
    return conform(sp.view_dashboards(requests, totals),
                   "request_id bigint, user_id bigint, n_txn bigint, income decimal(28,2), "
                   "expenses decimal(28,2), net decimal(29,2), mean_withdrawal double, first_day date, "
                   "last_day date, top_category string")


def spending_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Each owner's spending per category over the coming months, against the budgets."""
    out = fc.spending_forecast(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"), horizon)
    return conform(out, "user_id bigint, category string, month date, forecast double, lower double, upper double, "
                        "budget_limit decimal(18,2), over boolean")

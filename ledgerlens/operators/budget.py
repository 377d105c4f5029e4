"""Budgets against actual spending.

Budgets are keyed by owner and exact category text; when a pair was set more
than once the row with the greatest ``budget_id`` wins, and a NULL limit means
no budget. Spending is aggregated first and the (much smaller) budget table is
joined to the aggregate, never to the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWNER = ("user_id",)


def latest_budgets(budgets: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return budgets.groupBy(*by, "category").agg(
        F.max_by("budget_limit", "budget_id").alias("budget_limit"))


def with_budget(spent: DataFrame, budgets: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Add the ``budget_limit`` of each row's key and category, or NULL."""
    lim = latest_budgets(budgets, by)
    cond = [spent[c] == lim[c] for c in by] + [spent["category"] == lim["category"]]
    return spent.join(lim, cond, "left").select(spent["*"], lim["budget_limit"])


def _usage(df: DataFrame) -> DataFrame:
    lim = F.col("budget_limit")
    usage = F.when(lim.isNotNull() & (lim != 0),
                   F.bround(F.col("spent") / lim * 100, 1)).cast("double")
    return df.withColumns({
        "remaining": lim - F.col("spent"),
        "usage_pct": usage,
        "over": F.coalesce(F.col("spent") > lim, F.lit(False)),
    }).withColumn(
        "band",
        F.when(F.col("usage_pct").isNull(), F.lit(None).cast("string"))
        .when(F.col("usage_pct") > 100, "red").when(F.col("usage_pct") > 80, "orange")
        .otherwise("green"))


def budget_vs_actual(ledger: DataFrame, budgets: DataFrame, by: Sequence[str] = OWNER,
                     period: Sequence[str] = ()) -> DataFrame:
    """Spent, limit, remaining, usage %, over flag and band per key and category
    present (NULL included); ``period=("month",)`` gives the monthly view."""
    spent = ledger.groupBy(*by, *period, "category").agg(F.sum("withdrawal").alias("spent"))
    return _usage(with_budget(spent, budgets, by))


def budget_compliance(vs_actual: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return vs_actual.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tracked"), F.count_if("over").alias("n_over")
    ).withColumn("compliance",
                 (F.col("tracked") - F.col("n_over")) / F.col("tracked") * 100)


def track_budget(ledger: DataFrame, budgets: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Each row with its category's limit, the category's total spending for the
    key and whether that total exceeds the limit."""
    by = list(by)
    spent = budget_vs_actual(ledger, budgets, by).select(
        *by, "category", F.col("spent").alias("category_spent"), "budget_limit")
    cond = [ledger[c] == spent[c] for c in by] + [ledger["category"].eqNullSafe(spent["category"])]
    out = ledger.join(spent, cond, "left").select(ledger["*"], spent["category_spent"],
                                                  spent["budget_limit"])
    return out.withColumn("over", F.coalesce(F.col("category_spent") > F.col("budget_limit"),
                                             F.lit(False)))

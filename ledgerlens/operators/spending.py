"""Where the money goes: allocation of expenses, recurring payments, repeated imports
and the figures of saved views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import expense_rows

OWNER = ("user_id",)


def _equal(columns: Sequence[str]) -> Column:
    """Columns equal to their copies named ``__<column>``, NULL being a value of its own."""
    return reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns), F.lit(True))


def _copies(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"__{c}") for c in columns]


def expense_allocation(ledger: DataFrame, by: Sequence[str] = ("user_id", "category")) -> DataFrame:
    """Spending, its share and the number of expense rows per combination of ``by``.

    The share is taken of all expenses that agree in every column but the last. Totals
    are joined to the grouped rows, so a key with many groups is not sorted in one task.
    """
    outer = list(by)[:-1]
    spent = expense_rows(ledger).groupBy(*by).agg(
        F.sum("withdrawal").alias("spent"), F.count(F.lit(1)).alias("n_expenses"))
    totals = spent.groupBy(*_copies(outer)).agg(F.sum("spent").alias("__total"))
    return spent.join(totals, _equal(outer)).select(
        *by, "spent", (F.col("spent").cast("double") / F.col("__total").cast("double")).alias("share"),
        "n_expenses")


def recurring_payments(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Expenses of equal text and amount on two or more days, with their mean interval.

    Repeated imports fall on the same day and change nothing."""
    found = expense_rows(ledger).groupBy(*by, "description", "withdrawal").agg(
        F.count_distinct("day").alias("n_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day")).filter(F.col("n_days") > 1)
    return found.withColumn(
        "mean_gap_days", F.date_diff("last_day", "first_day") / (F.col("n_days") - 1))


def reimported_transactions(
        stored: DataFrame,
        same: Sequence[str] = ("user_id", "date", "description", "amount", "transaction_type")) -> DataFrame:
    """Stored rows that repeat an earlier row in all of ``same``, with that row's id."""
    first = stored.groupBy(*_copies(same)).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    return stored.join(first, _equal(same)).filter(F.col("id") != F.col("first_id")).select(
        "id", "user_id", "first_id")


def view_totals(kept: DataFrame) -> DataFrame:
    """Sums of the rows that saved views keep, added up per request, month and category:
    the small table behind all figures of a view."""
    return kept.groupBy("request_id", "user_id", "month", "category").agg(
        F.sum("deposit").cast("decimal(28,2)").alias("income"), F.sum("withdrawal").cast("decimal(28,2)").alias("expenses"),
        F.sum("n_rows").alias("n_txn"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def view_dashboards(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """One row of headline figures per request, from :func:`view_totals`.

    A view without rows has zero totals and no days, mean or top category. The top
    category is the one with the most spending, the first in the alphabet among equals."""
    per_category = totals.groupBy("request_id", "category").agg(
        *[F.sum(c).alias(c) for c in ("income", "expenses", "n_txn")],
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    rank = F.when(F.col("category").isNotNull(), F.struct((-F.col("expenses")).alias("less"), F.col("category")))
    figures = per_category.groupBy("request_id").agg(
        F.min_by("category", rank).alias("top_category"),
        *[F.sum(c).alias(c) for c in ("income", "expenses", "n_txn")],
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    out = requests.select("request_id", "user_id").join(figures, "request_id", "left")
    return out.withColumn("mean_withdrawal", F.col("expenses").cast("double") / F.col("n_txn")).withColumns({
        c: F.coalesce(c, F.lit(0)) for c in ("income", "expenses", "n_txn")
    }).withColumn("net", F.col("income") - F.col("expenses"))

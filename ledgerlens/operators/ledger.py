"""The ledger view of the transaction store.

A stored row carries one ``amount`` and a ``transaction_type``. The ledger view
splits it into ``deposit`` and ``withdrawal`` (the other one is 0) and adds the
calendar ``day`` and ``month`` of ``date``. File order is ascending ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def deposit_col(amount: str = "amount", kind: str = "transaction_type") -> Column:
    return F.when(F.col(kind) == "deposit", F.col(amount)).otherwise(F.lit(0)).cast(MONEY)


def withdrawal_col(amount: str = "amount", kind: str = "transaction_type") -> Column:
    return F.when(F.col(kind) == "withdrawal", F.col(amount)).otherwise(F.lit(0)).cast(MONEY)


def ledger_view(stored: DataFrame) -> DataFrame:
    """Stored rows with ``deposit``, ``withdrawal``, ``day`` and ``month`` added."""
    day = F.to_date("date")
    return stored.withColumns({
        "deposit": deposit_col(),
        "withdrawal": withdrawal_col(),
        "day": day,
        "month": F.trunc(day, "MM"),
    })


def expense_rows(ledger: DataFrame) -> DataFrame:
    """Rows that spend money: ``withdrawal > 0``."""
    return ledger.filter(F.col("withdrawal") > 0)


def recurring_flags(ledger: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """(id, recurring): true for every row whose (key, description, deposit,
    withdrawal) occurs at least twice; NULL texts are equal, case matters.

    Repeats are counted by a partially-aggregated group-by and joined back
    NULL-safely, instead of a window that would sort every row of a key together.
    """
    keys = [*by, "description", "deposit", "withdrawal"]
    groups = (ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1).drop("__n").withColumn("__rec", F.lit(True)))
    cond = [ledger[k].eqNullSafe(groups[k]) for k in keys]
    return ledger.join(groups, cond, "left").select(
        ledger["id"], F.coalesce(groups["__rec"], F.lit(False)).alias("recurring"))

"""Do the balances of a statement agree with its amounts?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import previous_value, running_total


def balance_gaps(lines: DataFrame, by: Sequence[str] = ("source", "file_id"), order: str = "line") -> DataFrame:
    """The lines whose ``balance`` is not the previous one plus all deposits minus withdrawals since.

    Adds ``expected`` and ``difference``. Lines without a balance count with their amounts; a
    statement's first balance has nothing to agree with. Such a line points to an amount that
    was misread, or to lines that are missing before it.
    """
    totals = running_total(lines, by, order, F.col("deposit") - F.col("withdrawal"), "__total")
    stated = previous_value(totals.filter(F.col("balance").isNotNull()), by, order, F.struct("balance", "__total"), "__previous")
    expected = F.col("__previous.balance") + (F.col("__total") - F.col("__previous.__total"))
    return stated.withColumn("expected", expected.cast("decimal(30,2)")).filter(
        F.col("balance") != F.col("expected")).withColumn("difference", F.col("balance") - F.col("expected")).drop(
        "__total", "__previous")

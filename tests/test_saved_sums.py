"""Sums of saved filters equal those of the rows that the filters keep."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.filters import apply_saved_filters, filter_impact
from ledgerlens.operators.ledger import ledger_view
from ledgerlens.operators.spending import view_totals


@pytest.fixture(scope="module")
def saved(spark):
    """Ledger rows and saved filters of two owners, drawn at random for this test."""
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 20)
    stored = spark.createDataFrame(
        [(i, pick.choice([1, 1, 1, 2]), start + dt.timedelta(hours=pick.randrange(1500)), pick.choice(["Tea", "tea house", "rent"]),
          Decimal(pick.randrange(9)) / 4, pick.choice(["deposit", "withdrawal"]), pick.choice(["a", "b", "c", None]))
         for i in range(900)],
        "id long, user_id long, date timestamp_ntz, description string, amount decimal(18,2), transaction_type string, category string")

    def maybe(value):
        return pick.choice([None, None, value])

    day = lambda: (start + dt.timedelta(days=pick.randrange(62))).date()
    money = lambda: Decimal(pick.randrange(9)) / 4
    requests = spark.createDataFrame(
        [(i, pick.choice([1, 1, 2, 3]), pick.choice(["keyword", "regex"]), pick.choice([None, "", "TEA", "[x"]), maybe(day()), maybe(day()),
          pick.choice([[], [], ["a"], ["b", "c", "b", "none"], ["none"]]), maybe(money()), maybe(money()), maybe(money()), maybe(money()),
          pick.choice([None, "all", "weekdays", "weekends"])) for i in range(90)],
        "request_id long, user_id long, search_type string, query string, start_date date, end_date date, categories array<string>, "
        "withdrawal_min decimal(18,2), withdrawal_max decimal(18,2), deposit_min decimal(18,2), deposit_max decimal(18,2), day_type string")
    return ledger_view(stored).cache(), requests.cache()


@pytest.mark.parametrize("few", [0, 8])
def test_summed_filters_equal_the_sums_of_their_matches(spark, saved, few):
    ledger, requests = saved
    columns = ("user_id", "month", "category", "deposit", "withdrawal", "day")
    matches, _ = apply_saved_filters(spark, ledger, requests, columns=columns)
    single = matches.withColumns({"n_rows": F.lit(1), "first_day": F.col("day"), "last_day": F.col("day")})
    summed, _ = apply_saved_filters(spark, ledger, requests, summed=True, few=few)
    expected = {tuple(r) for r in view_totals(single).collect()}
    assert len(expected) > 100 and {tuple(r) for r in view_totals(summed).collect()} == expected
    if few == 0:  # one row for all that a filter keeps of a month and category
        assert summed.count() == len(expected) < matches.count() / 4


def test_impact_of_summed_filters(spark, saved):
    ledger, requests = saved
    matches, _ = apply_saved_filters(spark, ledger, requests)
    summed, _ = apply_saved_filters(spark, ledger, requests, summed=True, few=4)
    expected = {tuple(r) for r in filter_impact(ledger, requests, matches).collect()}
    assert {tuple(r) for r in filter_impact(ledger, requests, summed).collect()} == expected

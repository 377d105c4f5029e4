"""Spending jobs: against SQL at sf0.01, and on small tables made up here."""

import os

import duckdb
import pytest

from ledgerlens.operators.filters import apply_filters
from ledgerlens.operators.ledger import ledger_view
from ledgerlens.plans import cashflow, rows, spending, text
from ledgerlens.plans import spending_sql as q
from ledgerlens.sources.tables import read_table, stored_txns
from tests.frames import assert_same

CASES = [
    (spending.apply_filters, q.APPLY_FILTERS_SQL),
    (spending.expense_allocation, q.EXPENSE_ALLOCATION_SQL),
    (spending.recurring_payments, q.RECURRING_PAYMENTS_SQL),
    (spending.reimported_transactions, q.REIMPORTED_TRANSACTIONS_SQL),
    (spending.spending_forecast, q.SPENDING_FORECAST_SQL),
    (text.score_sentiment_lexicon, q.SCORE_SENTIMENT_LEXICON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    con = duckdb.connect()
    for t in ("stored_txns", "sentiment_lexicon", "budgets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t)}.parquet')")
    actual, expected = job(spark, sf).toPandas(), con.execute(sql).df()
    assert len(expected) and list(expected.columns) == list(actual.columns)
    assert_same(actual, expected, list(actual.columns))


def test_filters_in_turn_keep_what_meets_both(spark, sf):
    led = ledger_view(stored_txns(spark, sf))
    assert apply_filters(led).count() == led.count()
    one, two = {"day_type": "weekends"}, {"search_query": "card|coffee", "search_type": "regex"}
    both = apply_filters(led, **one, **two)
    assert 0 < both.count() == apply_filters(apply_filters(led, **two), **one).count()
    with pytest.raises(ValueError, match=r"\(broken"):
        apply_filters(led, search_query="(broken", search_type="regex")


def test_saved_views_add_up_to_their_matches(spark, sf):
    views = spending.saved_view_dashboards(spark, sf).toPandas().set_index("request_id")
    assert len(views) == read_table(spark, sf, "search_requests").count()
    matches = rows.apply_saved_filters(spark, sf)
    led = cashflow.ledger(spark, sf)
    plain = matches.join(led, "id").groupBy("request_id").agg({"withdrawal": "sum", "day": "max", "id": "count"})
    for r in plain.collect():
        seen = views.loc[r.request_id]
        assert (seen.n_txn, seen.expenses, seen.last_day) == (r["count(id)"], r["sum(withdrawal)"], r["max(day)"])
    assert views.n_txn.sum() == matches.count()


def test_confidence_on_a_bin_edge_belongs_above_it(spark):
    smart = spark.createDataFrame([(1, 0.0), (1, 3 / 8), (1, 3 / 10)], "user_id long, smart_confidence double")
    bins = {r.bin: r["count"] for r in text.confidence_histogram(smart).collect()}
    assert len(bins) == 20 and {b for b, n in bins.items() if n} == {1, 17, 20}

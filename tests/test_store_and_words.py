"""Store reads and writes, word statistics, TF-IDF, vector search and merchants on small
made-up tables, with results worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.distribution import approx_expense_percentiles
from ledgerlens.operators.search import semantic_search
from ledgerlens.operators.words import (description_length_histogram, description_overview, top_words,
                                        word_cloud_weights, word_frequency_histogram)
from tests.test_rows import _store

ENTRY = ("entry_id long, user_id long, entered_at timestamp_ntz, date date, description string, "
         "deposit decimal(18,2), withdrawal decimal(18,2), category string")


def entry(key, owner, day, text, deposit="0", withdrawal="0", category=None):
    return (key, owner, dt.datetime(2024, 6, 1), dt.date(2024, 5, day), text, Decimal(deposit), Decimal(withdrawal), category)


def texts(spark, *descriptions):
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(descriptions)], "id long, user_id long, description string")


@pytest.fixture(scope="module")
def store(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    return _store(spark, [
        dict(id=1, user_id=1, date=day(1), balance=Decimal("50.00")),
        dict(id=2, user_id=1, date=day(3), balance=Decimal("70.00")),
        dict(id=3, user_id=1, date=day(3)),
        dict(id=4, user_id=1, date=day(2, 23)),
        dict(id=5, user_id=2, date=day(9)),
    ])


def test_word_statistics(spark):
    df = texts(spark, "The fee, FEE, fee at shop", "shop and #4521", None, "")
    assert [(r["rank"], r.token, r.n) for r in top_words(df, 3).orderBy("rank").collect()] == [(1, "fee,", 2), (2, "shop", 2), (3, "#4521", 1)]
    assert [r["count"] for r in word_frequency_histogram(df, 2).collect()] == [2, 2]
    lengths = description_length_histogram(df, 3).orderBy("bin").collect()
    assert [r["count"] for r in lengths] == [2, 1, 1]  # 0, 0, 3 and 6 words
    cloud = word_cloud_weights(df, 2, stop_words=["the", "at", "and"]).orderBy("rank").collect()
    assert [(r.token, r.n, r.weight) for r in cloud] == [("fee", 3, 1.0), ("shop", 2, pytest.approx(2 / 3))]
    seen = description_overview(df).first()
    assert (seen.n_txn, seen.mean_words, seen.distinct_first_words, seen.n_text_anomalies) == (4, 9 / 4, 3, 0)


def test_search_ranks_ties_by_id_and_skips_odd_vectors(spark):
    rows = [(5, [2.0, 0.0]), (3, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (4, [0.0, 0.0]), (6, None), (7, [1.0]), (8, [-1.0, 0.0])]
    found = semantic_search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), [1.0, 0.0])
    assert [(r["rank"], r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [
        (1, 3, 1.0), (2, 5, 1.0), (3, 1, pytest.approx(0.5 ** 0.5))]


def test_approximate_percentiles_are_values_of_near_rank(spark):
    ledger = spark.range(1, 2001).select(F.lit(1).alias("user_id"), F.col("id").cast("decimal(18,2)").alias("withdrawal"))
    row = approx_expense_percentiles(ledger.union(spark.createDataFrame([(1, Decimal(0))], ledger.schema))).first()
    assert row.n == 2000
    for name, share in (("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)):
        assert row[name] == int(row[name]) and abs(row[name] - share * 2000) <= 20

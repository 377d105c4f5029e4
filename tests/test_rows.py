"""Row-level jobs on small tables built here: recurring flags, deletes, corrections,
running totals that cross block boundaries and ranks over range partitions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.schema import STORE_COLUMNS
from ledgerlens.operators.ledger import ledger_view, recurring_flags
from ledgerlens.operators.sequence import running_total, sequence_number


def _store(spark, rows):
    full = []
    for r in rows:
        base = dict(id=None, user_id=None, date=dt.datetime(2024, 1, 1), description="x",
                    amount=Decimal("1.00"), transaction_type="withdrawal", category="c", subcategory="",
                    balance=None, account_name="default", tags="", notes="", is_recurring=False,
                    merchant="", location="", sentiment_score=None, anomaly_score=None,
                    created_at=dt.datetime(2024, 1, 1), updated_at=dt.datetime(2024, 1, 1))
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, STORE_COLUMNS)


def test_running_total_across_blocks(spark):
    rows = [(u, i, float(i % 7) - 3) for u in (1, 2) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "user_id int, id long, v double")
    out = running_total(df, ["user_id"], "id", "v", "run", block_size=16).orderBy("user_id", "id").collect()
    expect, acc = [], {}
    for u, i, v in sorted(rows):
        acc[u] = acc.get(u, 0.0) + v
        expect.append(acc[u])
    assert [r.run for r in out] == expect


def test_sequence_number_is_dense_per_key(spark):
    rows = [(u, i, dt.datetime(2024, 1, 1) + dt.timedelta(days=(i * 37) % 11)) for u in (1, 2, 3)
            for i in range(50)]
    df = spark.createDataFrame(rows, "user_id int, id long, date timestamp_ntz").repartition(7)
    out = sequence_number(df, ["user_id"], ["date", "id"], "seq", F.to_date("date")).toPandas()
    for _, g in out.groupby("user_id"):
        g = g.sort_values(["date", "id"])
        assert list(g["seq"]) == list(range(1, len(g) + 1))


def test_recurring_treats_null_text_as_equal(spark):
    store = _store(spark, [dict(id=1, user_id=1, description=None), dict(id=2, user_id=1, description=None),
                           dict(id=3, user_id=1, description="a"), dict(id=4, user_id=2, description="a"),
                           dict(id=5, user_id=2, description="A")])
    flags = {r.id: r.recurring for r in recurring_flags(ledger_view(store)).collect()}
    assert flags == {1: True, 2: True, 3: False, 4: False, 5: False}

"""Planted structure for the models: outliers must be isolated, the labelling laws
must hold, and both scoring paths (one task per owner, salted groups) must agree."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.anomaly import isolation_scores, label_anomalies


@pytest.fixture(scope="module")
def planted(spark):
    rows = []
    for owner in (1, 2):
        for i in range(600):
            wd = Decimal(str(20 + (i * 37) % 60)) if i % 5 else Decimal("0")
            dep = Decimal("0") if i % 5 else Decimal(str(1000 + (i * 13) % 200))
            rows.append((owner * 10_000 + i, owner, dep, wd))
        rows.append((owner * 10_000 + 900, owner, Decimal("0"), Decimal("25000")))   # planted
        rows.append((owner * 10_000 + 901, owner, Decimal("90000"), Decimal("0")))   # planted
    return spark.createDataFrame(rows, "id long, user_id long, deposit decimal(18,2), withdrawal decimal(18,2)")


def test_planted_outliers_and_laws(planted):
    labels = label_anomalies(isolation_scores(planted), 0.01).toPandas()
    flagged = set(labels.loc[labels.anomaly == -1, "id"])
    assert {10_900, 10_901, 20_900, 20_901} <= flagged
    for _, g in labels.groupby("user_id"):
        assert (g.anomaly == -1).mean() <= 0.03
        cut = g.loc[g.anomaly == -1, "anomaly_score"].min()
        assert (g.loc[g.anomaly_score > cut, "anomaly"] == -1).all()


def test_salted_scoring_matches_single_task(planted):
    one = isolation_scores(planted).select("id", F.col("anomaly_score").alias("a"))
    salted = isolation_scores(planted, rows_per_group=100).select("id", F.col("anomaly_score").alias("b"))
    both = one.join(salted, "id").toPandas()
    assert len(both) == planted.count()
    assert (both.a - both.b).abs().max() < 1e-12


def test_large_owner_trains_on_the_same_rows(spark):
    rows = spark.range(3000).selectExpr(
        "id", "1L user_id", "cast(0 as decimal(18,2)) deposit", "cast(id * 37 % 500 as decimal(18,2)) withdrawal")
    few = dict(trees=5, sample_size=64)  # a pool of 320 rows, far fewer than the owner has
    one = isolation_scores(rows, **few).select("id", F.col("anomaly_score").alias("a"))
    both = one.join(isolation_scores(rows, rows_per_group=500, **few), "id").toPandas()
    assert len(both) == 3000 and (both.a - both.anomaly_score).abs().max() < 1e-12


def test_equal_transactions_are_nothing_unusual(spark):
    same = spark.range(100).selectExpr("id", "1L user_id", "0.5D anomaly_score")
    assert label_anomalies(same).filter("anomaly = -1").count() == 0


def test_anomaly_tasks_grow_with_the_rows(spark):
    ledger = spark.range(600).selectExpr("id", "id % 60 as user_id", "0 as deposit", "id % 7 as withdrawal")
    scores = isolation_scores(ledger, trees=3, rows_per_task=10)
    assert scores.rdd.getNumPartitions() >= 60 and scores.count() == 600

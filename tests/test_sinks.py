"""Round trips of the writers and exactly-once streaming, each in a fresh folder."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.schema import STORE_COLUMNS
from ledgerlens.sources import export as ex
from ledgerlens.streaming import monthly
from tests.test_rows import _store


@pytest.fixture()
def odd_store(spark):
    # made-up rows with text that needs quoting, NULLs and empty strings
    return _store(spark, [
        dict(id=1, user_id=1, description='comma, "quote"\nnew line', notes=None, tags=""),
        dict(id=2, user_id=1, description="", amount=Decimal("12345.67"), balance=Decimal("-3.50"),
             date=dt.datetime(2024, 2, 29, 23, 59, 59, 123456), sentiment_score=0.25),
        dict(id=3, user_id=2, description=None, transaction_type="deposit", is_recurring=None),
        dict(id=4, user_id=2, description="  padded\t ", notes=" "),
    ])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip(spark, odd_store):
    path = tempfile.mkdtemp(prefix="export-csv-") + "/out"
    ex.export_csv(odd_store, path)
    back = ex.read_csv_export(spark, path, ", ".join(f"`{c}` {t}" for c, t in odd_store.dtypes))
    assert _rows(back) == _rows(odd_store)


def test_json_round_trip(spark, odd_store):
    path = tempfile.mkdtemp(prefix="export-json-") + "/out"
    ex.export_json(odd_store, path)
    assert _rows(ex.read_json_export(spark, path, STORE_COLUMNS)) == _rows(odd_store)
    raw = spark.read.text(path).collect()
    assert all('"notes":null' in r.value or '"notes":' in r.value for r in raw)


def test_formatted_refuses_and_checks_encoding(spark, odd_store):
    base = tempfile.mkdtemp(prefix="export-fmt-")
    with pytest.raises(ValueError):
        ex.export_formatted(odd_store, base + "/zip", compression="zip")
    with pytest.raises(ValueError):
        ex.export_formatted(_store(spark, [dict(id=9, user_id=1, description="Café")]), base + "/a",
                            encoding="ASCII")
    ex.export_formatted(odd_store, base + "/tsv", fmt="tsv", date_style="dd-MMM-yyyy", compression="gzip")
    back = ex.read_formatted(spark, base + "/tsv", "tsv")
    assert sorted(r.date for r in back.collect()) == ["01-Jan-2024", "01-Jan-2024", "01-Jan-2024",
                                                      "29-Feb-2024"]


def test_monthly_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    early = _store(spark, [dict(id=i, user_id=1, date=dt.datetime(2024, 1 + i % 3, 5), amount=Decimal(i))
                           for i in range(1, 7)])
    late = _store(spark, [dict(id=100, user_id=1, date=dt.datetime(2024, 1, 20), amount=Decimal("1000"),
                               transaction_type="deposit")])
    early.coalesce(1).write.parquet(f"{landing}/a")
    monthly.start_monthly_stream(spark, landing, out, ckpt).awaitTermination()
    first = {r.month: r.net_flow for r in monthly.monthly_table(spark, out).collect()}
    # the stream stops; a late row for a closed month arrives; the stream restarts
    late.coalesce(1).write.parquet(f"{landing}/b")
    monthly.start_monthly_stream(spark, landing, out, ckpt).awaitTermination()
    monthly.start_monthly_stream(spark, landing, out, ckpt).awaitTermination()
    final = {r.month: r.net_flow for r in monthly.monthly_table(spark, out).collect()}
    assert final[dt.date(2024, 1, 1)] == first[dt.date(2024, 1, 1)] + 1000
    assert {k: v for k, v in final.items() if k != dt.date(2024, 1, 1)} == \
        {k: v for k, v in first.items() if k != dt.date(2024, 1, 1)}
    batch = early.unionByName(late)
    total = batch.select(F.sum(F.when(F.col("transaction_type") == "deposit", F.col("amount"))
                               .otherwise(-F.col("amount")))).first()[0]
    assert sum(final.values()) == total

"""Statement parsing, ranks and reports on small files made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.filters import invalid_patterns
from ledgerlens.operators.sequence import sequence_number
from ledgerlens.streaming.commit import write_once

SCHEMA = "file_id long, user_id long, uploaded_at timestamp_ntz, content binary"


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(20_000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("v"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = sequence_number(df.repartition(9), ["k"], ["v", "id"], "seq", F.floor(F.col("v") / 2**58))
        got = out.groupBy("k").agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.count("*")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert all(r[1] == r[3] == r[4] and r[2] == 1 for r in got)


def test_invalid_patterns_are_listed(spark):
    requests = spark.createDataFrame(
        [(1, 5, "regex", "[open"), (2, 5, "keyword", "[open"), (3, 6, "regex", "a+"), (4, 6, "regex", "")],
        "request_id long, user_id long, search_type string, query string")
    assert [(r.request_id, r.user_id) for r in invalid_patterns(requests).collect()] == [(1, 5)]


def test_batch_cut_off_before_its_marker_is_written_anew(spark, tmp_path):
    path = str(tmp_path / "batch")
    assert write_once(spark.range(5), path)
    (tmp_path / "batch" / "_SUCCESS").unlink()
    assert write_once(spark.range(5), path) and not write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5

"""Quality selection and vector search, on made-up rows."""

import math
from collections import Counter

import numpy as np

from ledgerlens.llm import importance, multi_index


def test_resampling_keeps_good_text(spark):
    # made-up texts: plain sentences are good, shouting and repeats are not
    rng = np.random.default_rng(5)
    words = ["river", "stone", "light", "under", "garden", "walks", "slowly", "paper", "house", "green"]
    plain = [(i, " ".join(rng.choice(words, 30)) + ".") for i in range(300)]
    bad = [(i, " ".join(f"{w.upper()}!!" for w in rng.choice(words, 30))) for i in range(300, 360)]
    docs = spark.createDataFrame([*plain, *bad], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = importance.resample(docs, labels).where("selected").select("doc_id").collect()
    assert {r[0] for r in kept} == set(range(300))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "a"), (3, "a")], "doc_id long, text string")
    assert importance.resample(odd, labels.limit(0)).where("selected").count() == 5
    assert importance.resample(odd.limit(0), labels).count() == 0


def test_weights_are_mean_log_ratios_of_counts(spark):
    texts = ["a b a.", "b b b", None, "", "c, a b", "a b a."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model = importance.fit(docs, {0, 4}, buckets=64)
    grams = [importance.ngram_buckets(t, 64).tolist() for t in texts]
    raw, target = (Counter(g for i in rows for g in grams[i]) for rows in (range(6), (0, 4)))
    ratio = lambda g: math.log((target[g] + 1) / (target.total() + 64)) - math.log((raw[g] + 1) / (raw.total() + 64))
    for row in docs.select("doc_id", model.log_weight(docs.text).alias("weight")).collect():
        expected = [ratio(g) for g in grams[row.doc_id]]
        assert abs(row.weight - sum(expected) / max(1, len(expected))) < 1e-12


def test_kth_largest_with_ties(spark):
    values = [1.0, 5.0, 5.0, 5.0, 2.0, -1e9, 7.0, 7.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k, v in enumerate(sorted(values, reverse=True), 1):
        assert importance.kth_largest(df, "v", k, bins=3) == v


def test_search_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 8))
    points[100:160] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, None] * 4), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = multi_index.search(vectors, vectors.where("vec_id % 20 = 0"), candidates=200, centroids=8, part_rows=50).toPandas()
    hits = 0
    assert set(got.query_id) == set(range(0, 900, 20))
    for q, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        assert found["rank"].tolist() == list(range(1, 11)) and q not in set(found.vec_id)
        assert np.allclose(found.score, away[found.vec_id], rtol=0, atol=1e-12)
        away[q] = np.inf
        nearest = np.lexsort((np.arange(900), away))[:10]
        hits += len(set(nearest) & set(found.vec_id))
        if 100 <= q < 160:
            assert found.vec_id.tolist() == nearest.tolist()
    assert hits >= 0.9 * 10 * got.query_id.nunique()
    assert multi_index.search(vectors.where("vec_id >= 2000 and vec_id < 2004"), vectors).count() == 0


def test_search_in_small_blocks_of_queries_finds_the_same(spark):
    points = np.random.default_rng(4).normal(size=(300, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    options = dict(candidates=300, centroids=2, part_rows=40)  # every query meets every cell
    got = multi_index.search(vectors, vectors, query_rows=25, **options).toPandas().sort_values(["query_id", "rank"])
    away = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    np.fill_diagonal(away, np.inf)
    assert got.vec_id.tolist() == np.argsort(away, axis=1)[:, :10].ravel().tolist()

"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, each quantised with its own small codebook; a pair
of centroids names a cell, so k centroids a half make k * k cells. A query walks
the cells in the order of their summed distance, with a heap, until they hold enough
vectors, and all vectors of those cells are compared exactly. Equal vectors are one
entry with their smallest ids, and large cells are searched in parts, so neither a
popular vector nor a crowded cell gathers in one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.storage import stored


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: finite, not all zero, no
    null in them, and of the commonest length."""
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0]["n"] if sizes else 0))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """One row per distinct vector: ``vector`` and its ``ids`` smallest ids, ascending."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.withColumn("place", place).where(F.col("place") <= ids)
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )


def kmeans(points: np.ndarray, k: int, steps: int = 15, seed: int = 0) -> np.ndarray:
    """Lloyd's centroids of a small matrix; empty clusters keep their place."""
    centers = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(steps):
        near = nearest(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centers))[:, None]
        centers = np.where(counts > 0, sums / np.maximum(counts, 1), centers)
    return centers


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every centroid."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ centers.T + (centers ** 2).sum(1)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return distances(points, centers).argmin(1)


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of vectors in each cell."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, points: np.ndarray) -> np.ndarray:
        return nearest(points[:, :self.half], self.first) * len(self.second) + nearest(points[:, self.half:], self.second)

    def probe(self, point: np.ndarray, wanted: int) -> list[int]:
        """Cells by rising summed distance until they hold ``wanted`` vectors."""
        a = distances(point[None, :self.half], self.first)[0]
        b = distances(point[None, self.half:], self.second)[0]
        order_a, order_b = a.argsort(), b.argsort()
        heap, cells, held = [(a[order_a[0]] + b[order_b[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(order_a[i]) * len(b) + int(order_b[j])
            if self.counts[cell]:
                cells.append(cell)
                held += int(self.counts[cell])
            # Each pair is reached once: down the first half only from the second half's start.
            if j + 1 < len(b):
                heapq.heappush(heap, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[order_a[i + 1]] + b[order_b[0]], i + 1, 0))
        return cells


def needed_share(index: MultiIndex, points: np.ndarray, k: int, recall: float, queries: int = 300) -> float:
    """The share of all vectors a query must compare to find ``recall`` of its neighbours.

    Measured on a sample: for each true neighbour of some sample points, the share of
    vectors held by the cells up to and including the neighbour's own.
    """
    cells = index.cells(points)
    counts = np.bincount(cells, minlength=len(index.first) * len(index.second))
    shares = []
    for i in range(min(queries, len(points))):
        point = points[i]
        away = ((points - point) ** 2).sum(1)
        away[i] = np.inf
        order = (distances(point[None, :index.half], index.first)[0][:, None]
                 + distances(point[None, index.half:], index.second)[0]).ravel().argsort()
        held = np.empty(len(counts))
        held[order] = counts[order].cumsum() / len(points)
        shares += held[cells[np.argsort(away, kind="stable")[:min(k, len(points) - 1)]]].tolist()
    return float(np.quantile(shares, recall)) if shares else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def build(entries: DataFrame, centroids: int, sample_rows: int, k: int,
          recall: float) -> tuple[MultiIndex, DataFrame, float]:
    """Fit the codebooks on at most ``sample_rows`` distinct vectors and index every one.

    Returns the index, ``entries`` with their ``cell``, and the :func:`needed_share`."""
    sample = entries.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas()
    points = np.array(sample["vector"].tolist(), float)
    half = points.shape[1] // 2
    index = MultiIndex(kmeans(points[:, :half], centroids), kmeans(points[:, half:], centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_matrix(batch.column("vector")))
                yield batch.append_column("cell", pa.array(cells, pa.int64()))

    schema = T.StructType([*entries.schema.fields, T.StructField("cell", T.LongType())])
    indexed = stored(entries.mapInArrow(assign, schema), "multi-index")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in indexed.groupBy("cell").count().collect():  # at most one row per cell
        counts[row["cell"]] = row["count"]
    index.counts = counts
    return index, indexed, needed_share(index, points, k, recall)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
           vector_col: str = "embedding", centroids: int = 32, candidates: int = 1000,
           recall: float = 0.96, sample_rows: int = 20_000, part_rows: int = 4000,
           query_rows: int = 4000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance
    in double precision; ties go to the smaller id, and a row is never its own neighbour.
    Each query compares at least ``candidates`` distinct vectors, and as large a share of
    them all as finds ``recall`` of the true neighbours on the sample of ``sample_rows``
    distinct vectors that the codebooks are fitted on. Rows that cannot be compared (see :func:`usable`) take no part; without any,
    the result is empty. About ``part_rows`` vectors and ``query_rows`` queries of a cell are
    compared at a time, however many it has.
    """
    spark = vectors.sparkSession
    out = "query_id long, rank int, vec_id long, score double"
    entries = stored(distinct_vectors(usable(vectors, id_col, vector_col), k + 1), "vectors")
    total = entries.count()
    if not total:
        return spark.createDataFrame([], out)
    index, indexed, share = build(entries, centroids, sample_rows, k, recall)
    width = len(entries.first()["vector"])
    wanted = max(candidates, math.ceil(total * share))
    asked = (
        usable(queries, id_col, vector_col).where(F.size("vector") == width)
        .select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.xxhash64("vector").alias("query_key"))
    )
    distinct = stored(asked.select("query_key", "query").distinct(), "queries")
    parts = np.maximum(1, -(-index.counts // part_rows))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(len(index.counts), np.int64)
        for batch in batches:
            if batch.num_rows:
                for point in _matrix(batch.column("query")):
                    met[index.probe(point, wanted)] += 1
        cells = np.flatnonzero(met)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "n": pa.array(met[cells], pa.int64())})

    blocks = np.ones(len(index.counts), np.int64)
    met = distinct.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in met.collect():  # at most one row per cell
        blocks[row["cell"]] = -(-row["n"] // query_rows)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, cells, numbers, dealt_to = [], [], [], []
            for i, (key, point) in enumerate(zip(batch.column("query_key").to_pylist(), _matrix(batch.column("query")))):
                for cell in index.probe(point, wanted):
                    block = key % int(blocks[cell])
                    for part in range(int(parts[cell])):
                        rows.append(i)
                        cells.append(cell)
                        numbers.append(part)
                        dealt_to.append(block)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield (taken.append_column("cell", pa.array(cells, pa.int64()))
                   .append_column("part", pa.array(numbers, pa.int64()))
                   .append_column("block", pa.array(dealt_to, pa.int64())))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if left.num_rows and right.num_rows:
            points = _matrix(right.column("vector"))
            names = right.column("ids").to_pylist()
            first = np.array([n[0] for n in names])
            for key, query in zip(left.column("query_key").to_pylist(), _matrix(left.column("query"))):
                score = np.sqrt(((points - query) ** 2).sum(1))
                close = np.flatnonzero(score <= np.partition(score, k)[k]) if len(score) > k + 1 else np.arange(len(score))
                for i in close[np.lexsort((first[close], score[close]))][:k + 1]:
                    keys += [key] * len(names[i])
                    ids += names[i]
                    scores += [float(score[i])] * len(names[i])
        return pa.table({"query_key": pa.array(keys, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    crowded = np.flatnonzero((parts > 1) | (blocks > 1))
    sizes = spark.createDataFrame(
        [(int(c), int(parts[c]), int(blocks[c])) for c in crowded], "cell long, parts long, blocks long")  # at most one row per cell
    dealt = indexed.join(F.broadcast(sizes), "cell", "left").select(
        "vector", "ids", "cell", F.pmod(F.xxhash64("vector"), F.coalesce("parts", F.lit(1))).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
    asked_cells = distinct.mapInArrow(probes, "query_key long, query array<double>, cell long, part long, block long")
    group = ["cell", "part", "block"]
    found = asked_cells.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInArrow(
        compare, "query_key long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_key").orderBy("score", "vec_id"))
    top = (
        found.withColumn("place", best).where(F.col("place") <= k + 1)
        .groupBy("query_key").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.select("query_id", "query_key").distinct().join(top, "query_key")
        .select("query_id", F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "n.vec_id", "n.score")
    )

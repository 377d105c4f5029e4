"""Isolation forest on (deposit, withdrawal) per owner (Liu, Ting and Zhou, 2008).

Plan, all on Spark:

1. Sample pool: per owner, the rows with the smallest ``xxhash64(id, seed)``, at
   most ``trees * sample_size`` of them. Hash choice makes the sample
   independent of partitioning.
2. Grow: ``applyInPandas`` per owner builds ``trees`` trees, each on
   ``sample_size`` rows picked from the pool by a per-tree hash, all trees level
   by level in vectorized steps; splits come from a generator seeded by the
   owner, so the forest is reproducible. The model is a small node table.
3. Score: an owner that fits one task is scored where it was grown. A larger
   owner's rows are salted into groups of bounded size, its node table is
   replicated to each salt, and ``cogroup().applyInPandas`` scores every group
   with vectorized traversal: score = 2^(-mean path / c(sample size)).
4. Label: per owner the (1 - c0) quantile of the scores (a bounded-size sketch)
   is the cut; rows scoring at or above it are -1, the rest 1.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.parallel import task_count

OWNER = ("user_id",)
NODE_SCHEMA = ("user_id bigint, node int, feature int, threshold double, left int, right int, "
               "size bigint")
EULER = 0.5772156649015329


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _tree_hash(keys: np.ndarray, tree: int) -> np.ndarray:
    """A per-tree pseudo-random order of row keys (SplitMix64 finalizer)."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) + np.uint64(tree + 1) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _forest(x_pool: np.ndarray, keys: np.ndarray, owner: int, trees: int, sample_size: int,
            seed: int) -> np.ndarray:
    """Grow ``trees`` isolation trees at once, level by level.

    Each tree takes the ``sample_size`` pool rows first in its own hash order.
    Returns one node table (feature, threshold, left, right, size) for all trees;
    node t (t < trees) is the root of tree t; leaves have feature -1.
    """
    n = len(keys)
    psi = min(sample_size, n)
    depth = max(1, math.ceil(math.log2(max(psi, 2))))
    picks = [np.argsort(_tree_hash(keys, t), kind="stable")[:psi] for t in range(trees)]
    x = x_pool[np.concatenate(picks)]
    node = np.repeat(np.arange(trees), psi)
    rng = np.random.default_rng([seed, (owner >> 32) & 0xFFFFFFFF, owner & 0xFFFFFFFF])
    feat = np.full(trees, -1, dtype=np.int64)
    thr = np.zeros(trees)
    left = np.full(trees, -1, dtype=np.int64)
    right = np.full(trees, -1, dtype=np.int64)
    size = np.full(trees, psi, dtype=np.int64)
    frontier = np.arange(trees)
    for _ in range(depth):
        if frontier.size == 0:
            break
        n_nodes = len(feat)
        lo = np.full((n_nodes, 2), np.inf)
        hi = np.full((n_nodes, 2), -np.inf)
        # Frontier nodes are numbered in a row; short numbers sort in linear time.
        order = np.argsort((node - frontier[0]).astype(np.min_scalar_type(frontier.size)), kind="stable")
        ns, xs = node[order], x[order]
        starts = np.flatnonzero(np.r_[True, ns[1:] != ns[:-1]])
        lo[ns[starts]] = np.minimum.reduceat(xs, starts, axis=0)
        hi[ns[starts]] = np.maximum.reduceat(xs, starts, axis=0)
        lo_f, hi_f = lo[frontier], hi[frontier]
        spread = hi_f > lo_f
        splittable = (size[frontier] > 1) & spread.any(axis=1)
        split = frontier[splittable]
        if split.size == 0:
            break
        choice = rng.random(split.size)
        both = spread[splittable].all(axis=1)
        f = np.where(both, (choice < 0.5).astype(np.int64), np.argmax(spread[splittable], axis=1))
        a = lo_f[splittable][np.arange(split.size), f]
        b = hi_f[splittable][np.arange(split.size), f]
        t = a + rng.random(split.size) * (b - a)
        first_child = n_nodes + 2 * np.arange(split.size)
        feat[split], thr[split] = f, t
        left[split], right[split] = first_child, first_child + 1
        feat = np.concatenate([feat, np.full(2 * split.size, -1, dtype=np.int64)])
        thr = np.concatenate([thr, np.zeros(2 * split.size)])
        left = np.concatenate([left, np.full(2 * split.size, -1, dtype=np.int64)])
        right = np.concatenate([right, np.full(2 * split.size, -1, dtype=np.int64)])
        # move the samples of split nodes to their children
        where = np.full(n_nodes, -1, dtype=np.int64)
        where[split] = np.arange(split.size)
        k = where[node]
        moving = k >= 0
        x, k = x[moving], k[moving]  # the others have reached their leaf
        node = first_child[k] + (x[np.arange(len(k)), f[k]] >= t[k])
        size = np.concatenate([size, np.bincount(node - n_nodes, minlength=len(feat) - n_nodes)])
        frontier = np.arange(n_nodes, len(feat))
    return np.column_stack([feat, thr, left, right, size]).astype(float)


def _pool(pdf: pd.DataFrame, pool_size: int) -> pd.DataFrame:
    return pdf.sort_values(["__h", "id"], kind="stable").head(pool_size)


def _score(nodes: np.ndarray, trees: int, x: np.ndarray, chunk: int = 500) -> np.ndarray:
    """Isolation score of each row of ``x`` over the node table of ``_forest``.

    Equal rows are scored once. All trees are traversed at once for a chunk of rows, one
    vectorized step per tree level; a chunk's positions (trees x rows) fit a core's cache.
    """
    pairs, place = np.unique(np.ascontiguousarray(x, dtype=float).view(complex).ravel(), return_inverse=True, equal_nan=False)
    x = pairs.view(float).reshape(-1, 2)
    leaf = nodes[:, 0] < 0
    here = np.arange(len(nodes))
    feature = np.where(leaf, 0, nodes[:, 0]).astype(np.int32)
    threshold = nodes[:, 1]
    # Children of node n at 2n and 2n + 1; a leaf leads to itself.
    child = np.where(leaf[:, None], here[:, None], nodes[:, 2:4]).astype(np.int32).ravel()
    depth = np.zeros(len(nodes))
    level, levels = np.flatnonzero(~leaf[:trees]), 0
    while level.size:
        levels += 1
        below = child.reshape(-1, 2)[level].ravel()
        depth[below] = levels
        level = below[~leaf[below]]
    path_length = depth + average_path(nodes[:, 4])
    psi = float(nodes[0, 4]) if len(nodes) else 1.0
    norm = float(average_path(np.array([psi]))[0]) or 1.0
    out = np.empty(len(x))
    for a in range(0, len(x), chunk):
        values = x[a:a + chunk].ravel()
        first = np.arange(0, len(values), 2, dtype=np.int32)
        at = np.repeat(np.arange(trees, dtype=np.int32)[:, None], len(first), axis=1)
        for _ in range(levels):
            at = child.take(2 * at + (values.take(first + feature.take(at)) >= threshold.take(at)))
        path = path_length.take(at).sum(axis=0)
        out[a:a + chunk] = np.power(2.0, -(path / max(trees, 1)) / norm)
    return out[place]


def _grow_and_score(trees: int, sample_size: int, seed: int):
    """Owners whose rows fit in one task: grow on the pool and score every row."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        owner = int(pdf["user_id"].iloc[0])
        pool = _pool(pdf, trees * sample_size)
        nodes = _forest(pool[["deposit", "withdrawal"]].to_numpy(dtype=float),
                        pool["id"].to_numpy(dtype=np.int64), owner, trees, sample_size, seed)
        x = pdf[["deposit", "withdrawal"]].to_numpy(dtype=float)
        return pd.DataFrame({"id": pdf["id"].to_numpy(dtype=np.int64), "user_id": owner,
                             "anomaly_score": _score(nodes, trees, x)})
    return run


def _grow_nodes(trees: int, sample_size: int, seed: int):
    """Large owners: grow on the pool and emit the forest as a node table."""
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        owner = int(pdf["user_id"].iloc[0])
        pool = _pool(pdf, trees * sample_size)
        nodes = _forest(pool[["deposit", "withdrawal"]].to_numpy(dtype=float),
                        pool["id"].to_numpy(dtype=np.int64), owner, trees, sample_size, seed)
        return pd.DataFrame({
            "user_id": owner, "node": np.arange(len(nodes), dtype=np.int32),
            "feature": nodes[:, 0].astype(np.int32), "threshold": nodes[:, 1],
            "left": nodes[:, 2].astype(np.int32), "right": nodes[:, 3].astype(np.int32),
            "size": nodes[:, 4].astype(np.int64)})
    return grow


def _score_nodes(trees: int):
    def score(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or nodes.empty:
            return pd.DataFrame({"id": pd.Series(dtype="int64"), "user_id": pd.Series(dtype="int64"),
                                 "anomaly_score": pd.Series(dtype=float)})
        table = nodes.sort_values("node")[["feature", "threshold", "left", "right", "size"]].to_numpy(
            dtype=float)
        x = rows[["deposit", "withdrawal"]].to_numpy(dtype=float)
        return pd.DataFrame({"id": rows["id"].to_numpy(dtype=np.int64), "user_id": rows["user_id"].to_numpy(),
                             "anomaly_score": _score(table, trees, x)})
    return score


def isolation_scores(ledger: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42,
                     rows_per_group: int = 200_000, rows_per_task: int = 50_000, by: Sequence[str] = OWNER) -> DataFrame:
    """(id, user_id, anomaly_score) for every ledger row.

    Owners with at most ``rows_per_group`` rows are grown and scored in one
    grouped task each. Larger owners are thinned by a hash threshold to about
    twice their pool, grown once, and scored in salted groups of bounded size
    that each receive a copy of the owner's node table. The number of tasks grows with
    the rows, so that a task has about ``rows_per_task`` of them, or one group.
    """
    by = list(by)
    h = F.xxhash64(F.col("id"), F.lit(seed))
    base = ledger.select("id", *by, F.col("deposit").cast("double").alias("deposit"),
                         F.col("withdrawal").cast("double").alias("withdrawal"), h.alias("__h"))
    pool_size = trees * sample_size
    tasks = max(task_count(ledger.sparkSession), ledger.count() // rows_per_task)
    sizes = base.groupBy(*by).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__salts", F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(rows_per_group))).cast("int"))
    sized = base.join(sizes, by, "inner")
    out_schema = "id bigint, user_id bigint, anomaly_score double"
    small = (sized.filter(F.col("__salts") == 1).drop("__n", "__salts")
             .repartition(tasks, *by).groupBy(*by).applyInPandas(_grow_and_score(trees, sample_size, seed), out_schema))
    big = sized.filter(F.col("__salts") > 1)
    # The smallest hashes, as in small owners: those below twice the share that the pool takes.
    unit = F.col("__h").cast("double") / float(1 << 64) + 0.5
    thinned = big.filter(unit < F.least(F.lit(1.0), F.lit(2.0 * pool_size) / F.col("__n")))
    w = Window.partitionBy(*by).orderBy(F.col("__h"), F.col("id"))
    pool = (thinned.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= pool_size)
            .drop("__r", "__n", "__salts"))
    nodes = pool.repartition(tasks, *by).groupBy(*by).applyInPandas(_grow_nodes(trees, sample_size, seed), NODE_SCHEMA)
    salted = big.withColumn("__salt", F.pmod(F.xxhash64("id"), F.col("__salts")).cast("int")) \
        .drop("__n", "__salts", "__h").repartition(tasks, *by, "__salt")
    model = (nodes.join(sizes.filter(F.col("__salts") > 1).select(*by, "__salts"), by, "inner")
             .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.col("__salts") - 1)))
             .drop("__salts").repartition(tasks, *by, "__salt"))
    large = (salted.groupBy(*by, "__salt").cogroup(model.groupBy(*by, "__salt"))
             .applyInPandas(_score_nodes(trees), out_schema))
    return small.unionByName(large)


def label_anomalies(scores: DataFrame, contamination: float = 0.01, by: Sequence[str] = OWNER,
                    accuracy: int = 10_000) -> DataFrame:
    """anomaly = -1 for rows at or above the key's (1 - contamination) score quantile.

    ``scores`` are read three times, so pass stored ones.
    Where rows tied at the quantile would more than double the share, only those above
    it are anomalies; so many equal transactions are nothing unusual."""
    by = list(by)
    cut = scores.groupBy(*by).agg(
        F.percentile_approx("anomaly_score", 1.0 - contamination, accuracy).alias("__cut"))
    counts = scores.groupBy(*by, "anomaly_score").agg(F.count(F.lit(1)).alias("__n"))
    cut = counts.join(cut, by).groupBy(*by, "__cut").agg(
        F.sum(F.when(F.col("anomaly_score") >= F.col("__cut"), F.col("__n"))).alias("__reached"),
        F.sum("__n").alias("__rows"))
    few = F.col("__reached") <= F.greatest(F.lit(1.0), 2 * contamination * F.col("__rows"))
    unusual = (F.col("anomaly_score") > F.col("__cut")) | ((F.col("anomaly_score") == F.col("__cut")) & few)
    return scores.join(cut, by, "inner").withColumn(
        "anomaly", F.when(unusual, F.lit(-1)).otherwise(F.lit(1))).drop("__cut", "__reached", "__rows")

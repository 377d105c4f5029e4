"""Quality selection by importance resampling.

Two generative models give the probability of hashed word n-grams: one for target
text (documents labelled good), one for the raw collection. A document's log weight
is the mean log ratio of its n-grams, and documents are drawn without replacement in
proportion to their weights by Gumbel top-k: the k largest of log weight plus noise.
Documents that look like the target stay, those made of n-grams that only the rest
of the collection uses go.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.memory import WordMemory
from ledgerlens.llm.storage import stored, unused_name

_TOKENS = re.compile(r"\w+|[^\w\s]+").findall
_REPEAT = np.uint64(7)  # every token that repeats the one before it counts as one bigram
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORKER_HASHES = WordMemory()


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """Bucket numbers of a text's tokens and token pairs; none for null or blank text."""
    words = _TOKENS(text or "")
    hashes = _WORKER_HASHES
    for w in hashes.missing(words):
        hashes[w] = zlib.crc32(w.encode("utf-8", "replace"))
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    two = np.where(one[:-1] == one[1:], _REPEAT, (one[:-1] * _MIX + one[1:]) >> np.uint64(20))
    return (np.concatenate([one, two]) % np.uint64(buckets)).astype(np.int64)


@dataclass
class ImportanceModel:
    """``log_ratio`` per bucket, and the labelled cut that best parts good from bad."""

    log_ratio: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """The mean log ratio of a text's n-grams; 0 for null and blank texts."""
        ratio = self.log_ratio

        @F.pandas_udf("double")
        def weight(texts: pd.Series) -> pd.Series:
            found = (ngram_buckets(t, len(ratio)) for t in texts)
            return pd.Series([float(ratio[b].mean()) if len(b) else 0.0 for b in found], dtype="float64")

        return weight(text)


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, rows: int) -> dict:
    """At most ``rows`` labelled ids with their label, picked by a hash of the id.

    Null ids and labels are left out; an id labelled twice takes its lower label.
    """
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(rows)
    )
    return {r["id"]: r["label"] for r in sample.collect()}


def fit(docs: DataFrame, target_ids: set, id_col: str = "doc_id", text_col: str = "text",
        buckets: int = 1 << 16, smoothing: float = 1.0) -> ImportanceModel:
    """Count the n-grams of every document, and those of ``target_ids``, in one pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(ngram_buckets(text.as_py(), buckets), minlength=buckets)
                raw += found
                if name in target_ids:
                    target += found
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    counts = (
        docs.select(F.col(id_col), F.col(text_col))
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()  # one row per bucket
    )
    share = np.full((2, buckets), smoothing)
    for k, kind in enumerate(("target", "raw")):
        share[k, counts["bucket"].to_numpy(np.int64)] += counts[kind].to_numpy()
    share /= share.sum(axis=1, keepdims=True)
    return ImportanceModel(np.log(share[0]) - np.log(share[1]))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The middle of the gap at which the mean error over both classes is least."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    below_good = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    above_bad = 1 - np.concatenate([[0], np.cumsum(~good)]) / max(1, (~good).sum())
    edges = np.concatenate([[-np.inf], (weights[:-1] + weights[1:]) / 2, [np.inf]])
    # A cut can't part equal weights; of equally good cuts the one in the widest gap is taken.
    gap = np.concatenate([[0], np.diff(weights), [0]])
    gap[0] = gap[-1] = 1e-12
    error = np.where(gap > 0, below_good + above_bad, np.inf)
    best = np.flatnonzero(error <= error.min() + 1e-12)
    return float(edges[best[np.argmax(gap[best])]])


def gumbel(seed: int, *cols: Column) -> Column:
    """Standard Gumbel noise that depends only on ``seed`` and the columns' values."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(unit))


def kth_largest(df: DataFrame, col: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a double column, by counting bins and looking into one."""
    low, high = df.agg(F.min(col), F.max(col)).first()
    while low < high:
        width = (high - low) / bins
        number = F.least(F.floor((F.col(col) - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        found = (
            df.where(F.col(col).between(low, high)).groupBy(number.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("low"), F.max(col).alias("high"))
            .orderBy(F.desc("bin")).collect()  # at most one row per bin
        )
        for row in found:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if len(found) == 1 and width == 0:
            break
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", sample_rows: int = 20_000, temperature: float = 0.005,
             seed: int = 1, keep_columns: bool = True) -> DataFrame:
    """Weigh and draw documents; returns every row with ``log_weight`` and ``selected``.

    The target model learns from half of at most ``sample_rows`` labelled rows (label
    above 0 is good), the raw model from all documents. The other half sets k: as many
    documents are drawn as lie above the weight that best parts good from bad. A low
    ``temperature`` follows the weights closely, a high one draws more at random.
    Without both kinds of label every document is selected. With ``keep_columns`` off,
    only the id is returned beside the two columns; existing columns of these names are
    replaced.
    """
    sample = labelled_sample(labels, id_col, label_col, sample_rows)
    ids = list(sample)
    learn, check = set(ids[::2]), ids[1::2]
    model = fit(docs, {i for i in learn if sample[i] > 0}, id_col, text_col)
    wide = docs.withColumn("log_weight", model.log_weight(F.col(text_col)))
    scored = stored(wide if keep_columns else wide.select(id_col, "log_weight"), "importance")
    rows = scored.where(F.col(id_col).isin(check)).select(id_col, "log_weight").dropDuplicates([id_col]).collect() if check else []
    good = np.array([sample[r[0]] > 0 for r in rows], bool)
    if not good.any() or good.all():
        return scored.withColumn("selected", F.lit(True))
    cut = best_cut(np.array([r[1] for r in rows]), good)
    k = scored.where(F.col("log_weight") > cut).count()
    if not k:
        return scored.withColumn("selected", F.lit(False))
    key = F.col("log_weight") / temperature + gumbel(seed, F.col(id_col))
    least = kth_largest(scored.select(key.alias("key")), "key", k)
    return scored.withColumn("selected", key >= least)


def select_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that :func:`resample` selects, with the columns and values they came with.

    Takes the options of :func:`resample`. Repeated rows are drawn or left together, and an
    empty table stays empty.
    """
    # Columns with the names of resample's results step aside for it.
    aside = {c: unused_name(c, docs.columns) for c in docs.columns if c.lower() in ("log_weight", "selected")}
    drawn = resample(docs.withColumnsRenamed(aside), labels, **options).where("selected").drop("selected", "log_weight")
    return drawn.withColumnsRenamed({new: old for old, new in aside.items()})

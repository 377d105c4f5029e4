"""Similarity search over stored embedding vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import sequence_number


def cosine_to(vec: str, query: Sequence[float]):
    """Cosine of an array<float> column with a fixed query vector; NULL for a NULL
    or zero vector, a zero query, or a length other than the query's."""
    q = [float(x) for x in query]
    qnorm = sum(x * x for x in q) ** 0.5
    v = F.col(vec)
    qarr = F.array(*[F.lit(x) for x in q])
    dot = F.aggregate(F.zip_with(v, qarr, lambda a, b: a.cast("double") * b), F.lit(0.0),
                      lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = v.isNotNull() & (F.size(v) == len(q)) & (norm > 0) & F.lit(qnorm > 0)
    return F.when(ok, dot / (norm * F.lit(qnorm or 1.0)))


def semantic_search(vectors: DataFrame, query: Sequence[float], threshold: float = 0.3,
                    key: str = "vec_id", vec: str = "embedding") -> DataFrame:
    """Rows with cosine > ``threshold``, ranked 1.. by score, ties by lower key.

    The global rank is counted in bands of scores, so the result is never pulled
    into one task however many rows match.
    """
    scored = vectors.select(key, cosine_to(vec, query).alias("score")).filter(
        F.col("score") > threshold)
    # A block is a band of scores a hundred-thousandth wide, so the bands are bounded in number.
    falling = scored.withColumn("__falling", -F.col("score"))
    return sequence_number(falling, [], ["__falling", key], "rank",
                           block=F.floor(F.col("__falling") * 100_000)).drop("__falling")

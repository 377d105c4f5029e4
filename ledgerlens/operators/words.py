"""Word statistics of descriptions: top words, word-cloud weights and histograms.

Token counts are a partially-aggregated ``groupBy(key, token)``; top-k per key
is ``row_number() <= k``, which Spark plans as a group limit applied before the
shuffle as well as after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import TOP_WORD_STOP_WORDS
from ledgerlens.functions.text import (english_stop_words, first_word, lower_tokens, normalized_text,
                                       word_count)
from ledgerlens.operators.distribution import equal_width_histogram

OWNER = ("user_id",)



def report_tokens(df: DataFrame, by: Sequence[str] = OWNER, min_len: int = 3,
                  stop_words: Sequence[str] = TOP_WORD_STOP_WORDS) -> DataFrame:
    """Lower-cased white-space tokens, punctuation kept, at least ``min_len``
    characters, stop words removed: one row per occurrence."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    toks = F.filter(lower_tokens("description"),
                    lambda t: (F.length(t) >= min_len) & ~F.array_contains(stop, t))
    return df.select(*by, F.explode(toks).alias("token"))


def top_k_tokens(tokens: DataFrame, k: int, by: Sequence[str] = OWNER) -> DataFrame:
    counts = tokens.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("token"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_words(df: DataFrame, k: int = 20, by: Sequence[str] = OWNER) -> DataFrame:
    return top_k_tokens(report_tokens(df, by), k, by)


def word_cloud_weights(df: DataFrame, k: int = 100, by: Sequence[str] = OWNER,
                       stop_words: Sequence[str] | None = None) -> DataFrame:
    """Top ``k`` normalized words per key, weight = count / the key's top count.
    Stop words are removed by a broadcast anti-join of the (small) list."""
    stop_words = english_stop_words() if stop_words is None else list(stop_words)
    toks = F.filter(F.split(normalized_text("description"), " "), lambda t: t != "")
    tokens = df.select(*by, F.explode(toks).alias("token"))
    if stop_words:
        stop = df.sparkSession.createDataFrame([(w,) for w in sorted(set(stop_words))], "token string")
        tokens = tokens.join(F.broadcast(stop), "token", "left_anti")
    top = top_k_tokens(tokens, k, by)
    w = Window.partitionBy(*by)
    return top.withColumn("weight", F.col("n") / F.max("n").over(w))


def word_frequency_histogram(df: DataFrame, n_bins: int = 20, by: Sequence[str] = OWNER) -> DataFrame:
    counts = report_tokens(df, by).groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))
    return equal_width_histogram(counts, "n", n_bins, by)


def description_length_histogram(df: DataFrame, n_bins: int = 20, by: Sequence[str] = OWNER) -> DataFrame:
    counted = df.select(*by, word_count("description").alias("n_words"))
    return equal_width_histogram(counted, "n_words", n_bins, by)


def description_overview(df: DataFrame, flags: DataFrame | None = None,
                         by: Sequence[str] = OWNER) -> DataFrame:
    """Count, mean words, distinct first words (case-sensitive, 'Unknown' for no
    words) and, given per-row anomaly ``flags`` (id, flagged), their count."""
    staged = df.select("id", *by, word_count("description").alias("__w"),
                       first_word("description").alias("__fw"))
    if flags is not None:
        staged = staged.join(flags.select("id", "flagged"), "id", "left")
    else:
        staged = staged.withColumn("flagged", F.lit(None).cast("boolean"))
    return staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.avg("__w").alias("mean_words"),
        F.count_distinct("__fw").alias("distinct_first_words"),
        F.count_if(F.coalesce("flagged", F.lit(False))).alias("n_text_anomalies"))

"""Distributions: histograms, quantiles, box statistics and summaries.

Exact quantiles (``exact_quantiles``) never gather a key's values in one task:
distinct values are counted per key, cumulative counts come from a two-level
sum over value blocks of bounded width, and each requested order statistic is
looked up in its own block alone. The approximate variant uses ``percentile_approx``, whose state is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import expense_rows

OWNER = ("user_id",)


def equal_width_histogram(df: DataFrame, value: str, n_bins: int = 20,
                          by: Sequence[str] = OWNER, scale: int = 1) -> DataFrame:
    """``n_bins`` equal-width bins from the key's least to greatest value.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum; when
    lo = hi every row is in bin 1. ``value * scale`` must be integral (cents for
    money, 1 for counts) so that bin membership is decided in exact integer
    arithmetic. Every bin is listed, empty bins with count 0.
    """
    by = list(by)
    units = (F.col(value) * F.lit(scale)).cast("long")
    # Equal values are counted first, so a key with most of the rows joins its distinct values only.
    staged = df.groupBy(*by, units.alias("__u")).agg(F.count(F.lit(1)).alias("__c"))
    bounds = staged.groupBy(*by).agg(F.min("__u").alias("__lo"), F.max("__u").alias("__hi"))
    span = F.col("__hi") - F.col("__lo")
    binned = (staged.join(bounds, by, "inner")
              .withColumn("bin", F.when(span == 0, F.lit(1)).otherwise(
                  F.least(F.expr(f"(__u - __lo) * {int(n_bins)} div (__hi - __lo)") + 1,
                          F.lit(n_bins))).cast("int")))
    counts = binned.groupBy(*by, "bin").agg(F.sum("__c").alias("count"))
    width = span.cast("double") / F.lit(float(scale)) / n_bins
    lo = F.col("__lo").cast("double") / F.lit(float(scale))
    grid = bounds.select(*by, "__lo", "__hi",
                         F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    grid = grid.withColumns({
        "bin_low": lo + (F.col("bin") - 1) * width,
        "bin_high": lo + F.col("bin") * width,
    })
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", "bin_low", "bin_high",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


BLOCK_UNITS = 1 << 16


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = OWNER,
                    scale: int = 100, names: Sequence[str] | None = None) -> DataFrame:
    """Per key, quantiles of ``value`` by linear interpolation between order
    statistics (position p * (n - 1) from 0), as Spark's ``percentile`` computes
    them. ``value * scale`` must be integral (cents for money). Keys whose values
    are all NULL get no row.

    Work per task is bounded: distinct (key, value) pairs are counted, totals over blocks
    of at most ``BLOCK_UNITS`` distinct values tell in which block each order statistic
    lies, and only those blocks are joined, by key and block.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    units = (F.col(value) * F.lit(scale)).cast("long")
    counts = (df.select(*by, units.alias("__u")).filter(F.col("__u").isNotNull())
              .groupBy(*by, "__u").agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__b", F.floor(F.col("__u") / BLOCK_UNITS)))
    places = [F.lit(float(p)) * (F.col("__n") - 1) for p in probs]
    # Two order statistics a quantile: the ones below and above its place.
    ends = F.array(*[F.struct(F.lit(2 * i + up).alias("end"), rank(place).cast("long").alias("rank"))
                     for i, place in enumerate(places) for up, rank in enumerate((F.floor, F.ceil))])
    key = Window.partitionBy(*by)
    earlier = key.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*by, "__b").agg(F.sum("__c").alias("__t")).withColumns({
        "__n": F.sum("__t").over(key), "__before": F.coalesce(F.sum("__t").over(earlier), F.lit(0))})
    wanted = blocks.withColumn("__ends", F.filter(ends, lambda e: e["rank"].between(
        F.col("__before"), F.col("__before") + F.col("__t") - 1))).filter(F.size("__ends") > 0).drop("__t")
    within = Window.partitionBy(*by, "__b").orderBy("__u")
    hits = (counts.join(wanted, [*by, "__b"]).withColumn("__cum", F.col("__before") + F.sum("__c").over(within))
            .select(*by, "__n", (F.col("__u") / F.lit(float(scale))).alias("__v"),
                    F.explode(F.filter("__ends", lambda e: e["rank"].between(
                        F.col("__cum") - F.col("__c"), F.col("__cum") - 1))).alias("__e")))
    found = hits.groupBy(*by).agg(F.max("__n").alias("__n"), *[
        F.max(F.when(F.col("__e.end") == end, F.col("__v"))).alias(f"__v{end}") for end in range(2 * len(probs))])
    quantiles = []
    for i, place in enumerate(places):
        low, high = F.col(f"__v{2 * i}"), F.col(f"__v{2 * i + 1}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(F.ceil(place) == F.floor(place), low).otherwise(between))
    return found.select(*by, *[q.alias(n) for q, n in zip(quantiles, names)])


def describe_ledger(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of deposit,
    withdrawal and balance per key, over non-NULL values; a measure with only
    NULLs has n = 0. Means are exact decimal sums divided by the count."""
    by = list(by)
    measures = ["deposit", "withdrawal", "balance"]
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                         F.col(m).cast("decimal(28,2)").alias("d"))
                                for m in measures]))
    long = ledger.select(*by, stack.alias("__m")).select(*by, "__m.measure", "__m.d")
    v = F.col("d").cast("double")
    stats = long.groupBy(*by, "measure").agg(
        F.count("d").alias("n"),
        (F.sum("d").cast("double") / F.count("d")).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"))
    quart = exact_quantiles(long, "d", [0.25, 0.5, 0.75], [*by, "measure"], names=["q25", "q50", "q75"])
    return stats.join(quart, [*by, "measure"], "left").select(
        *by, "measure", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def expense_distribution(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    by = list(by)
    exp = expense_rows(ledger)
    v = F.col("withdrawal").cast("double")
    stats = exp.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("withdrawal").cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(v).alias("std"))
    q = exact_quantiles(exp, "withdrawal", [0.5, 0.9], by, names=["median", "p90"])
    return stats.join(q, by, "inner").select(*by, "n", "mean", "median", "std", "p90")


def expense_box_stats(ledger: DataFrame, by: Sequence[str] = OWNER, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whisker`` IQRs) and outlier count."""
    by = list(by)
    exp = expense_rows(ledger).withColumn("__v", F.col("withdrawal").cast("double"))
    q = exact_quantiles(exp, "withdrawal", [0.25, 0.5, 0.75], by, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "__lo": F.col("q1") - whisker * F.col("iqr"), "__hi": F.col("q3") + whisker * F.col("iqr")})
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    values = exp.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    w = values.join(q.select(*by, "__lo", "__hi"), by, "inner").groupBy(*by).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("__c")).otherwise(0)).alias("n_outliers"))
    return q.join(w, by, "inner").select(*by, "q1", "median", "q3", "iqr", "lower_whisker",
                                         "upper_whisker", "n_outliers")


def approx_expense_percentiles(ledger: DataFrame, by: Sequence[str] = OWNER,
                               accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile from a bounded-size sketch (rank error <= n / accuracy)."""
    exp = expense_rows(ledger)
    v = F.col("withdrawal").cast("double")
    return exp.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75, 0.9], accuracy).alias("__q"),
    ).select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])

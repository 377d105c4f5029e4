"""Parallelism guard for CPU-heavy row-wise stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _has_exchange(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan or "AdaptiveSparkPlan" in plan


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread evenly over the cluster's cores when it comes straight from a
    coarsely split scan (fewer partitions than cores); otherwise ``df`` itself.

    Large inputs are split far finer than the core count, so this adds no shuffle
    at scale; it only keeps a small input (a few Parquet row groups) from running
    expensive per-row work on a few cores. Inputs that were already shuffled are
    left alone: their partitioning follows the shuffle settings, and counting their
    partitions would run the upstream stages.
    """
    if _has_exchange(df):
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def task_count(spark: SparkSession) -> int:
    """Partitions for rows that are small next to the work they make.

    Partitions that adaptive execution chooses are merged by their size in bytes, which would
    leave such work to a few cores; an explicit ``repartition`` to this number is kept.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)

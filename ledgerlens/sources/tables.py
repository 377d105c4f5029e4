"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; filters and projections push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_txns")

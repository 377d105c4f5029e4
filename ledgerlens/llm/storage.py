"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later steps read finished files instead of recomputing ``df``, and a lost
    executor takes none of them away.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(name: str, taken: Iterable[str]) -> str:
    """``name``, lengthened until no column of ``taken`` has it, whatever its case."""
    taken = {c.lower() for c in taken}
    while name.lower() in taken:
        name += "_"
    return name

"""Write-once outputs for micro-batches.

A batch output folder counts as committed when Hadoop's output committer has
written its ``_SUCCESS`` marker; files of an unfinished attempt stay under
``_temporary`` and readers ignore them. Replaying a committed batch is a no-op,
and an unfinished one is written again into the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet to ``path`` unless it is already committed there.
    Returns whether anything was written."""
    if committed(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)  # a batch cut off before its marker starts anew
    return True

"""Continuous ingestion of uploaded statement files.

Files arrive as rows of (file_id, user_id, file_name, uploaded_at, content) in
Parquet files under a landing folder. Each micro-batch:

1. keeps one row per file_id and drops file_ids that an earlier batch already
   took (the manifest), so a file is processed once, and only as a whole;
2. ingests the new files exactly as the batch job does;
3. writes ledger rows, rejected lines, rejected files and finally the manifest
   entry of the batch, each write-once per batch id.

A restart resumes from the checkpoint; a replayed batch finds its outputs
committed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import statements as stm
from ledgerlens.streaming.commit import exists, write_once

FILE_COLUMNS = "file_id bigint, user_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"


def _earlier_files(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    path = f"{out_dir}/manifest"
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id).select("file_id")


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    files = batch.dropDuplicates(["file_id"])
    seen = _earlier_files(spark, out_dir, batch_id)
    if seen is not None:
        files = files.join(seen, "file_id", "left_anti")
    stage = f"{out_dir}/staging/batch_id={batch_id}"
    found = stm.read_statements(files)
    write_once(found, f"{stage}/files")
    detected = spark.read.schema(found.schema).parquet(f"{stage}/files")
    typed = stm.typed_lines(stm.statement_cells(detected))
    write_once(typed, f"{stage}/typed_lines")
    ledger, bad_lines = stm.ingest_typed(spark.read.schema(typed.schema).parquet(f"{stage}/typed_lines"))
    write_once(ledger, f"{out_dir}/ledger/batch_id={batch_id}")
    write_once(bad_lines, f"{out_dir}/rejected_lines/batch_id={batch_id}")
    write_once(stm.rejected_files(detected), f"{out_dir}/rejected_files/batch_id={batch_id}")
    write_once(detected.select("file_id"), f"{out_dir}/manifest/batch_id={batch_id}")


def start_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(FILE_COLUMNS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def ingested_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed ledger rows of the stream so far."""
    return spark.read.parquet(f"{out_dir}/ledger").drop("batch_id")

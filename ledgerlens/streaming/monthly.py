"""Monthly cash flow kept current from a stream of stored transactions.

Each micro-batch is reduced to partial monthly sums per owner and written under
its batch id. The monthly table is the sum of all committed partial sums, so a
late row simply adds to its (possibly long closed) month, and no streaming state
grows with the data. Progress lives in the checkpoint folder; a batch whose
output is already committed is skipped when replayed, so stops and restarts never
double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.schema import STORE_COLUMNS
from ledgerlens.operators.cashflow import monthly_cash_flow
from ledgerlens.operators.ledger import ledger_view
from ledgerlens.streaming.commit import write_once


def start_monthly_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of store rows arriving in ``source_dir``."""
    stream = (spark.readStream.schema(STORE_COLUMNS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = monthly_cash_flow(ledger_view(batch))
        write_once(partial, f"{out_dir}/deltas/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def monthly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current monthly table: committed partial sums added up per owner and month."""
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    return (deltas.groupBy("user_id", "month")
            .agg(F.sum("income").alias("income"), F.sum("expenses").alias("expenses"))
            .withColumn("net_flow", F.col("income") - F.col("expenses")))


def publish_monthly_table(spark: SparkSession, out_dir: str, name: str) -> str:
    """Write the current monthly table as a new snapshot folder ``name``."""
    path = f"{out_dir}/monthly/{name}"
    monthly_table(spark, out_dir).write.mode("errorifexists").parquet(path)
    return path

"""Budget alerts kept current from a stream of stored transactions.

Each micro-batch is reduced to the spending it adds per owner, month and category and
written once under its batch id. Alerts are the summed additions above the budget, so a
late row raises the month it belongs to, and a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.schema import STORE_COLUMNS
from ledgerlens.operators.budget import latest_budgets
from ledgerlens.operators.ledger import ledger_view
from ledgerlens.streaming.commit import write_once

KEYS = ("user_id", "month", "category")


def start_spending_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of store rows arriving in ``source_dir``."""
    stream = (spark.readStream.schema(STORE_COLUMNS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        added = ledger_view(batch).groupBy(*KEYS).agg(F.sum("withdrawal").alias("spent"))
        write_once(added, f"{out_dir}/spending/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def budget_alerts(spark: SparkSession, out_dir: str, budgets: DataFrame) -> DataFrame:
    """Owners' months and categories whose spending so far exceeds the latest limit."""
    spent = spark.read.parquet(f"{out_dir}/spending").groupBy(*KEYS).agg(F.sum("spent").alias("spent"))
    return spent.join(latest_budgets(budgets), ["user_id", "category"]).filter(
        F.col("spent") > F.col("budget_limit"))


def publish_budget_alerts(spark: SparkSession, out_dir: str, budgets: DataFrame, name: str) -> str:
    """Write the current alerts as a new snapshot folder ``name``."""
    path = f"{out_dir}/alerts/{name}"
    budget_alerts(spark, out_dir, budgets).write.mode("errorifexists").parquet(path)
    return path

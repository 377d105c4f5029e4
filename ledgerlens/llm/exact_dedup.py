"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text: the SHA-256 of its UTF-8
bytes and the id of the row that stands for it. The table is bucketed and sorted
by digest, so a new batch is compared by a sort-merge join for which only the
batch is shuffled; the digests not yet known are then appended. Texts are never
moved for a decision, only 64-character digests, and copies are combined before
the shuffle, so a text repeated a billion times is a few rows.

A batch is registered in a few ranges of ids, the highest first. Each range is compared
with the index as the ranges before it left it, so only a part of a batch is shuffled at
a time, and the largest id of a new text is the one that stays.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.session import work_dir

DIGEST = "text_sha256"


def text_digest(text_col: str = "text"):
    """Lower-case hex SHA-256 of the text as UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


class DigestIndex:
    """A bucketed, sorted table ``(text_sha256, keep_id, batch)`` kept in ``folder``.

    The index outlives its session: opening its folder again continues it. Without a
    folder it gets a new one below the shared work folder. Choose ``buckets`` for the
    final size (about 1 GB a bucket); a folder keeps the number it was made with.
    Each batch is registered in up to ``ranges`` parts.

    A batch may be given a name. If its result was lost, running it again under the same
    name gives the same rows: digests that only this batch registered count as new.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, buckets: int = 32, ranges: int = 4):
        self.spark = spark
        self.folder = (folder or work_dir(spark, "digest-index")).rstrip("/")
        self.table = f"digest_index_{uuid.uuid4().hex}"
        self.buckets = buckets
        self.ranges = ranges
        self.opened = False

    def _open(self, id_type: str) -> None:
        """Name the folder's files as a bucketed table of this session; a new folder notes its layout."""
        layout = f"{self.folder}/layout"
        try:
            known = self.spark.read.schema("buckets int, id_type string").parquet(layout).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            known = None
        if known is None:
            self.spark.createDataFrame([(self.buckets, id_type)], "buckets int, id_type string").write.mode(
                "append").parquet(layout)
        else:
            self.buckets, id_type = known
        self.spark.sql(
            f"CREATE TABLE {self.table} ({DIGEST} STRING, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/digests'")
        self.opened = True

    def _append(self, fresh: DataFrame) -> None:
        """Add digests; rows are dealt by bucket number, so a bucket gets one file however many tasks write."""
        (
            fresh.repartition(self.buckets, F.pmod(F.hash(DIGEST), F.lit(self.buckets)))
            .write.format("parquet").mode("append")
            .bucketBy(self.buckets, DIGEST).sortBy(DIGEST).saveAsTable(self.table)
        )

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            batch: str | None = None) -> DataFrame:
        """Register a batch and return one row per distinct text of it.

        Columns: ``text_sha256``, ``keep_id`` (the row that stands for the text: the
        one known before, else the batch's largest id), ``group_size`` (rows of the
        batch with this text) and ``known`` (true if another batch had it earlier).
        An empty batch gives no rows; null ids are smaller than any other.
        """
        return self._add(self._digests(docs, id_col, text_col), batch)

    def _digests(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return stored(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias(DIGEST)), "digests")

    def _bounds(self, digests: DataFrame) -> list:
        """Ids that cut a batch into ranges of about equal size, the highest first."""
        some = digests.select("id").where("id is not null").orderBy(F.rand(7)).limit(1000)
        ids = [row.id for row in some.orderBy(F.desc("id")).collect()]
        return list(dict.fromkeys(ids[len(ids) * k // self.ranges] for k in range(1, self.ranges))) if ids else []

    def _add(self, digests: DataFrame, batch: str | None = None) -> DataFrame:
        if not self.opened:
            self._open(digests.schema["id"].dataType.simpleString())
        batch = batch or uuid.uuid4().hex
        bounds, id_, parts = self._bounds(digests), F.col("id"), []
        for upper, lower in zip([None, *bounds], [*bounds, None]):
            part = digests if upper is None else digests.where(id_.isNull() | (id_ < F.lit(upper)))
            parts.append(self._add_range(part if lower is None else part.where(id_ >= F.lit(lower)), batch))
        return stored(reduce(DataFrame.unionByName, parts).groupBy(DIGEST).agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.max("known").alias("known"),
        ), "digest-batch")

    def _add_range(self, digests: DataFrame, batch: str) -> DataFrame:
        groups = stored(digests.groupBy(DIGEST).agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
        index = self.spark.table(self.table).hint("merge")
        fresh = stored(groups.join(index, DIGEST, "left_anti"), "digest-new")
        # A text that an earlier range of this batch registered is in the index, but not known before the batch.
        old = groups.drop("keep_id").join(index, DIGEST).withColumn("known", F.col("batch") != batch).drop("batch")
        found = stored(fresh.withColumn("known", F.lit(False)).unionByName(old), "digest-range")
        self._append(fresh.select(DIGEST, "keep_id", F.lit(batch).alias("batch")))
        return found

    def decisions(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  batch: str | None = None) -> DataFrame:
        """Register ``docs`` and return what happens to each of its rows.

        One row per input row: the id column, ``keep_id``, ``group_size``, ``kept``
        and ``text_sha256``. Rows repeated with the same id and text are all marked
        alike; :meth:`unseen` keeps one of them.
        """
        digests = self._digests(docs, id_col, text_col)
        return (
            digests.withColumnRenamed("id", id_col)
            .join(self._add(digests, batch), DIGEST)
            .select(
                id_col, "keep_id", "group_size",
                (~F.col("known") & F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
                DIGEST,
            )
        )

    def unseen(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               batch: str | None = None) -> DataFrame:
        """Register ``docs`` and return, with all their columns, the rows that stay:
        one row for each text that no earlier batch had."""
        found = self.add(docs, id_col, text_col, batch)
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
        newest = docs.groupBy(text_digest(text_col).alias("digest")).agg(
            F.max_by(row, F.struct(F.col(id_col))).alias("row")
        )
        known = found.where("known").select(F.col(DIGEST).alias("digest"))
        return newest.join(known, "digest", "left_anti").select("row.*")

"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; :func:`run` writes it
as Parquet and hands the files to the next stage. All stages but the last return whole
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import importance, minhash, packing
from ledgerlens.llm.encoder import tokenizer_path
from ledgerlens.llm.exact_dedup import DigestIndex
from ledgerlens.llm.storage import stored
from ledgerlens.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to text labelled good; the others go."""
    return importance.select_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return DigestIndex(spark).unseen(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group whose 5-word shingles are at least 80 % alike."""
    kept = minhash.near_duplicates(docs).where("kept or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens.

    The executors still hold memory of the stages before, so few words are remembered."""
    return packing.pack_documents(
        docs, tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1, word_bytes=48_000_000)


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

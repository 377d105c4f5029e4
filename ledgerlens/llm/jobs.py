"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` over ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, exact_dedup, importance, katz, licenses, minhash, multi_index, packing, token_counts, url_filter, wavelet, whitening,
)
from ledgerlens.llm.encoder import tokenizer_path
from ledgerlens.llm.url_filter import ALLOW, BLOCK, UrlRule
from ledgerlens.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 4096 tokens."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight against text labelled good, and whether it is drawn."""
    return importance.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), keep_columns=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return multi_index.search(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and list what the files hold per document."""
    folder = wavelet.write_token_shards(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return wavelet.read_documents(spark, folder)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and edited notices found in every document."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, data_dir, "documents")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when each distinct text is kept once, by a new digest index."""
    return exact_dedup.DigestIndex(spark).decisions(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 85 % alike."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), threshold=(85, 100), shingle_words=3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of nine tenths of them."""
    return katz.score(read_table(spark, data_dir, "documents"))


#: Sites and sections to take pages from, and exceptions to leave out.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow each page, and the rule that decides."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their 32 strongest directions, uncorrelated and of variance 1."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"), max_components=32)
    return white.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"),
        "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
    ).select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
             "value.whitened", "value.explained", "identity_error")

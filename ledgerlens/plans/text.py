"""Text-analytics jobs over transaction descriptions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import BASIC_TAXONOMY, TAXONOMY
from ledgerlens.functions.schema import conform
from ledgerlens.functions.text import display_text, is_valid_text, normalized_text
from ledgerlens.operators import categorize as ct
from ledgerlens.operators import meaning as mn
from ledgerlens.operators import entities as en
from ledgerlens.operators import sentiment as st
from ledgerlens.operators import words as wd
from ledgerlens.operators.distribution import equal_width_histogram
from ledgerlens.plans.cashflow import ledger
from ledgerlens.session import checkpoint_root, work_dir
from ledgerlens.sources.tables import read_table, stored_txns


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = F.col("description")
    out = stored_txns(spark, data_dir).select(
        "id", display_text(d).alias("display"), is_valid_text(d).alias("valid"),
        normalized_text(d).alias("normalized"))
    return conform(out, "id bigint, display string, valid boolean, normalized string")


def categorize_first_match(spark: SparkSession, data_dir: str, basic: bool = False) -> DataFrame:
    taxonomy = BASIC_TAXONOMY if basic else TAXONOMY
    out = ct.with_first_match(stored_txns(spark, data_dir), "description", taxonomy, "category")
    return conform(out, "id bigint, category string")


def categorize_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ct.with_categories(stored_txns(spark, data_dir), prefix="__c").select(
        "id", "__crule.category", "__crule.confidence")
    return conform(out, "id bigint, category string, confidence double")


def categorize_by_embedding(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Nearest category phrase: by the words shared with it or, where a description shares none
    with any phrase, by word vectors learned from all descriptions.

    With ``model_dir`` the word vectors are learned once and kept there."""
    stored = stored_txns(spark, data_dir).select("id", "description")
    model = mn.MeaningModel.load(spark, model_dir) if model_dir else None
    if model is None:
        model = mn.learn_meaning(stored)
        if model_dir:
            model.save(spark, model_dir)
    staged = model.categorize(stored).withColumn("__t", ct.text_tokens(normalized_text("description")))
    staged = staged.withColumn("r", ct.prototype_category("__t"))
    shares = F.col("r.category") != "other"
    out = staged.select("id", *(F.when(shares, F.col(f"r.{c}")).otherwise(F.col(c)).alias(c) for c in ("category", "confidence")))
    return conform(out, "id bigint, category string, confidence double")


def categorize_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ct.categorize_ensemble(stored_txns(spark, data_dir))
    return conform(out, "id bigint, category string, confidence double, rule_category string, "
                        "rule_confidence double")


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ct.with_categories(stored_txns(spark, data_dir)).select(
        "id", F.col("ledger_category").alias("category"))
    return conform(out, "id bigint, category string")


def _smart(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.with_categories(ledger(spark, data_dir), prefix="__c").withColumns({
        "smart_category": F.col("__csmart.category"),
        "smart_confidence": F.col("__csmart.confidence")})


def smart_category_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, spending and mean confidence per owner and ensemble category. The
    per-owner 20-bin histogram of confidences is written beside it."""
    smart = _smart(spark, data_dir)
    confidence_histogram(smart).write.mode("errorifexists").parquet(
        out_dir or work_dir(spark, "confidence-histogram"))
    out = smart.groupBy("user_id", F.col("smart_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("withdrawal").alias("spent"),
        F.avg("smart_confidence").alias("mean_confidence"))
    return conform(out, "user_id bigint, category string, n_txn bigint, spent decimal(28,2), "
                        "mean_confidence double")


def confidence_histogram(smart: DataFrame, n_bins: int = 20) -> DataFrame:
    """Per owner, a histogram of ensemble confidences. Without an embedding model they
    are shares of a category's keywords, 1/10 or 0, so all are whole numbers of one
    common fraction, and every bin is decided in whole numbers."""
    parts = math.lcm(10, *(len(keywords) for _, keywords in TAXONOMY))
    hist = equal_width_histogram(smart.withColumn("c", F.round(F.col("smart_confidence") * parts)), "c", n_bins)
    hist = hist.withColumns({c: F.col(c) / parts for c in ("bin_low", "bin_high")})
    return conform(hist, "user_id bigint, bin int, bin_low double, bin_high double, count bigint")


def smart_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How confident the smart categorization is, per owner."""
    return confidence_histogram(_smart(spark, data_dir))


def category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored category x ensemble category counts per owner, zero-filled over the
    values present for that owner. Counted cells are stored once; the zeros come from
    joining an owner's stored categories to the owner's ensemble categories."""
    smart = _smart(spark, data_dir)
    checkpoint_root(spark)
    cells = smart.groupBy("user_id", F.col("category").alias("stored_category"),
                          F.col("smart_category").alias("ensemble_category")) \
        .agg(F.count(F.lit(1)).alias("n")).checkpoint()
    grid = cells.select("user_id", "stored_category").distinct().join(
        cells.select("user_id", "ensemble_category").distinct(), "user_id").withColumn("n", F.lit(0))
    out = cells.unionByName(grid).groupBy("user_id", "stored_category", "ensemble_category").agg(
        F.sum("n").alias("n_txn"))
    return conform(out, "user_id bigint, stored_category string, ensemble_category string, n_txn bigint")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = st.lexicon_sentiment(stored_txns(spark, data_dir), out="s").select("id", "s.*")
    return conform(out, "id bigint, sentiment string, confidence double, polarity double, "
                        "subjectivity double")


def score_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every description by the stored list of scored words."""
    out = st.word_list_sentiment(stored_txns(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))
    return conform(out, "id bigint, sentiment string, confidence double, polarity double, subjectivity double")


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(st.sentiment_breakdown(ledger(spark, data_dir)),
                   "user_id bigint, sentiment string, n_txn bigint, share double, min double, "
                   "q1 double, median double, q3 double, max double")


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(st.sentiment_by_day(ledger(spark, data_dir)),
                   "user_id bigint, day date, sentiment string, n_txn bigint")


def top_by_sentiment(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return conform(st.top_by_sentiment(stored_txns(spark, data_dir), n),
                   "user_id bigint, sentiment string, rank int, id bigint, confidence double")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return conform(wd.top_words(stored_txns(spark, data_dir), k),
                   "user_id bigint, rank int, token string, n bigint")


def word_cloud_weights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return conform(wd.word_cloud_weights(stored_txns(spark, data_dir), k),
                   "user_id bigint, rank int, token string, n bigint, weight double")


HISTOGRAM_COLUMNS = "user_id bigint, bin int, bin_low double, bin_high double, count bigint"


def word_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(wd.word_frequency_histogram(stored_txns(spark, data_dir)), HISTOGRAM_COLUMNS)


def description_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(wd.description_length_histogram(stored_txns(spark, data_dir)), HISTOGRAM_COLUMNS)


MERCHANTS = {"organization": "merchants"}


def _directory(spark: SparkSession, data_dir: str):
    return en.directory_patterns(read_table(spark, data_dir, "merchant_directory"))


def tag_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    out = en.with_names(stored_txns(spark, data_dir).select("id", "description"), _directory(spark, data_dir), MERCHANTS)
    return conform(out, "id bigint, merchants array<string>")


def merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    led = ledger(spark, data_dir).select("user_id", "withdrawal", "description")
    out = (en.with_names(led, _directory(spark, data_dir), MERCHANTS)
           .select("user_id", "withdrawal", F.explode("merchants").alias("merchant"))
           .groupBy("user_id", "merchant")
           .agg(F.sum("withdrawal").alias("spent"), F.count(F.lit(1)).alias("n_txn")))
    return conform(out, "user_id bigint, merchant string, spent decimal(28,2), n_txn bigint")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    out = en.entities_long(stored_txns(spark, data_dir), _directory(spark, data_dir))
    return conform(out, "id bigint, kind string, value string")


def extract_financial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stored_txns(spark, data_dir).select("id", en.financial_terms("description").alias("terms"))
    return conform(out, "id bigint, terms array<string>")


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    out = en.top_entities(stored_txns(spark, data_dir), _directory(spark, data_dir))
    return conform(out, "user_id bigint, kind string, rank int, value string, mentions bigint")


def corpus_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    out = en.entities_long(stored_txns(spark, data_dir), _directory(spark, data_dir), keep=("user_id",),
                           with_terms=True).distinct()
    return conform(out, "user_id bigint, kind string, value string")


def _recent_positive(stored: DataFrame, n: int = 10) -> DataFrame:
    label, _ = st.stored_sentiment()
    w = Window.partitionBy("user_id").orderBy(F.col("id").desc())
    return (stored.select("user_id", "id", "sentiment_score")
            .withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n)
            .groupBy("user_id").agg(F.count_if(label == "POSITIVE").alias("recent_positive")))


def _top_categories(stored: DataFrame, k: int = 3) -> DataFrame:
    counts = (stored.filter(F.col("category").isNotNull())
              .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("category"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "category"))),
                    lambda x: x["category"]).alias("top_categories"))


def spending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = stored_txns(spark, data_dir)
    led = ledger(spark, data_dir)
    figures = led.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_txn"),
                                         F.sum("withdrawal").alias("total_spent")) \
        .withColumn("avg_per_txn", F.col("total_spent").cast("double") / F.col("n_txn"))
    out = (figures.join(_top_categories(stored), "user_id", "left")
           .join(_recent_positive(stored), "user_id", "left")
           .withColumns({
               "top_categories": F.coalesce("top_categories", F.array().cast("array<string>")),
               "recent_positive": F.coalesce("recent_positive", F.lit(0))}))
    text = F.format_string(
        "You made %d transactions and spent %s in total, %s per transaction on average. "
        "Top categories: %s. %d of your 10 most recent transactions were positive.",
        F.col("n_txn"), F.format_number(F.col("total_spent").cast("double"), 2),
        F.format_number(F.col("avg_per_txn"), 2),
        F.when(F.size("top_categories") > 0, F.array_join("top_categories", ", ")).otherwise("none"),
        F.col("recent_positive"))
    out = out.withColumn("summary_text", text)
    return conform(out, "user_id bigint, n_txn bigint, total_spent decimal(28,2), avg_per_txn double, "
                        "top_categories array<string>, recent_positive bigint, summary_text string")


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    led = ledger(spark, data_dir)
    label, _ = st.stored_sentiment()
    smart = _smart(spark, data_dir)
    figures = led.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("withdrawal").alias("total_spent"),
        F.count_if(label == "POSITIVE").alias("n_positive"),
        F.count_if(label == "NEGATIVE").alias("n_negative"))
    cats = smart.groupBy("user_id", "smart_category").agg(F.count(F.lit(1)).alias("n"))
    top = cats.groupBy("user_id").agg(
        F.min_by(F.struct("smart_category", "n"),
                 F.struct(-F.col("n"), F.col("smart_category"))).alias("__t"))
    out = figures.join(top, "user_id", "left").withColumns({
        "top_smart_category": F.col("__t.smart_category"), "top_smart_count": F.col("__t.n")})
    text = F.format_string(
        "%d transactions, %s spent. Sentiment: %d positive, %d negative. "
        "Most common category: %s (%d transactions).",
        F.col("n_txn"), F.format_number(F.col("total_spent").cast("double"), 2),
        F.col("n_positive"), F.col("n_negative"), F.col("top_smart_category"),
        F.col("top_smart_count"))
    out = out.withColumn("report_text", text)
    return conform(out, "user_id bigint, n_txn bigint, total_spent decimal(28,2), n_positive bigint, "
                        "n_negative bigint, top_smart_category string, top_smart_count bigint, "
                        "report_text string")

"""Row-level jobs: running balance, re-sequencing, recurring flags, head and
tail, filters, searches and saved filter requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.schema import conform
from ledgerlens.operators import filters as fl
from ledgerlens.operators.cashflow import trailing_window
from ledgerlens.operators.ledger import recurring_flags
from ledgerlens.operators.sequence import running_total, sequence_number
from ledgerlens.plans.cashflow import ledger
from ledgerlens.sources.tables import read_table, stored_txns


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance from 0 in id order per owner; the stored balance is ignored."""
    led = ledger(spark, data_dir)
    out = running_total(led, ["user_id"], "id", F.col("deposit") - F.col("withdrawal"),
                        "running_balance")
    return conform(out, "id bigint, user_id bigint, running_balance decimal(38,2)")


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each row among its owner's rows by (date, id)."""
    out = sequence_number(stored_txns(spark, data_dir), ["user_id"], ["date", "id"], "seq",
                          block=F.to_date("date"))
    return conform(out, "id bigint, user_id bigint, seq bigint")


def flag_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """True for every row whose (owner, description, deposit, withdrawal) occurs twice or more."""
    return conform(recurring_flags(ledger(spark, data_dir)), "id bigint, recurring boolean")


def ledger_head_tail(spark: SparkSession, data_dir: str, n: int = 5, end: str = "head") -> DataFrame:
    if end not in ("head", "tail"):
        raise ValueError("end must be 'head' or 'tail'")
    order = F.col("id") if end == "head" else F.col("id").desc()
    w = Window.partitionBy("user_id").orderBy(order)
    out = (stored_txns(spark, data_dir).select("user_id", "id")
           .withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n))
    return conform(out, "user_id bigint, pos int, id bigint")


def top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    counts = (stored_txns(spark, data_dir).filter(F.col("category").isNotNull())
              .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n_txn")))
    w = Window.partitionBy("user_id").orderBy(F.col("n_txn").desc(), F.col("category"))
    out = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return conform(out, "user_id bigint, rank int, category string, n_txn bigint")


ID_DATE = "id bigint, user_id bigint, date timestamp_ntz"


def filter_date_range(spark: SparkSession, data_dir: str, start: dt.date | str = "2023-01-01",
                      end: dt.date | str = "2023-03-31") -> DataFrame:
    out = stored_txns(spark, data_dir).filter(fl.date_range_predicate(start, end))
    return conform(out, ID_DATE)


def filter_trailing_days(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return conform(trailing_window(ledger(spark, data_dir), days), ID_DATE)


def filter_amount_range(spark: SparkSession, data_dir: str,
                        withdrawal_range: tuple | None = (10, 500),
                        deposit_range: tuple | None = (0, 1000)) -> DataFrame:
    out = ledger(spark, data_dir).filter(fl.amount_range_predicate(withdrawal_range, deposit_range))
    return conform(out, "id bigint, withdrawal decimal(18,2), deposit decimal(18,2)")


def filter_categories(spark: SparkSession, data_dir: str,
                      categories: Sequence[str] = ("food_dining", "shopping", "Food & Dining")) -> DataFrame:
    out = stored_txns(spark, data_dir).filter(fl.category_predicate(categories))
    return conform(out, "id bigint, category string")


def filter_day_type(spark: SparkSession, data_dir: str, day_type: str = "weekends") -> DataFrame:
    out = stored_txns(spark, data_dir).filter(fl.day_type_predicate(day_type))
    return conform(out, "id bigint, date timestamp_ntz")


def search_keyword(spark: SparkSession, data_dir: str, query: str = "Coffee") -> DataFrame:
    out = stored_txns(spark, data_dir).filter(fl.keyword_predicate(query))
    return conform(out, "id bigint, description string")


def search_regex(spark: SparkSession, data_dir: str, pattern: str = r"uber|lyft|taxi\s+\w+") -> DataFrame:
    out = stored_txns(spark, data_dir).filter(fl.regex_predicate(spark, pattern))
    return conform(out, "id bigint, description string")


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(fl.filter_facets(ledger(spark, data_dir)),
                   "user_id bigint, min_date timestamp_ntz, max_date timestamp_ntz, "
                   "min_withdrawal decimal(18,2), max_withdrawal decimal(18,2), "
                   "min_deposit decimal(18,2), max_deposit decimal(18,2), categories array<string>")


def saved_filter_matches(spark: SparkSession, data_dir: str, summed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(matches or their sums, invalid pattern report) of every saved search request."""
    return fl.apply_saved_filters(spark, ledger(spark, data_dir),
                                  read_table(spark, data_dir, "search_requests"), summed=summed)


def apply_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    matches, _ = saved_filter_matches(spark, data_dir)
    return conform(matches, "request_id bigint, id bigint")


def saved_filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved requests whose regular expression does not compile, with the reason."""
    return conform(fl.invalid_patterns(read_table(spark, data_dir, "search_requests")),
                   "request_id bigint, user_id bigint, query string, error string")


def filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    matches, _ = saved_filter_matches(spark, data_dir, summed=True)
    out = fl.filter_impact(ledger(spark, data_dir), read_table(spark, data_dir, "search_requests"),
                           matches)
    return conform(out, "request_id bigint, user_id bigint, rows_before bigint, rows_after bigint, "
                        "pct_removed double")

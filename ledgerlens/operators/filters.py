"""Filters, searches, saved filter requests and filter facets.

Each filter is a plain ``Column`` predicate on the stored or ledger columns, so
several combine into one ``filter`` that Catalyst pushes towards the scan
(date bounds become Parquet row-group filters).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.operators.view_sums import SUMS, month_sums

OWNER = ("user_id",)


def date_range_predicate(start: dt.date | str | None, end: dt.date | str | None,
                         ts: str = "date") -> Column:
    """start <= calendar day of ``ts`` <= end, written as timestamp bounds so the
    predicate reaches the Parquet reader."""
    t = F.col(ts)
    pred = F.lit(True)
    if start is not None:
        pred = pred & (t >= F.lit(str(start)).cast("date").cast("timestamp_ntz"))
    if end is not None:
        pred = pred & (t < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    return pred


def amount_range_predicate(withdrawal_range: tuple | None = None,
                           deposit_range: tuple | None = None) -> Column:
    pred = F.lit(True)
    for col, rng in (("withdrawal", withdrawal_range), ("deposit", deposit_range)):
        if rng is None:
            continue
        lo, hi = rng
        if lo is not None:
            pred = pred & (F.col(col) >= F.lit(lo).cast("decimal(18,2)"))
        if hi is not None:
            pred = pred & (F.col(col) <= F.lit(hi).cast("decimal(18,2)"))
    return pred


def category_predicate(categories: Sequence[str] | None) -> Column:
    """Exact, case-sensitive membership; an empty or missing list keeps all."""
    if not categories:
        return F.lit(True)
    return F.coalesce(F.col("category").isin(list(categories)), F.lit(False))


def day_type_predicate(day_type: str = "all", ts: str = "date") -> Column:
    wd = F.weekday(F.col(ts))
    if day_type == "all":
        return F.lit(True)
    if day_type == "weekdays":
        return wd < 5
    if day_type == "weekends":
        return wd >= 5
    raise ValueError(f"unknown day type {day_type!r}")


def keyword_predicate(query: str | None, desc: str = "description") -> Column:
    """Literal, case-insensitive substring; an empty query keeps all rows."""
    if not query:
        return F.lit(True)
    return F.coalesce(F.lower(F.col(desc)).contains(F.lower(F.lit(query))), F.lit(False))


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` naming the pattern when Java cannot compile it."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except Exception as exc:
        raise ValueError(f"invalid regular expression {pattern!r}") from exc


def regex_predicate(spark: SparkSession, pattern: str | None, desc: str = "description") -> Column:
    """Unanchored, case-insensitive (Unicode) regex match; empty keeps all rows."""
    if not pattern:
        return F.lit(True)
    check_pattern(spark, pattern)
    return F.coalesce(F.col(desc).rlike("(?iu)" + pattern), F.lit(False))


def apply_filters(ledger: DataFrame, start_date: dt.date | str | None = None,
                  end_date: dt.date | str | None = None, categories: Sequence[str] | None = None,
                  withdrawal_range: tuple | None = None, deposit_range: tuple | None = None,
                  day_type: str | None = None, search_query: str | None = None,
                  search_type: str | None = "keyword") -> DataFrame:
    """The ledger rows that meet every given condition; a missing or empty one keeps all.

    ``search_type`` is 'keyword', 'regex' or 'semantic', which searches literally too.
    A pattern that does not compile is an error naming it."""
    if search_type not in (None, "", "keyword", "regex", "semantic"):
        raise ValueError(f"unknown search type {search_type!r}")
    search = (regex_predicate(ledger.sparkSession, search_query) if search_type == "regex"
              else keyword_predicate(search_query))
    return ledger.filter(
        date_range_predicate(start_date or None, end_date or None) & category_predicate(categories)
        & amount_range_predicate(withdrawal_range or None, deposit_range or None)
        & day_type_predicate(day_type or "all") & search)


def filter_facets(ledger: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    return ledger.groupBy(*by).agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("withdrawal").alias("min_withdrawal"), F.max("withdrawal").alias("max_withdrawal"),
        F.min("deposit").alias("min_deposit"), F.max("deposit").alias("max_deposit"),
        F.array_sort(F.collect_set("category")).alias("categories"))


def invalid_patterns(requests: DataFrame) -> DataFrame:
    """Regex requests whose pattern does not compile: request_id, user_id, query, error."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("query"))
    return requests.filter(
        (F.col("search_type") == "regex") & F.col("query").isNotNull() & (F.col("query") != "")
    ).withColumn("__compiled", compiled).filter(F.col("__compiled").isNull()).select(
        "request_id", "user_id", "query",
        F.concat(F.lit("not a valid regular expression: "), F.col("query")).alias("error"))


def conditions_met() -> Column:
    """All of a saved request's conditions but its search, evaluated on a row of the
    request joined to a ledger row. NULL settings impose nothing."""
    day = F.col("day")
    pred = (F.col("start_date").isNull() | (day >= F.col("start_date"))) & \
           (F.col("end_date").isNull() | (day <= F.col("end_date")))
    pred = pred & ((F.size("categories") == 0) | F.coalesce(
        F.array_contains("categories", F.col("category")), F.lit(False)))
    for col, lo, hi in (("withdrawal", "withdrawal_min", "withdrawal_max"),
                        ("deposit", "deposit_min", "deposit_max")):
        pred = pred & (F.col(lo).isNull() | (F.col(col) >= F.col(lo))) & \
            (F.col(hi).isNull() | (F.col(col) <= F.col(hi)))
    return pred & F.when(F.col("day_type") == "weekdays", F.col("__weekday") < 5) \
        .when(F.col("day_type") == "weekends", F.col("__weekday") >= 5).otherwise(F.lit(True))


def _search() -> Column:
    """A request's search as one text: its kind (r: regular expression, t: literal text) and what it looks for."""
    q = F.col("query")
    return F.when(q.isNull() | (q == ""), "").when(F.col("search_type") == "regex", F.concat(F.lit("r"), q)) \
        .otherwise(F.concat(F.lit("t"), F.lower(q)))


def _search_met() -> Column:
    sought = F.substring("__search", 2, 2**31 - 1)
    found = F.when(F.startswith("__search", F.lit("r")), F.regexp_like("description", F.concat(F.lit("(?iu)"), sought))) \
        .otherwise(F.contains("__lower", sought))
    return (F.col("__search") == "") | F.coalesce(found, F.lit(False))


def _distinct_searches(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per key and search, with conditions that every row meets which one of its requests keeps."""
    def if_all(given: Column, bound: Column) -> Column:
        return F.when(F.count_if(~given) == 0, bound)

    every = {c: if_all(F.col(c).isNotNull(), least(c)) for least, columns in (
        (F.min, ("start_date", "withdrawal_min", "deposit_min")), (F.max, ("end_date", "withdrawal_max", "deposit_max"))) for c in columns}
    categories = if_all(F.size("categories") > 0, F.array_distinct(F.flatten(F.collect_set("categories"))))
    same_days = if_all(F.col("day_type").isNotNull(), F.min("day_type")) == F.max("day_type")
    return requests.groupBy(*by, "__search").agg(
        *[bound.alias(c) for c, bound in every.items()],
        F.coalesce(categories, F.array().cast("array<string>")).alias("categories"),
        F.when(same_days, F.min("day_type")).alias("day_type"), F.count(F.lit(1)).alias("__requests"))


def _found(rows: DataFrame, searches: DataFrame, by: Sequence[str], *more: str) -> DataFrame:
    """Rows that a search finds and that one of its requests may keep, with ``more`` columns of the search."""
    searched = rows.withColumns({"__lower": F.lower("description"), "__weekday": F.weekday("date")})
    return searched.join(searches, list(by)).filter(conditions_met() & _search_met()).select(
        *rows.columns, "__weekday", "__search", *more)


def apply_saved_filters(spark: SparkSession, ledger: DataFrame, requests: DataFrame,
                        by: Sequence[str] = OWNER, columns: Sequence[str] = ("id",),
                        summed: bool = False, few: int = 32) -> tuple[DataFrame, DataFrame]:
    """(matches(request_id and ``columns`` of the row), invalid(request_id, user_id, query, error)).

    Each request is joined to its owner's rows only. A text is searched once for all of an
    owner's requests that look for the same; the rows found are then joined to these requests.
    Requests with an invalid pattern are removed before any pattern is evaluated and reported instead.

    The matches grow with rows times requests. With ``summed`` they are sums instead: request_id, ``by``,
    month, category, deposit, withdrawal, n_rows, first_day and last_day, where several rows of the
    matches may stand for one month and category. Rows are then only compared one by one with requests
    where at most ``few`` of an owner's requests look for the same. Each row needs a day and one amount,
    the other being 0, as in the ledger view.
    """
    bad = invalid_patterns(requests)
    good = requests.join(bad.select("request_id"), "request_id", "left_anti")
    req = good.select("request_id", *by, _search().alias("__search"), "start_date", "end_date",
                      "categories", "withdrawal_min", "withdrawal_max", "deposit_min",
                      "deposit_max", "day_type")
    if summed:
        return _summed_matches(ledger, req, by, few), bad
    needed = ("day", "category", "withdrawal", "deposit")
    rows = ledger.select(*dict.fromkeys(["id", *by, *needed, *columns, "description", "date"]))
    found = _found(rows, _distinct_searches(req, by), by)
    matches = found.join(req, [*by, "__search"]).filter(conditions_met()).select("request_id", *columns)
    return matches, bad


def _summed_matches(ledger: DataFrame, req: DataFrame, by: Sequence[str], few: int) -> DataFrame:
    key = [*by, "__search"]
    searches = _distinct_searches(req, by).withColumn("__shared", F.col("__requests") > few)
    rows = ledger.select("id", *by, "date", "day", "month", "category", "withdrawal", "deposit", "description")
    money = "decimal(28,2)"

    single = _found(rows, searches.filter(~F.col("__shared")), by).join(req, key).filter(conditions_met()).select(
        "request_id", *by, "month", "category", F.col("deposit").cast(money), F.col("withdrawal").cast(money),
        F.lit(1).cast("long").alias("n_rows"), F.col("day").alias("first_day"), F.col("day").alias("last_day"))

    # A month of an owner with very many rows is summed in parts.
    owners = ledger.groupBy(*by, "month").agg(F.count(F.lit(1)).alias("__n")).groupBy(*by).agg(
        F.collect_set("month").alias("__months"), F.ceil(F.sum("__n") / 4_000_000).alias("__parts"))
    many = searches.filter("__shared").join(owners.select(*by, "__parts"), list(by))
    cents = lambda c: (F.col(c) * 100).cast("long")
    # These are at most one for every ``few`` requests, so the ledger's rows need not be moved to them.
    found = _found(rows, F.broadcast(many), by, "__parts").select(
        *key, "month", F.pmod(F.xxhash64("id"), "__parts").alias("__part"), "category",
        F.unix_date("day").alias("day"), (F.col("__weekday") >= 5).cast("int").alias("weekend"),
        (F.col("deposit") != 0).alias("is_income"), ((F.col("deposit") + F.col("withdrawal")) * 100).cast("long").alias("amount"))
    least, greatest = F.lit(-2**62), F.lit(2**62)
    filters = req.join(searches.filter("__shared").select(*key), key).join(owners, list(by)).withColumn(
        "month", F.explode("__months")).filter(
        (F.col("start_date").isNull() | (F.col("start_date") <= F.last_day("month")))
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("month")))).select(
        "request_id", *[F.col(c).alias(c) for c in (*key, "month")], F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1)).alias("__part"),
        "categories", F.coalesce(F.unix_date("start_date"), least).alias("first_day"),
        F.coalesce(F.unix_date("end_date"), greatest).alias("last_day"),
        F.when(F.col("day_type") == "weekdays", 0).when(F.col("day_type") == "weekends", 1).otherwise(-1).alias("weekend"),
        *[F.coalesce(cents(c), end).alias(c) for c, end in (
            ("withdrawal_min", least), ("withdrawal_max", greatest), ("deposit_min", least), ("deposit_max", greatest))])
    keep = ["request_id", *by, "month"]
    schema = T.StructType([*(filters.schema[c] for c in keep), *from_arrow_schema(pa.schema(SUMS)).fields])

    def sums(month_rows: pa.Table, month_filters: pa.Table) -> pa.Table:
        return month_sums(month_rows, month_filters, keep)

    group = [*key, "month", "__part"]
    amount = lambda c: (F.col(c).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(money)
    by_month = found.groupBy(*group).cogroup(filters.groupBy(*group)).applyInArrow(sums, schema).select(
        *keep, "category", amount("income").alias("deposit"), amount("expenses").alias("withdrawal"), "n_rows",
        F.date_from_unix_date("first_day").alias("first_day"), F.date_from_unix_date("last_day").alias("last_day"))
    return single.unionByName(by_month)


def filter_impact(ledger: DataFrame, requests: DataFrame, matches: DataFrame,
                  by: Sequence[str] = OWNER) -> DataFrame:
    """Rows before and after each request, from its matches or from their sums."""
    before = ledger.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_before"))
    kept = F.sum("n_rows") if "n_rows" in matches.columns else F.count(F.lit(1))
    after = matches.groupBy("request_id").agg(kept.alias("rows_after"))
    out = (requests.select("request_id", *by).join(before, list(by), "left")
           .join(after, "request_id", "left")
           .withColumns({"rows_before": F.coalesce("rows_before", F.lit(0)),
                         "rows_after": F.coalesce("rows_after", F.lit(0))}))
    return out.withColumn(
        "pct_removed",
        F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
            (F.col("rows_before") - F.col("rows_after")) / F.col("rows_before") * 100))

"""Invalid saved-search patterns are reported, never evaluated; column profiles."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.filters import _distinct_searches, _search, apply_saved_filters, regex_predicate


def test_invalid_pattern_is_reported(spark):
    cols = ("request_id long, user_id long, search_type string, query string, start_date date, "
            "end_date date, categories array<string>, withdrawal_min decimal(18,2), "
            "withdrawal_max decimal(18,2), deposit_min decimal(18,2), deposit_max decimal(18,2), "
            "day_type string")
    reqs = spark.createDataFrame([(1, 1, "regex", "[unclosed", None, None, [], None, None, None, None, "all"),
                                  (2, 1, "regex", "cof+ee", None, None, [], None, None, None, None, "all")], cols)
    ledger = spark.createDataFrame(
        [(10, 1, dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), "COFFEE shop", "c", Decimal(1), Decimal(0))],
        "id long, user_id long, date timestamp_ntz, day date, description string, category string, "
        "withdrawal decimal(18,2), deposit decimal(18,2)")
    matches, bad = apply_saved_filters(spark, ledger, reqs)
    assert [(r.request_id, r.query) for r in bad.collect()] == [(1, "[unclosed")]
    assert [(r.request_id, r.id) for r in matches.collect()] == [(2, 10)]
    with pytest.raises(ValueError, match="unclosed"):
        regex_predicate(spark, "[unclosed")


def test_requests_with_one_search_keep_their_own_rows(spark):
    cols = ("request_id long, user_id long, search_type string, query string, start_date date, "
            "end_date date, categories array<string>, withdrawal_min decimal(18,2), "
            "withdrawal_max decimal(18,2), deposit_min decimal(18,2), deposit_max decimal(18,2), day_type string")
    day = lambda d: dt.date(2024, 1, d)  # the 1st is a Monday
    reqs = spark.createDataFrame([
        (1, 1, "keyword", "Tea", day(2), None, ["a"], None, None, None, None, "all"),
        (2, 1, "semantic", "tEA", None, day(6), ["b"], Decimal(2), None, None, None, "weekends"),
        (3, 1, "keyword", "tea", day(3), day(5), ["a", "b"], None, Decimal(4), None, None, None),
        (4, 1, "regex", "tea", None, None, [], None, None, None, None, "weekdays"),
        (5, 1, "keyword", "", day(6), None, [], None, None, None, None, "weekends"),
        (6, 2, "keyword", "tea", None, None, [], None, None, None, None, "all")], cols)
    ledger = spark.createDataFrame(
        [(d, 1, dt.datetime(2024, 1, d), day(d), None if d == 7 else "Green TEA", "ab"[d % 2], Decimal(d), Decimal(0)) for d in range(1, 8)],
        "id long, user_id long, date timestamp_ntz, day date, description string, category string, "
        "withdrawal decimal(18,2), deposit decimal(18,2)")
    matches, _ = apply_saved_filters(spark, ledger, reqs)
    assert sorted((r.request_id, r.id) for r in matches.collect()) == [
        (1, 2), (1, 4), (1, 6), (3, 3), (3, 4), (4, 1), (4, 2), (4, 3), (4, 4), (4, 5), (5, 6), (5, 7)]
    searches = _distinct_searches(reqs.withColumn("__search", _search()), ["user_id"]).where("user_id = 1")
    assert searches.count() == 3  # 'tea' as text, as a pattern, and none

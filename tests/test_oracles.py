"""Each job against its oracle SQL, run by DuckDB over the same tables at sf0.01."""

import os

import duckdb
import pytest

from ledgerlens.plans import cashflow, oracle_sql as q, patterns, rows, text
from tests.frames import assert_same

TABLES = ("stored_txns", "budgets", "search_requests")

CASES = [
    (cashflow.monthly_cash_flow, q.MONTHLY_CASH_FLOW_SQL),
    (cashflow.monthly_statement, q.MONTHLY_STATEMENT_SQL),
    (cashflow.cumulative_net_flow, q.CUMULATIVE_NET_FLOW_SQL),
    (cashflow.rolling_volatility, q.ROLLING_VOLATILITY_SQL),
    (cashflow.risk_metrics, q.RISK_METRICS_SQL),
    (cashflow.cash_flow_waterfall, q.CASH_FLOW_WATERFALL_SQL),
    (cashflow.cash_flow_summary, q.CASH_FLOW_SUMMARY_SQL),
    (cashflow.cash_flow_growth, q.CASH_FLOW_GROWTH_SQL),
    (cashflow.daily_activity, q.DAILY_ACTIVITY_SQL),
    (cashflow.daily_closing_balance, q.DAILY_CLOSING_BALANCE_SQL),
    (cashflow.ledger_totals, q.LEDGER_TOTALS_SQL),
    (cashflow.net_flow_series, q.NET_FLOW_SERIES_SQL),
    (cashflow.recent_activity_summary, q.RECENT_ACTIVITY_SUMMARY_SQL),
    (cashflow.net_flow_trend, q.NET_FLOW_TREND_SQL),
    (cashflow.spend_regression, q.SPEND_REGRESSION_SQL),
    (patterns.calendar_features, q.CALENDAR_FEATURES_SQL),
    (patterns.category_spend, q.CATEGORY_SPEND_SQL),
    (patterns.weekday_avg_spend, q.WEEKDAY_AVG_SPEND_SQL),
    (patterns.weekday_expense_profile, q.WEEKDAY_EXPENSE_PROFILE_SQL),
    (patterns.seasonal_avg_spend, q.SEASONAL_AVG_SPEND_SQL),
    (patterns.seasonal_total_spend, q.SEASONAL_TOTAL_SPEND_SQL),
    (patterns.quarterly_spend, q.QUARTERLY_SPEND_SQL),
    (patterns.expense_distribution, q.EXPENSE_DISTRIBUTION_SQL),
    (patterns.expense_box_stats, q.EXPENSE_BOX_STATS_SQL),
    (patterns.describe_ledger, q.DESCRIBE_LEDGER_SQL),
    (patterns.budget_vs_actual, q.BUDGET_VS_ACTUAL_SQL),
    (patterns.track_budget, q.TRACK_BUDGET_SQL),
    (patterns.executive_kpis, q.EXECUTIVE_KPIS_SQL),
    (rows.running_balance, q.RUNNING_BALANCE_SQL),
    (rows.order_by_time, q.ORDER_BY_TIME_SQL),
    (rows.flag_recurring, q.FLAG_RECURRING_SQL),
    (rows.ledger_head_tail, q.LEDGER_HEAD_TAIL_SQL),
    (rows.top_categories, q.TOP_CATEGORIES_SQL),
    (rows.filter_facets, q.FILTER_FACETS_SQL),
    (rows.search_keyword, q.SEARCH_KEYWORD_SQL),
    (rows.filter_date_range, q.FILTER_DATE_RANGE_SQL),
    (rows.filter_day_type, q.FILTER_DAY_TYPE_SQL),
    (rows.filter_categories, q.FILTER_CATEGORIES_SQL),
    (rows.filter_amount_range, q.FILTER_AMOUNT_RANGE_SQL),
    (rows.filter_trailing_days, q.FILTER_TRAILING_DAYS_SQL),
    (text.top_by_sentiment, q.TOP_BY_SENTIMENT_SQL),
    (text.sentiment_by_day, q.SENTIMENT_BY_DAY_SQL),
    (text.extract_financial_terms, q.EXTRACT_FINANCIAL_TERMS_SQL),
    (text.categorize_first_match, q.CATEGORIZE_FIRST_MATCH_SQL),
    (patterns.savings_gauge, q.SAVINGS_GAUGE_SQL),
    (patterns.budget_compliance, q.BUDGET_COMPLIANCE_SQL),
    (patterns.monthly_budget_vs_actual, q.MONTHLY_BUDGET_VS_ACTUAL_SQL),
    (patterns.seasonal_extremes, q.SEASONAL_EXTREMES_SQL),
    (patterns.amount_histogram, q.AMOUNT_HISTOGRAM_SQL),
    (cashflow.net_flow_forecast, q.NET_FLOW_FORECAST_SQL),
    (cashflow.forecast_insights, q.FORECAST_INSIGHTS_SQL),
    (cashflow.prediction_summary, q.PREDICTION_SUMMARY_SQL),
    (patterns.weekday_hour_matrix, q.WEEKDAY_HOUR_MATRIX_SQL),
    (patterns.weekday_category_matrix, q.WEEKDAY_CATEGORY_MATRIX_SQL),
    (text.sentiment_breakdown, q.SENTIMENT_BREAKDOWN_SQL),
    (rows.apply_saved_filters, q.APPLY_SAVED_FILTERS_SQL),
    (rows.filter_impact, q.FILTER_IMPACT_SQL),
]


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, sf, duck, job, sql):
    actual = job(spark, sf).toPandas()
    expected = duck.execute(sql).df()
    assert list(expected.columns) == list(actual.columns)
    assert_same(actual, expected, list(actual.columns))

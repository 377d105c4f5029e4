"""Cash-flow, trend, forecast and risk jobs over the transaction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.schema import conform
from ledgerlens.operators import cashflow as cf
from ledgerlens.operators import forecast as fc
from ledgerlens.operators.ledger import ledger_view
from ledgerlens.sources.tables import stored_txns


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_view(stored_txns(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.monthly_cash_flow(ledger(spark, data_dir))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expenses and net flow per owner and month that has rows."""
    return conform(monthly(spark, data_dir),
                   "user_id bigint, month date, income decimal(28,2), expenses decimal(28,2), "
                   "net_flow decimal(29,2)")


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.monthly_statement(ledger(spark, data_dir)),
                   "user_id bigint, month date, income decimal(28,2), expenses decimal(28,2), "
                   "net_flow decimal(29,2), closing_balance decimal(28,2), n_txn bigint, "
                   "n_described bigint")


def cumulative_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.cumulative_net_flow(monthly(spark, data_dir)),
                   "user_id bigint, month date, net_flow decimal(29,2), cum_net_flow decimal(38,2)")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.rolling_volatility(monthly(spark, data_dir)),
                   "user_id bigint, month date, net_flow decimal(29,2), volatility double")


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.risk_metrics(monthly(spark, data_dir)),
                   "user_id bigint, volatility double, max_drawdown double, risk_level string")


def cash_flow_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.cash_flow_waterfall(monthly(spark, data_dir)),
                   "user_id bigint, month date, start decimal(38,2), change decimal(29,2), "
                   "end decimal(38,2), direction string, is_total boolean")


def cash_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.cash_flow_summary(monthly(spark, data_dir)),
                   "user_id bigint, avg_income double, avg_expenses double, avg_net double, "
                   "total_net decimal(38,2), savings_rate double")


def cash_flow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.cash_flow_growth(monthly(spark, data_dir)),
                   "user_id bigint, income_growth double, expense_growth double")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.daily_activity(ledger(spark, data_dir)),
                   "user_id bigint, day date, deposits decimal(28,2), withdrawals decimal(28,2), "
                   "n_txn bigint")


def daily_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.daily_closing_balance(ledger(spark, data_dir)),
                   "user_id bigint, day date, closing_balance decimal(28,2)")


LEDGER_TOTALS_COLUMNS = ("user_id bigint, income decimal(28,2), expenses decimal(28,2), "
                         "net decimal(29,2), n_txn bigint, first_date timestamp_ntz, "
                         "last_date timestamp_ntz, mean_withdrawal double")


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.ledger_totals(ledger(spark, data_dir)), LEDGER_TOTALS_COLUMNS)


def net_flow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(cf.net_flow_series(ledger(spark, data_dir)),
                   "id bigint, user_id bigint, date timestamp_ntz, deposit decimal(18,2), "
                   "withdrawal decimal(18,2), net_flow decimal(19,2), balance decimal(28,2)")


def recent_activity_summary(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return conform(cf.recent_activity_summary(ledger(spark, data_dir), days),
                   "user_id bigint, income decimal(28,2), expenses decimal(28,2), net decimal(29,2), "
                   "n_txn bigint, mean_withdrawal double, start_day date, end_day date")


def net_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(fc.net_flow_trend(monthly(spark, data_dir)),
                   "user_id bigint, slope double, intercept double, n_months bigint")


def net_flow_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    return conform(fc.net_flow_forecast(monthly(spark, data_dir), horizon),
                   "user_id bigint, month date, step int, forecast double, lower double, upper double")


def forecast_insights(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    return conform(fc.forecast_insights(monthly(spark, data_dir), horizon),
                   "user_id bigint, mean_forecast double, recent_mean double, gap double, "
                   "outlook string, change_pct double, trend string")


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(fc.spend_regression(ledger(spark, data_dir)),
                   "id bigint, user_id bigint, day date, actual double, predicted double")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(fc.prediction_summary(ledger(spark, data_dir)),
                   "user_id bigint, mean_predicted double, mean_actual double, pct_change double")

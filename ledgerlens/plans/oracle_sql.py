"""Oracle SQL for the jobs whose result SQL can state, written for DuckDB over
views named like the tables. Each constant is named for what it computes and is
the test oracle of the job of the same name."""

LEDGER_CTE = """
WITH l AS (
  SELECT *,
         CAST(CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS deposit,
         CAST(CASE WHEN transaction_type = 'withdrawal' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS withdrawal,
         CAST(date AS DATE) AS day,
         CAST(date_trunc('month', date) AS DATE) AS month
  FROM stored_txns)
"""

MONTHLY = """, m AS (
  SELECT user_id, month, sum(deposit) AS income, sum(withdrawal) AS expenses,
         sum(deposit) - sum(withdrawal) AS net_flow
  FROM l GROUP BY user_id, month)
"""

MONTHLY_CASH_FLOW_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id, month, CAST(income AS DECIMAL(28,2)) AS income,
       CAST(expenses AS DECIMAL(28,2)) AS expenses, CAST(net_flow AS DECIMAL(29,2)) AS net_flow
FROM m
"""

MONTHLY_STATEMENT_SQL = LEDGER_CTE + """
SELECT user_id, month,
       CAST(sum(deposit) AS DECIMAL(28,2)) AS income,
       CAST(sum(withdrawal) AS DECIMAL(28,2)) AS expenses,
       CAST(sum(deposit) - sum(withdrawal) AS DECIMAL(29,2)) AS net_flow,
       CAST(arg_max(balance, id) FILTER (WHERE balance IS NOT NULL) AS DECIMAL(28,2)) AS closing_balance,
       count(*) AS n_txn, count(description) AS n_described
FROM l GROUP BY user_id, month
"""

CUMULATIVE_NET_FLOW_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id, month, CAST(net_flow AS DECIMAL(29,2)) AS net_flow,
       CAST(sum(net_flow) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(38,2)) AS cum_net_flow
FROM m
"""

ROLLING_VOLATILITY_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id, month, CAST(net_flow AS DECIMAL(29,2)) AS net_flow,
       stddev_samp(CAST(net_flow AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY month
                                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS volatility
FROM m
"""

RISK_METRICS_SQL = LEDGER_CTE + MONTHLY + """, c AS (
  SELECT user_id, month, net_flow, sum(net_flow) OVER (PARTITION BY user_id ORDER BY month) AS cum FROM m),
p AS (SELECT *, max(cum) OVER (PARTITION BY user_id ORDER BY month) AS peak FROM c)
SELECT user_id, stddev_samp(CAST(net_flow AS DOUBLE)) AS volatility,
       CAST(max(peak - cum) AS DOUBLE) AS max_drawdown,
       CASE WHEN stddev_samp(CAST(net_flow AS DOUBLE)) < 1000 THEN 'Low'
            WHEN stddev_samp(CAST(net_flow AS DOUBLE)) < 3000 THEN 'Medium' ELSE 'High' END AS risk_level
FROM p GROUP BY user_id HAVING count(*) >= 2
"""

CASH_FLOW_WATERFALL_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id, month,
       CAST(coalesce(sum(net_flow) OVER (PARTITION BY user_id ORDER BY month
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS DECIMAL(38,2)) AS start,
       CAST(net_flow AS DECIMAL(29,2)) AS change,
       CAST(sum(net_flow) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(38,2)) AS "end",
       CASE WHEN net_flow >= 0 THEN 'up' ELSE 'down' END AS direction, false AS is_total
FROM m
UNION ALL
SELECT user_id, NULL, CAST(0 AS DECIMAL(38,2)), CAST(sum(net_flow) AS DECIMAL(29,2)),
       CAST(sum(net_flow) AS DECIMAL(38,2)), 'total', true
FROM m GROUP BY user_id
"""

CASH_FLOW_SUMMARY_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id, CAST(sum(income) AS DOUBLE) / count(*) AS avg_income,
       CAST(sum(expenses) AS DOUBLE) / count(*) AS avg_expenses,
       CAST(sum(net_flow) AS DOUBLE) / count(*) AS avg_net,
       CAST(sum(net_flow) AS DECIMAL(38,2)) AS total_net,
       CASE WHEN sum(income) > 0 THEN (CAST(sum(net_flow) AS DOUBLE) / count(*))
                                      / (CAST(sum(income) AS DOUBLE) / count(*)) * 100
            ELSE 0 END AS savings_rate
FROM m GROUP BY user_id
"""

CASH_FLOW_GROWTH_SQL = LEDGER_CTE + MONTHLY + """
SELECT user_id,
       CASE WHEN arg_min(income, month) = 0 THEN 0
            ELSE CAST(arg_max(income, month) - arg_min(income, month) AS DOUBLE)
                 / CAST(arg_min(income, month) AS DOUBLE) * 100 END AS income_growth,
       CASE WHEN arg_min(expenses, month) = 0 THEN 0
            ELSE CAST(arg_max(expenses, month) - arg_min(expenses, month) AS DOUBLE)
                 / CAST(arg_min(expenses, month) AS DOUBLE) * 100 END AS expense_growth
FROM m GROUP BY user_id HAVING count(*) >= 2
"""

DAILY_ACTIVITY_SQL = LEDGER_CTE + """
SELECT user_id, day, CAST(sum(deposit) AS DECIMAL(28,2)) AS deposits,
       CAST(sum(withdrawal) AS DECIMAL(28,2)) AS withdrawals, count(*) AS n_txn
FROM l GROUP BY user_id, day
"""

DAILY_CLOSING_BALANCE_SQL = LEDGER_CTE + """
SELECT user_id, day,
       CAST(arg_max(balance, id) FILTER (WHERE balance IS NOT NULL) AS DECIMAL(28,2)) AS closing_balance
FROM l GROUP BY user_id, day
"""

LEDGER_TOTALS_SQL = LEDGER_CTE + """
SELECT user_id, CAST(sum(deposit) AS DECIMAL(28,2)) AS income,
       CAST(sum(withdrawal) AS DECIMAL(28,2)) AS expenses,
       CAST(sum(deposit) - sum(withdrawal) AS DECIMAL(29,2)) AS net, count(*) AS n_txn,
       min(date) AS first_date, max(date) AS last_date,
       CAST(sum(withdrawal) AS DOUBLE) / count(*) AS mean_withdrawal
FROM l GROUP BY user_id
"""

NET_FLOW_SERIES_SQL = LEDGER_CTE + """
SELECT id, user_id, date, deposit, withdrawal, CAST(deposit - withdrawal AS DECIMAL(19,2)) AS net_flow,
       balance
FROM l
"""

RECENT_ACTIVITY_SUMMARY_SQL = LEDGER_CTE + """, b AS (SELECT user_id, max(day) AS last FROM l GROUP BY user_id)
SELECT l.user_id, CAST(sum(deposit) AS DECIMAL(28,2)) AS income,
       CAST(sum(withdrawal) AS DECIMAL(28,2)) AS expenses,
       CAST(sum(deposit) - sum(withdrawal) AS DECIMAL(29,2)) AS net, count(*) AS n_txn,
       CAST(sum(withdrawal) AS DOUBLE) / count(*) AS mean_withdrawal,
       min(day) AS start_day, max(day) AS end_day
FROM l JOIN b ON l.user_id = b.user_id
WHERE l.day >= b.last - INTERVAL 30 DAY
GROUP BY l.user_id
"""

NET_FLOW_TREND_SQL = LEDGER_CTE + MONTHLY + """, x AS (
  SELECT user_id, CAST(net_flow AS DOUBLE) AS y,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY month) - 1 AS DOUBLE) AS x FROM m)
SELECT user_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n_months
FROM x GROUP BY user_id HAVING count(*) >= 2
"""

SPEND_REGRESSION_SQL = LEDGER_CTE + """, d AS (
  SELECT id, user_id, day, CAST(withdrawal AS DOUBLE) AS y,
         CAST(date_diff('day', DATE '0001-01-01', day) + 1 AS DOUBLE) AS x, id % 5 = 0 AS held
  FROM l),
c AS (
  SELECT user_id,
         CASE WHEN min(x) = max(x) THEN 0 ELSE regr_slope(y, x) END AS slope,
         CASE WHEN min(x) = max(x) THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
  FROM d WHERE NOT held GROUP BY user_id)
SELECT d.id, d.user_id, d.day, d.y AS actual,
       coalesce(c.intercept, 0) + coalesce(c.slope, 0) * d.x AS predicted
FROM d LEFT JOIN c ON d.user_id = c.user_id
WHERE d.held
"""

CALENDAR_FEATURES_SQL = """
SELECT id, strftime(date, '%Y-%m') AS year_month, strftime(date, '%A') AS weekday_name,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM stored_txns
"""

CATEGORY_SPEND_SQL = LEDGER_CTE + """, c AS (
  SELECT user_id, category, sum(withdrawal) AS spent FROM l GROUP BY user_id, category)
SELECT user_id, category, CAST(spent AS DECIMAL(28,2)) AS spent,
       CASE WHEN sum(spent) OVER (PARTITION BY user_id) = 0 THEN NULL
            ELSE CAST(spent AS DOUBLE) / CAST(sum(spent) OVER (PARTITION BY user_id) AS DOUBLE) END AS share
FROM c
"""

WEEKDAY_AVG_SPEND_SQL = LEDGER_CTE + """, u AS (SELECT DISTINCT user_id FROM l),
g AS (SELECT user_id, CAST(w AS INTEGER) AS weekday FROM u, range(0, 7) t(w)),
c AS (SELECT user_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
             CAST(sum(withdrawal) AS DOUBLE) / count(*) AS avg_withdrawal
      FROM l GROUP BY 1, 2)
SELECT g.user_id, g.weekday, c.avg_withdrawal FROM g LEFT JOIN c USING (user_id, weekday)
"""

WEEKDAY_EXPENSE_PROFILE_SQL = LEDGER_CTE + """, e AS (SELECT * FROM l WHERE withdrawal > 0),
u AS (SELECT DISTINCT user_id FROM e),
g AS (SELECT user_id, CAST(w AS INTEGER) AS weekday FROM u, range(0, 7) t(w)),
c AS (SELECT user_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
             CAST(sum(withdrawal) AS DECIMAL(28,2)) AS total,
             CAST(sum(withdrawal) AS DOUBLE) / count(*) AS mean, count(*) AS n
      FROM e GROUP BY 1, 2)
SELECT g.user_id, g.weekday, c.total, c.mean, c.n FROM g LEFT JOIN c USING (user_id, weekday)
"""

SEASONAL_AVG_SPEND_SQL = LEDGER_CTE + """, u AS (SELECT DISTINCT user_id FROM l),
g AS (SELECT user_id, CAST(m AS INTEGER) AS month_of_year FROM u, range(1, 13) t(m)),
c AS (SELECT user_id, CAST(month(day) AS INTEGER) AS month_of_year,
             CAST(sum(withdrawal) AS DOUBLE) / count(*) AS avg_withdrawal FROM l GROUP BY 1, 2)
SELECT g.user_id, g.month_of_year, c.avg_withdrawal FROM g LEFT JOIN c USING (user_id, month_of_year)
"""

SEASONAL_TOTAL_SPEND_SQL = LEDGER_CTE + """, e AS (SELECT * FROM l WHERE withdrawal > 0),
u AS (SELECT DISTINCT user_id FROM e),
g AS (SELECT user_id, CAST(m AS INTEGER) AS month_of_year FROM u, range(1, 13) t(m)),
c AS (SELECT user_id, CAST(month(day) AS INTEGER) AS month_of_year, sum(withdrawal) AS total
      FROM e GROUP BY 1, 2)
SELECT g.user_id, g.month_of_year, CAST(coalesce(c.total, 0) AS DECIMAL(28,2)) AS total
FROM g LEFT JOIN c USING (user_id, month_of_year)
"""

QUARTERLY_SPEND_SQL = LEDGER_CTE + """
SELECT user_id, CAST(quarter(day) AS INTEGER) AS quarter, CAST(sum(withdrawal) AS DECIMAL(28,2)) AS total
FROM l GROUP BY 1, 2
"""

EXPENSE_DISTRIBUTION_SQL = LEDGER_CTE + """
SELECT user_id, count(*) AS n, CAST(sum(withdrawal) AS DOUBLE) / count(*) AS mean,
       quantile_cont(CAST(withdrawal AS DOUBLE), 0.5) AS median,
       stddev_samp(CAST(withdrawal AS DOUBLE)) AS std,
       quantile_cont(CAST(withdrawal AS DOUBLE), 0.9) AS p90
FROM l WHERE withdrawal > 0 GROUP BY user_id
"""

EXPENSE_BOX_STATS_SQL = LEDGER_CTE + """, e AS (SELECT user_id, CAST(withdrawal AS DOUBLE) AS v FROM l WHERE withdrawal > 0),
q AS (SELECT user_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM e GROUP BY user_id)
SELECT q.user_id, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN e ON q.user_id = e.user_id GROUP BY q.user_id, q1, median, q3
"""

DESCRIBE_LEDGER_SQL = LEDGER_CTE + """, v AS (
  SELECT user_id, 'deposit' AS measure, CAST(deposit AS DECIMAL(28,2)) AS d FROM l
  UNION ALL SELECT user_id, 'withdrawal', CAST(withdrawal AS DECIMAL(28,2)) FROM l
  UNION ALL SELECT user_id, 'balance', CAST(balance AS DECIMAL(28,2)) FROM l)
SELECT user_id, measure, count(d) AS n, CAST(sum(d) AS DOUBLE) / count(d) AS mean,
       stddev_samp(CAST(d AS DOUBLE)) AS std, min(CAST(d AS DOUBLE)) AS min,
       quantile_cont(CAST(d AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(d AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(d AS DOUBLE), 0.75) AS q75, max(CAST(d AS DOUBLE)) AS max
FROM v GROUP BY user_id, measure
"""

# x rounded to one decimal, half to even, in exact decimal arithmetic.
HALF_EVEN_TENTHS = ("(CASE WHEN ({x}) * 10 - floor(({x}) * 10) = 0.5 "
                    "THEN floor(({x}) * 10) + CAST(floor(({x}) * 10) AS HUGEINT) % 2 "
                    "ELSE round(({x}) * 10) END) / 10")

BUDGET_LIMITS = """, b AS (
  SELECT user_id, category, arg_max(budget_limit, budget_id) AS budget_limit
  FROM budgets GROUP BY user_id, category)
"""

BUDGET_VS_ACTUAL_SQL = LEDGER_CTE + BUDGET_LIMITS + """, s AS (
  SELECT user_id, category, sum(withdrawal) AS spent FROM l GROUP BY user_id, category),
j AS (SELECT s.user_id, s.category, s.spent, b.budget_limit,
             CASE WHEN b.budget_limit IS NULL OR b.budget_limit = 0 THEN NULL
                  ELSE """ + HALF_EVEN_TENTHS.format(x="CAST(s.spent AS DECIMAL(38,10)) * 100 / b.budget_limit") + """ END AS u
      FROM s LEFT JOIN b ON s.user_id = b.user_id AND s.category = b.category)
SELECT user_id, category, CAST(spent AS DECIMAL(28,2)) AS spent,
       CAST(budget_limit AS DECIMAL(18,2)) AS budget_limit,
       CAST(budget_limit - spent AS DECIMAL(29,2)) AS remaining, CAST(u AS DOUBLE) AS usage_pct,
       coalesce(spent > budget_limit, false) AS over,
       CASE WHEN u IS NULL THEN NULL WHEN u > 100 THEN 'red' WHEN u > 80 THEN 'orange' ELSE 'green' END AS band
FROM j
"""

TRACK_BUDGET_SQL = LEDGER_CTE + BUDGET_LIMITS + """, s AS (
  SELECT user_id, category, sum(withdrawal) AS spent FROM l GROUP BY user_id, category)
SELECT l.id, l.user_id, l.category, CAST(b.budget_limit AS DECIMAL(18,2)) AS budget_limit,
       CAST(s.spent AS DECIMAL(28,2)) AS category_spent, coalesce(s.spent > b.budget_limit, false) AS over
FROM l JOIN s ON l.user_id = s.user_id AND l.category IS NOT DISTINCT FROM s.category
LEFT JOIN b ON l.user_id = b.user_id AND l.category = b.category
"""

RUNNING_BALANCE_SQL = LEDGER_CTE + """
SELECT id, user_id,
       CAST(sum(deposit - withdrawal) OVER (PARTITION BY user_id ORDER BY id) AS DECIMAL(38,2))
         AS running_balance
FROM l
"""

ORDER_BY_TIME_SQL = """
SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY date, id) AS seq FROM stored_txns
"""

FLAG_RECURRING_SQL = LEDGER_CTE + """
SELECT id, count(*) OVER (PARTITION BY user_id, description, deposit, withdrawal) > 1 AS recurring FROM l
"""

LEDGER_HEAD_TAIL_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, id FROM (
  SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY id) AS pos FROM stored_txns)
WHERE pos <= 5
"""

TOP_CATEGORIES_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, category, n_txn FROM (
  SELECT user_id, category, count(*) AS n_txn,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS rank
  FROM stored_txns WHERE category IS NOT NULL GROUP BY user_id, category)
WHERE rank <= 3
"""

FILTER_FACETS_SQL = LEDGER_CTE + """
SELECT user_id, min(date) AS min_date, max(date) AS max_date,
       min(withdrawal) AS min_withdrawal, max(withdrawal) AS max_withdrawal,
       min(deposit) AS min_deposit, max(deposit) AS max_deposit,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
FROM l GROUP BY user_id
"""

TOP_BY_SENTIMENT_SQL = """, s AS (
  SELECT user_id, id,
         CASE WHEN sentiment_score IS NULL THEN 'NEUTRAL' WHEN sentiment_score > 0.1 THEN 'POSITIVE'
              WHEN sentiment_score < -0.1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
         CASE WHEN sentiment_score IS NULL THEN 0.0 WHEN sentiment_score = 0 THEN 0.1
              ELSE abs(sentiment_score) END AS confidence
  FROM stored_txns)
SELECT user_id, sentiment, CAST(rank AS INTEGER) AS rank, id, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, sentiment ORDER BY confidence DESC, id) AS rank FROM s)
WHERE rank <= 3
""".replace(", s AS", "WITH s AS", 1)

SENTIMENT_BY_DAY_SQL = """
SELECT user_id, CAST(date AS DATE) AS day,
       CASE WHEN sentiment_score IS NULL THEN 'NEUTRAL' WHEN sentiment_score > 0.1 THEN 'POSITIVE'
            WHEN sentiment_score < -0.1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
       count(*) AS n_txn
FROM stored_txns GROUP BY 1, 2, 3
"""

EXTRACT_FINANCIAL_TERMS_SQL = """
SELECT id, list_filter(['payment', 'transfer', 'deposit', 'withdrawal', 'fee', 'charge', 'refund',
                        'purchase', 'sale'], lambda t: coalesce(contains(lower(description), t), false)) AS terms
FROM stored_txns
"""

CATEGORIZE_FIRST_MATCH_SQL = """
SELECT id, CASE
  WHEN regexp_matches(lower(description), 'restaurant|cafe|food|dining|pizza|burger|coffee|lunch|dinner|starbucks|mcdonalds|kfc') THEN 'food_dining'
  WHEN regexp_matches(lower(description), 'store|shop|mall|amazon|purchase|buy|retail|walmart|target|costco') THEN 'shopping'
  WHEN regexp_matches(lower(description), 'gas|fuel|uber|lyft|taxi|metro|bus|parking|toll|vehicle') THEN 'transportation'
  WHEN regexp_matches(lower(description), 'electric|water|internet|phone|cable|utility|power|gas_bill') THEN 'utilities'
  WHEN regexp_matches(lower(description), 'hospital|doctor|medical|pharmacy|health|dental|clinic|medicine') THEN 'healthcare'
  WHEN regexp_matches(lower(description), 'movie|cinema|theater|netflix|spotify|game|entertainment|music') THEN 'entertainment'
  WHEN regexp_matches(lower(description), 'bank|atm|interest|fee|loan|credit|investment|insurance') THEN 'finance'
  WHEN regexp_matches(lower(description), 'school|university|education|tuition|book|course|training') THEN 'education'
  WHEN regexp_matches(lower(description), 'hotel|flight|travel|booking|airbnb|vacation|trip|airline') THEN 'travel'
  ELSE 'other' END AS category
FROM stored_txns
"""

SEARCH_KEYWORD_SQL = """
SELECT id, description FROM stored_txns WHERE contains(lower(description), lower('Coffee'))
"""

FILTER_DATE_RANGE_SQL = """
SELECT id, user_id, date FROM stored_txns
WHERE CAST(date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""

FILTER_DAY_TYPE_SQL = """
SELECT id, date FROM stored_txns WHERE isodow(date) >= 6
"""

FILTER_CATEGORIES_SQL = """
SELECT id, category FROM stored_txns WHERE category IN ('food_dining', 'shopping', 'Food & Dining')
"""

FILTER_AMOUNT_RANGE_SQL = LEDGER_CTE + """
SELECT id, withdrawal, deposit FROM l
WHERE withdrawal BETWEEN 10 AND 500 AND deposit BETWEEN 0 AND 1000
"""

FILTER_TRAILING_DAYS_SQL = LEDGER_CTE + """, b AS (SELECT user_id, max(day) AS last FROM l GROUP BY user_id)
SELECT l.id, l.user_id, l.date FROM l JOIN b USING (user_id) WHERE l.day >= b.last - INTERVAL 30 DAY
"""

EXECUTIVE_KPIS_SQL = LEDGER_CTE + """, a AS (
  SELECT user_id, max(date) AS t, CAST(date_trunc('month', max(date)) AS DATE) AS m,
         CAST(date_trunc('month', max(date)) - INTERVAL 1 MONTH AS DATE) AS p
  FROM l GROUP BY user_id),
k AS (
  SELECT l.user_id,
         arg_max(balance, id) FILTER (WHERE balance IS NOT NULL) AS current_balance,
         arg_max(balance, id) FILTER (WHERE balance IS NOT NULL AND date > a.t - INTERVAL 30 DAY)
           - arg_min(balance, id) FILTER (WHERE balance IS NOT NULL AND date > a.t - INTERVAL 30 DAY)
           AS balance_change_30d,
         coalesce(sum(deposit) FILTER (WHERE month = a.m), 0) AS income,
         coalesce(sum(withdrawal) FILTER (WHERE month = a.m), 0) AS expenses,
         coalesce(sum(deposit) FILTER (WHERE month = a.p), 0) AS pi,
         coalesce(sum(withdrawal) FILTER (WHERE month = a.p), 0) AS pe
  FROM l JOIN a ON l.user_id = a.user_id GROUP BY l.user_id)
SELECT user_id, CAST(current_balance AS DECIMAL(28,2)) AS current_balance,
       CAST(balance_change_30d AS DECIMAL(29,2)) AS balance_change_30d,
       CAST(income AS DECIMAL(28,2)) AS income, CAST(expenses AS DECIMAL(28,2)) AS expenses,
       CASE WHEN income > 0 THEN CAST(income - expenses AS DOUBLE) / CAST(income AS DOUBLE) * 100 ELSE 0 END
         AS savings_rate,
       CASE WHEN pi > 0 THEN CAST(income - pi AS DOUBLE) / CAST(pi AS DOUBLE) * 100 ELSE 0 END
         AS income_change_pct,
       CASE WHEN pe > 0 THEN CAST(expenses - pe AS DOUBLE) / CAST(pe AS DOUBLE) * 100 ELSE 0 END
         AS expenses_change_pct,
       (CASE WHEN income > 0 THEN CAST(income - expenses AS DOUBLE) / CAST(income AS DOUBLE) * 100 ELSE 0 END)
       - (CASE WHEN pi > 0 THEN CAST(pi - pe AS DOUBLE) / CAST(pi AS DOUBLE) * 100 ELSE 0 END)
         AS savings_rate_change
FROM k
"""

SAVINGS_GAUGE_SQL = """
SELECT user_id, savings_rate, 20.0 AS target, savings_rate - 20 AS gap,
       CASE WHEN savings_rate < 0 THEN 'negative' WHEN savings_rate < 20 THEN 'below_target'
            ELSE 'on_target' END AS band
FROM (""" + EXECUTIVE_KPIS_SQL + """) k
"""

BUDGET_COMPLIANCE_SQL = """
SELECT user_id, count(*) AS tracked, count(*) FILTER (WHERE over) AS n_over,
       CAST(count(*) - count(*) FILTER (WHERE over) AS DOUBLE) / count(*) * 100 AS compliance
FROM (""" + BUDGET_VS_ACTUAL_SQL + """) b GROUP BY user_id
"""

MONTHLY_BUDGET_VS_ACTUAL_SQL = LEDGER_CTE + BUDGET_LIMITS + """, s AS (
  SELECT user_id, month, category, sum(withdrawal) AS spent FROM l GROUP BY user_id, month, category),
j AS (SELECT s.user_id, s.month, s.category, s.spent, b.budget_limit,
             CASE WHEN b.budget_limit IS NULL OR b.budget_limit = 0 THEN NULL
                  ELSE """ + HALF_EVEN_TENTHS.format(x="CAST(s.spent AS DECIMAL(38,10)) * 100 / b.budget_limit") + """ END AS u
      FROM s LEFT JOIN b ON s.user_id = b.user_id AND s.category = b.category)
SELECT user_id, month, category, CAST(spent AS DECIMAL(28,2)) AS spent,
       CAST(budget_limit AS DECIMAL(18,2)) AS budget_limit,
       CAST(budget_limit - spent AS DECIMAL(29,2)) AS remaining, CAST(u AS DOUBLE) AS usage_pct,
       coalesce(spent > budget_limit, false) AS over,
       CASE WHEN u IS NULL THEN NULL WHEN u > 100 THEN 'red' WHEN u > 80 THEN 'orange' ELSE 'green' END AS band
FROM j
"""

SEASONAL_EXTREMES_SQL = """
WITH s AS (""" + SEASONAL_AVG_SPEND_SQL + """),
k AS (SELECT * FROM s WHERE avg_withdrawal IS NOT NULL),
p AS (SELECT user_id, month_of_year AS peak_month, avg_withdrawal AS peak_avg,
             row_number() OVER (PARTITION BY user_id ORDER BY avg_withdrawal DESC, month_of_year) AS r FROM k),
q AS (SELECT user_id, month_of_year AS low_month, avg_withdrawal AS low_avg,
             row_number() OVER (PARTITION BY user_id ORDER BY avg_withdrawal, month_of_year) AS r FROM k)
SELECT p.user_id, p.peak_month, p.peak_avg, q.low_month, q.low_avg
FROM p JOIN q ON p.user_id = q.user_id AND p.r = 1 AND q.r = 1
"""

AMOUNT_HISTOGRAM_SQL = LEDGER_CTE + """, e AS (
  SELECT user_id, CAST(withdrawal * 100 AS BIGINT) AS u FROM l WHERE withdrawal > 0),
b AS (SELECT user_id, min(u) AS lo, max(u) AS hi FROM e GROUP BY user_id),
c AS (SELECT e.user_id,
             CASE WHEN b.hi = b.lo THEN 1 ELSE least((e.u - b.lo) * 20 // (b.hi - b.lo) + 1, 20) END AS bin,
             count(*) AS n
      FROM e JOIN b USING (user_id) GROUP BY 1, 2),
g AS (SELECT user_id, lo, hi, CAST(k AS INTEGER) AS bin FROM b, range(1, 21) t(k))
SELECT g.user_id, g.bin,
       CAST(g.lo AS DOUBLE) / 100.0 + (g.bin - 1) * (CAST(g.hi - g.lo AS DOUBLE) / 100.0 / 20) AS bin_low,
       CAST(g.lo AS DOUBLE) / 100.0 + g.bin * (CAST(g.hi - g.lo AS DOUBLE) / 100.0 / 20) AS bin_high,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.user_id = c.user_id AND g.bin = c.bin
"""

FORECAST_BASE = LEDGER_CTE + MONTHLY + """, x AS (
  SELECT user_id, month, CAST(net_flow AS DOUBLE) AS y,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY month) - 1 AS DOUBLE) AS x FROM m),
t AS (SELECT user_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             count(*) AS n, max(month) AS last_month
      FROM x GROUP BY user_id HAVING count(*) >= 3),
r AS (SELECT x.user_id, stddev_pop(x.y - (t.intercept + t.slope * x.x)) AS sd
      FROM x JOIN t USING (user_id) GROUP BY x.user_id),
f AS (SELECT t.user_id, CAST(t.last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
             CAST(k AS INTEGER) AS step, t.intercept + t.slope * (t.n - 1 + k) AS forecast, r.sd * 1.96 AS band
      FROM t JOIN r USING (user_id), range(1, 7) s(k))
"""

NET_FLOW_FORECAST_SQL = FORECAST_BASE + """
SELECT user_id, month, step, forecast, forecast - band AS lower, forecast + band AS upper FROM f
"""

FORECAST_INSIGHTS_SQL = FORECAST_BASE + """, a AS (
  SELECT user_id, avg(forecast) AS mean_forecast, arg_min(forecast, step) AS first_f,
         arg_max(forecast, step) AS last_f FROM f GROUP BY user_id),
rc AS (SELECT user_id, CAST(sum(net_flow) AS DOUBLE) / count(*) AS recent_mean FROM (
         SELECT user_id, net_flow, row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS r FROM m)
       WHERE r <= 3 GROUP BY user_id)
SELECT a.user_id, mean_forecast, recent_mean, mean_forecast - recent_mean AS gap,
       CASE WHEN mean_forecast > 0 THEN 'Positive' ELSE 'Negative' END AS outlook,
       CASE WHEN recent_mean = 0 THEN NULL ELSE (mean_forecast / abs(recent_mean) - 1) * 100 END AS change_pct,
       CASE WHEN last_f > first_f THEN 'Improving' ELSE 'Declining' END AS trend
FROM a JOIN rc USING (user_id)
"""

PREDICTION_SUMMARY_SQL = """
WITH p AS (""" + SPEND_REGRESSION_SQL + """),
a AS (""" + LEDGER_CTE + """ SELECT user_id, CAST(sum(withdrawal) AS DOUBLE) / count(*) AS mean_actual
      FROM l GROUP BY user_id)
SELECT p.user_id, avg(p.predicted) AS mean_predicted, a.mean_actual,
       CASE WHEN a.mean_actual > 0 THEN (avg(p.predicted) - a.mean_actual) / a.mean_actual * 100 ELSE 0 END
         AS pct_change
FROM p JOIN a ON p.user_id = a.user_id GROUP BY p.user_id, a.mean_actual
"""

WEEKDAY_HOUR_MATRIX_SQL = LEDGER_CTE + """, e AS (SELECT * FROM l WHERE withdrawal > 0),
c AS (SELECT user_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
             sum(withdrawal) AS total FROM e GROUP BY 1, 2, 3),
h AS (SELECT DISTINCT user_id, hour FROM c),
w AS (SELECT DISTINCT user_id, weekday FROM c),
g AS (SELECT h.user_id, CAST(k AS INTEGER) AS weekday, h.hour FROM h, range(0, 7) t(k))
SELECT g.user_id, g.weekday, g.hour,
       CAST(CASE WHEN w.weekday IS NULL THEN NULL ELSE coalesce(c.total, 0) END AS DECIMAL(28,2)) AS total
FROM g LEFT JOIN c ON g.user_id = c.user_id AND g.weekday = c.weekday AND g.hour = c.hour
LEFT JOIN w ON g.user_id = w.user_id AND g.weekday = w.weekday
"""

WEEKDAY_CATEGORY_MATRIX_SQL = LEDGER_CTE + """,
c AS (SELECT user_id, CAST(isodow(day) - 1 AS INTEGER) AS weekday, category, sum(withdrawal) AS total
      FROM l GROUP BY 1, 2, 3),
v AS (SELECT DISTINCT user_id, category FROM c),
w AS (SELECT DISTINCT user_id, weekday FROM c),
g AS (SELECT v.user_id, CAST(k AS INTEGER) AS weekday, v.category FROM v, range(0, 7) t(k))
SELECT g.user_id, g.weekday, g.category,
       CAST(CASE WHEN w.weekday IS NULL THEN NULL ELSE coalesce(c.total, 0) END AS DECIMAL(28,2)) AS total
FROM g LEFT JOIN c ON g.user_id = c.user_id AND g.weekday = c.weekday
                  AND g.category IS NOT DISTINCT FROM c.category
LEFT JOIN w ON g.user_id = w.user_id AND g.weekday = w.weekday
"""

SENTIMENT_BREAKDOWN_SQL = LEDGER_CTE + """, s AS (
  SELECT user_id, CAST(withdrawal AS DOUBLE) AS w,
         CASE WHEN sentiment_score IS NULL THEN 'NEUTRAL' WHEN sentiment_score > 0.1 THEN 'POSITIVE'
              WHEN sentiment_score < -0.1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment
  FROM l)
SELECT user_id, sentiment, count(*) AS n_txn,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
       min(w) AS min, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median,
       quantile_cont(w, 0.75) AS q3, max(w) AS max
FROM s GROUP BY user_id, sentiment
"""

SAVED_FILTER_MATCHES = LEDGER_CTE + """, r AS (SELECT * FROM search_requests),
hit AS (
  SELECT r.request_id, l.id, r.user_id
  FROM l JOIN r ON l.user_id = r.user_id
  WHERE (r.start_date IS NULL OR l.day >= r.start_date)
    AND (r.end_date IS NULL OR l.day <= r.end_date)
    AND (len(r.categories) = 0 OR coalesce(list_contains(r.categories, l.category), false))
    AND (r.withdrawal_min IS NULL OR l.withdrawal >= r.withdrawal_min)
    AND (r.withdrawal_max IS NULL OR l.withdrawal <= r.withdrawal_max)
    AND (r.deposit_min IS NULL OR l.deposit >= r.deposit_min)
    AND (r.deposit_max IS NULL OR l.deposit <= r.deposit_max)
    AND (CASE WHEN r.day_type = 'weekdays' THEN isodow(l.date) <= 5
              WHEN r.day_type = 'weekends' THEN isodow(l.date) >= 6 ELSE true END)
    AND (CASE WHEN r.query IS NULL OR r.query = '' THEN true
              WHEN r.search_type = 'regex'
                THEN coalesce(try(regexp_matches(l.description, r.query, 'i')), false)
              ELSE coalesce(contains(lower(l.description), lower(r.query)), false) END))
"""

APPLY_SAVED_FILTERS_SQL = SAVED_FILTER_MATCHES + """
SELECT request_id, id FROM hit
"""

FILTER_IMPACT_SQL = SAVED_FILTER_MATCHES + """, b AS (SELECT user_id, count(*) AS rows_before FROM l GROUP BY user_id),
a AS (SELECT request_id, count(*) AS rows_after FROM hit GROUP BY request_id)
SELECT r.request_id, r.user_id, coalesce(b.rows_before, 0) AS rows_before,
       coalesce(a.rows_after, 0) AS rows_after,
       CASE WHEN coalesce(b.rows_before, 0) = 0 THEN 0
            ELSE CAST(b.rows_before - coalesce(a.rows_after, 0) AS DOUBLE) / b.rows_before * 100 END
         AS pct_removed
FROM r LEFT JOIN b ON r.user_id = b.user_id LEFT JOIN a ON r.request_id = a.request_id
"""

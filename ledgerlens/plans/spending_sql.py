"""Oracle SQL (DuckDB) for the spending jobs and the word-list sentiment."""

from ledgerlens.plans.oracle_sql import BUDGET_LIMITS, LEDGER_CTE

APPLY_FILTERS_SQL = """
SELECT id, user_id, date, description,
       CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END AS deposit,
       CASE WHEN transaction_type = 'withdrawal' THEN amount ELSE 0 END AS withdrawal, category, balance
FROM stored_txns
WHERE date::DATE BETWEEN '2023-01-01' AND '2023-12-31' AND category IN ('food_dining', 'shopping')
  AND transaction_type = 'withdrawal' AND amount BETWEEN 10 AND 200
  AND isodow(date) < 6 AND contains(lower(description), 'card')
"""

EXPENSE_ALLOCATION_SQL = """
SELECT user_id, category, sum(amount) AS spent,
       sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY user_id)::DOUBLE AS share,
       count(*) AS n_expenses
FROM stored_txns WHERE transaction_type = 'withdrawal' AND amount > 0
GROUP BY user_id, category
"""

RECURRING_PAYMENTS_SQL = """
SELECT user_id, description, amount AS withdrawal, count(DISTINCT date::DATE) AS n_days,
       min(date::DATE) AS first_day, max(date::DATE) AS last_day,
       (max(date::DATE) - min(date::DATE))::DOUBLE / (count(DISTINCT date::DATE) - 1) AS mean_gap_days
FROM stored_txns WHERE transaction_type = 'withdrawal' AND amount > 0
GROUP BY user_id, description, amount HAVING count(DISTINCT date::DATE) > 1
"""

REIMPORTED_TRANSACTIONS_SQL = """
SELECT id, user_id, first_id FROM (
    SELECT id, user_id, min(id) OVER (
        PARTITION BY user_id, date, description, amount, transaction_type) AS first_id
    FROM stored_txns)
WHERE id <> first_id
"""

SCORE_SENTIMENT_LEXICON_SQL = r"""
WITH words AS (
    SELECT word, arg_max(polarity, word_id) AS polarity, arg_max(subjectivity, word_id) AS subjectivity,
           arg_max(negates, word_id) AS negates
    FROM sentiment_lexicon GROUP BY word
), texts AS (
    SELECT id, coalesce(regexp_replace(description, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
                        AND lower(trim(description)) <> 'nan', false) AS valid,
           string_split(trim(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g')), ' ') AS t
    FROM stored_txns
), tokens AS (
    SELECT id, t[i] AS word, CASE WHEN i > 1 THEN t[i - 1] END AS before
    FROM (SELECT id, t, unnest(range(1, len(t) + 1)) AS i FROM texts WHERE valid)
), scores AS (
    SELECT id, sum(w.polarity * CASE WHEN b.negates THEN -0.5 ELSE 1.0 END) AS p,
           sum(w.subjectivity) AS s, count(*) AS n
    FROM tokens JOIN words w ON w.word = tokens.word AND NOT w.negates
    LEFT JOIN words b ON b.word = tokens.before
    GROUP BY id
)
SELECT id, CASE WHEN p > 0.1 * n THEN 'POSITIVE' WHEN p < -0.1 * n THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
       CASE WHEN NOT valid THEN 0.0 WHEN coalesce(p, 0) = 0 THEN 0.1 ELSE abs(p::DOUBLE / n) END::DOUBLE AS confidence,
       coalesce(p::DOUBLE / n, 0) AS polarity, coalesce(s::DOUBLE / n, 0) AS subjectivity
FROM texts LEFT JOIN scores USING (id)
"""

SPENDING_FORECAST_SQL = LEDGER_CTE + BUDGET_LIMITS + """, months AS (
  SELECT user_id, month, CAST(row_number() OVER (PARTITION BY user_id ORDER BY month) - 1 AS DOUBLE) AS x
  FROM (SELECT DISTINCT user_id, month FROM l)),
spent AS (SELECT user_id, category, month, sum(withdrawal) AS spent FROM l WHERE withdrawal > 0 GROUP BY ALL),
grid AS (
  SELECT c.user_id, c.category, m.month, m.x, CAST(coalesce(s.spent, 0) AS DOUBLE) AS y
  FROM (SELECT DISTINCT user_id, category FROM spent) c JOIN months m USING (user_id)
  LEFT JOIN spent s ON s.user_id = c.user_id AND s.category IS NOT DISTINCT FROM c.category AND s.month = m.month),
line AS (
  SELECT user_id, category, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n,
         max(month) AS last_month FROM grid GROUP BY user_id, category HAVING count(*) >= 3),
band AS (
  SELECT g.user_id, g.category, 1.96 * stddev_pop(g.y - (t.intercept + t.slope * g.x)) AS band
  FROM grid g JOIN line t ON g.user_id = t.user_id AND g.category IS NOT DISTINCT FROM t.category
  GROUP BY g.user_id, g.category),
f AS (
  SELECT t.user_id, t.category, CAST(t.last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
         t.intercept + t.slope * (t.n - 1 + k) AS forecast, band
  FROM line t JOIN band r ON r.user_id = t.user_id AND r.category IS NOT DISTINCT FROM t.category, range(1, 7) s(k))
SELECT f.user_id, f.category, f.month, forecast, forecast - band AS lower, forecast + band AS upper,
       CAST(b.budget_limit AS DECIMAL(18,2)) AS budget_limit,
       coalesce(forecast >= CAST(b.budget_limit AS DOUBLE) + 0.01, false) AS over
FROM f LEFT JOIN b ON b.user_id = f.user_id AND b.category = f.category
"""

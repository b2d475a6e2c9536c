-- Weekly 1-week returns plus a -30 % delisting return in the week after a ticker's last week.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY as_of DESC) AS rn FROM quotes
), p AS (
  SELECT ticker, trade_date, close FROM r WHERE rn = 1 AND close IS NOT NULL AND close > 0
), w AS (
  SELECT ticker, trade_date - CAST((dayofweek(trade_date) + 5) % 7 AS INTEGER) AS week_start,
         arg_max(close, trade_date) AS week_close
  FROM p GROUP BY 1, 2
), x AS (
  SELECT ticker, week_start, week_close / lag(week_close, 1) OVER (PARTITION BY ticker ORDER BY week_start) - 1 AS ret_1
  FROM w
), last AS (
  SELECT ticker, max(trade_date) AS last_date FROM p GROUP BY ticker
)
SELECT ticker, week_start, ret_1, false AS filled FROM x
UNION ALL
SELECT ticker, last_date - CAST((dayofweek(last_date) + 5) % 7 AS INTEGER) + 7, -0.30, true
FROM last WHERE last_date < (SELECT max(trade_date) FROM p) - 10

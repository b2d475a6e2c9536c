-- Weekly closes per ticker (Tuesday weeks) with 1/4/26-week returns and 12-week volatility.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY as_of DESC) AS rn FROM quotes
), p AS (
  SELECT ticker, trade_date, close FROM r WHERE rn = 1 AND close IS NOT NULL AND close > 0
), w AS (
  SELECT ticker, trade_date - CAST((dayofweek(trade_date) + 5) % 7 AS INTEGER) AS week_start,
         arg_max(close, trade_date) AS week_close
  FROM p GROUP BY 1, 2
), x AS (
  SELECT ticker, week_start, week_close,
         week_close / lag(week_close, 1) OVER o - 1 AS ret_1,
         week_close / lag(week_close, 4) OVER o - 1 AS ret_4,
         week_close / lag(week_close, 26) OVER o - 1 AS ret_26
  FROM w WINDOW o AS (PARTITION BY ticker ORDER BY week_start)
)
SELECT ticker, week_start, week_close, ret_1, ret_4, ret_26,
       CASE WHEN count(ret_1) OVER v >= 2 THEN stddev_samp(ret_1) OVER v END AS vol_12
FROM x WINDOW v AS (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)

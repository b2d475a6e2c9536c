-- Price-loader rules over the raw quotes, one row per rule.
WITH v AS (SELECT ticker, trade_date, count(DISTINCT as_of) AS nv FROM quotes GROUP BY ticker, trade_date),
t AS (SELECT ticker, count(DISTINCT trade_date) AS nd FROM quotes GROUP BY ticker),
s AS (
  SELECT (SELECT count(*) FROM quotes) AS row_count,
         (SELECT count(*) FROM quotes WHERE close IS NULL) AS null_close,
         (SELECT count(*) FROM quotes WHERE close <= 0) AS nonpositive_close,
         (SELECT count(*) FROM quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes)) AS repeated_rows,
         (SELECT count(*) FROM v WHERE nv > 1) AS revised_days,
         (SELECT count(*) FROM t WHERE nd < 200) AS short_tickers,
         (SELECT min(trade_date) - DATE '1970-01-01' FROM quotes) AS min_date,
         (SELECT max(trade_date) - DATE '1970-01-01' FROM quotes) AS max_date
)
SELECT 'row_count' AS rule, row_count::DOUBLE AS observed, row_count >= 200 AS passed FROM s
UNION ALL SELECT 'null_close', null_close, null_close = 0 FROM s
UNION ALL SELECT 'nonpositive_close', nonpositive_close, nonpositive_close = 0 FROM s
UNION ALL SELECT 'repeated_rows', repeated_rows, repeated_rows = 0 FROM s
UNION ALL SELECT 'revised_days', revised_days, revised_days = 0 FROM s
UNION ALL SELECT 'short_tickers', short_tickers, short_tickers = 0 FROM s
UNION ALL SELECT 'min_date', min_date, true FROM s
UNION ALL SELECT 'max_date', max_date, true FROM s

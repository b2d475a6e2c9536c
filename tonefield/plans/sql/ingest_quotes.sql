-- Latest revision per ticker and day, kept only when its close is valid.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY as_of DESC) AS rn FROM quotes
)
SELECT ticker, trade_date, open, high, low, close, volume, as_of
FROM r WHERE rn = 1 AND close IS NOT NULL AND close > 0

WITH {clean_trades}
SELECT cik, CAST(year(trade_date) AS VARCHAR) || '-Q' || CAST(quarter(trade_date) AS VARCHAR) AS quarter,
       count(*) AS n_trades, sum(value) AS dollar_value,
       count(*) >= 3 OR coalesce(sum(value), 0) >= 50000 AS passes
FROM om GROUP BY 1, 2

WITH {clean_trades}
SELECT a.trade_id, count(DISTINCT b.insider_id) AS n_insiders_window,
       count(DISTINCT b.insider_id) >= 2 AS clustered
FROM om a JOIN om b ON a.cik = b.cik AND a.direction = b.direction
  AND b.trade_date BETWEEN a.trade_date - 6 AND a.trade_date + 6
GROUP BY a.trade_id

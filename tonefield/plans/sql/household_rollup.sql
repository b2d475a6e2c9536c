WITH {clean_trades}
SELECT cik, household, count(DISTINCT insider_id) AS n_insiders, count(*) AS n_trades,
       sum(CASE WHEN direction = 'buy' THEN value ELSE 0 END) AS buy_value,
       sum(CASE WHEN direction = 'sell' THEN value ELSE 0 END) AS sell_value,
       sum(CASE WHEN direction = 'buy' THEN value ELSE 0 END) - sum(CASE WHEN direction = 'sell' THEN value ELSE 0 END) AS net_value
FROM om GROUP BY cik, household

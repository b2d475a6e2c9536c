WITH {clean_trades}
, mo AS (
  SELECT insider_id, date_trunc('month', trade_date)::DATE AS month, sum(shares) AS planned_shares
  FROM trades WHERE planned_trade AND class = 'open_market' GROUP BY 1, 2
), b AS (
  SELECT a.insider_id, a.month, a.planned_shares,
    (SELECT sum(c.planned_shares) FROM mo c WHERE c.insider_id = a.insider_id
       AND c.month >= a.month - INTERVAL 6 MONTH AND c.month < a.month) AS prior_six,
    EXISTS (SELECT 1 FROM mo c WHERE c.insider_id = a.insider_id AND c.month < a.month) AS has_earlier
  FROM mo a
)
SELECT insider_id, month, planned_shares,
       CASE WHEN has_earlier THEN coalesce(prior_six, 0) / 6 END AS baseline,
       planned_shares - CASE WHEN has_earlier THEN coalesce(prior_six, 0) / 6 END AS deviation,
       CASE WHEN month >= DATE '2023-04-01' THEN 'post' ELSE 'pre' END AS regime
FROM b

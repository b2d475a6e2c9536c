WITH {clean_trades}
, ym AS (SELECT DISTINCT insider_id, year(trade_date) AS y, month(trade_date) AS m FROM om)
SELECT t.trade_id, t.insider_id,
  CASE
    WHEN (SELECT count(*) FROM ym WHERE ym.insider_id = t.insider_id AND ym.m = month(t.trade_date)
          AND ym.y BETWEEN year(t.trade_date) - 5 AND year(t.trade_date) - 1) >= 3 THEN 'routine'
    WHEN (SELECT count(DISTINCT ym.y) FROM ym WHERE ym.insider_id = t.insider_id
          AND ym.y < year(t.trade_date)) >= 3 THEN 'opportunistic'
    ELSE 'unclassified' END AS trade_class
FROM om t

WITH {clean_trades}
, f AS (
  SELECT t.trade_id,
    EXISTS (SELECT 1 FROM corp_events e WHERE e.cik = t.cik AND e.event_type = 'merger_announcement'
            AND e.event_date > t.trade_date AND e.event_date <= t.trade_date + 30) AS m,
    EXISTS (SELECT 1 FROM corp_events e WHERE e.cik = t.cik AND e.event_type = 'retirement_notice'
            AND e.event_date <= t.trade_date AND e.event_date >= t.trade_date - 365) AS r
  FROM om t
)
SELECT trade_id, m OR r AS excluded,
       CASE WHEN m THEN 'merger_window' WHEN r THEN 'retirement_window' ELSE 'none' END AS reason
FROM f

WITH {clean_trades}
SELECT t.trade_id,
  EXISTS (SELECT 1 FROM corp_events e WHERE e.cik = t.cik AND e.event_type = 'equity_vest'
          AND abs(e.event_date - t.trade_date) <= 5) AS near_vest,
  EXISTS (SELECT 1 FROM corp_events e WHERE e.cik = t.cik AND e.event_type = 'option_expiry'
          AND abs(e.event_date - t.trade_date) <= 5) AS near_expiry,
  coalesce((SELECT bool_or(abs(t.trade_date - last_day(make_date(CAST(year(t.trade_date) + dy AS BIGINT),
                                     CAST(f.fiscal_year_end_month AS BIGINT), 1))) <= 5)
            FROM firms f, (VALUES (-1), (0), (1)) v(dy)
            WHERE f.cik = t.cik AND f.fiscal_year_end_month IS NOT NULL), false) AS near_fye
FROM om t

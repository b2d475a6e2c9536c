-- Weekly role-weighted net buying of each insider, and its z-score in the insider's history.
WITH {clean_trades}
, used AS (
  SELECT t.* FROM om t WHERE NOT EXISTS (
    SELECT 1 FROM corp_events e WHERE e.cik = t.cik AND (
      (e.event_type = 'merger_announcement' AND e.event_date > t.trade_date AND e.event_date <= t.trade_date + 30)
      OR (e.event_type = 'retirement_notice' AND e.event_date <= t.trade_date AND e.event_date >= t.trade_date - 365)))
), clustered AS (
  SELECT a.trade_id, count(DISTINCT b.insider_id) >= 2 AS clustered
  FROM om a JOIN om b ON a.cik = b.cik AND a.direction = b.direction
    AND b.trade_date BETWEEN a.trade_date - 6 AND a.trade_date + 6
  GROUP BY a.trade_id
), weeks AS (
  SELECT insider_id, CAST(trade_date - CAST((isodow(trade_date) + 5) % 7 AS INTEGER) AS DATE) AS week_start, min(cik) AS cik,
    sum(CASE role WHEN 'CFO' THEN 1.0 WHEN 'CEO' THEN 0.85 WHEN 'COO' THEN 0.7 WHEN 'General_Counsel' THEN 0.6
             WHEN 'Officer' THEN 0.55 WHEN 'Director' THEN 0.4 WHEN '10pct_owner' THEN 0.15 WHEN 'Other' THEN 0.4 END::DOUBLE
        * CASE WHEN clustered THEN 1.5 ELSE 1 END * CASE direction WHEN 'buy' THEN value ELSE -value END) AS raw
  FROM used JOIN clustered USING (trade_id) GROUP BY ALL
)
SELECT *, (raw - avg(raw) OVER w) / nullif(CASE WHEN count(*) OVER w > 1 THEN stddev_samp(raw) OVER w END, 0) AS do_z
FROM weeks WINDOW w AS (PARTITION BY insider_id)

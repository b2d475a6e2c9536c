d AS (
  SELECT trade_id, any_value(COLUMNS(* EXCLUDE (trade_id))) FROM insider_trades GROUP BY trade_id
), c AS (
  SELECT *,
    CASE tx_code WHEN 'P' THEN 'open_market' WHEN 'S' THEN 'open_market' WHEN 'A' THEN 'suppressed'
      WHEN 'F' THEN 'suppressed' WHEN 'M' THEN 'exercise' WHEN 'G' THEN 'gift' WHEN 'D' THEN 'other'
      WHEN 'J' THEN 'other' END AS class,
    CASE tx_code WHEN 'P' THEN 'buy' WHEN 'S' THEN 'sell' ELSE 'none' END AS direction
  FROM d
), trades AS (
  SELECT trade_id, cik, insider_id, coalesce(household_id, insider_id) AS household, role, tx_code, class,
         direction, trade_date, filed_at, shares, price, shares * price AS value,
         (filed_at AT TIME ZONE 'UTC')::DATE - trade_date > 2 AS late, planned_trade, shares_owned_after
  FROM c WHERE NOT (class IS NOT DISTINCT FROM 'open_market' AND (price IS NULL OR price <= 0))
), om AS (SELECT * FROM trades WHERE class = 'open_market')

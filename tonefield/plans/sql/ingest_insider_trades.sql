WITH {clean_trades}
SELECT trade_id, cik, insider_id, household, role, tx_code, class, direction, trade_date, filed_at,
       shares, price, value, late, planned_trade
FROM trades

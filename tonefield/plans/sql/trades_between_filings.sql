WITH {kept_filings},
{clean_trades}
SELECT p.filing_id, count(t.trade_id) AS n_trades, count(DISTINCT t.insider_id) AS n_insiders,
       coalesce(sum(CASE WHEN t.tx_code = 'P' THEN t.shares WHEN t.tx_code = 'S' THEN -t.shares ELSE 0 END), 0)
         AS net_shares
FROM pairs p LEFT JOIN trades t ON t.cik = p.cik AND t.trade_date > p.prior_date AND t.trade_date <= p.cur_date
GROUP BY p.filing_id

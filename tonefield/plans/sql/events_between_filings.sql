WITH {kept_filings}
SELECT p.filing_id, coalesce(e.item_code, 'none') AS item_code, count(*) AS n
FROM pairs p JOIN corp_events e ON e.cik = p.cik AND e.event_date > p.prior_date AND e.event_date <= p.cur_date
GROUP BY 1, 2

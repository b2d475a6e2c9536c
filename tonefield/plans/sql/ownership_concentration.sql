WITH {clean_trades}
, latest AS (
  SELECT cik, insider_id, arg_max(shares_owned_after, (filed_at, trade_id)) AS position
  FROM trades GROUP BY cik, insider_id
), pos AS (SELECT * FROM latest WHERE position > 0)
SELECT cik, count(*) AS n_insiders, sum(position) AS total,
       sum((position / t.total) * (position / t.total)) AS hhi
FROM pos JOIN (SELECT cik AS c, sum(position) AS total FROM pos GROUP BY cik) t ON pos.cik = t.c
GROUP BY cik

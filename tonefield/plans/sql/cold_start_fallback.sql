-- Short panel histories fall back to the sector mean of the say signal.
WITH per AS (
  SELECT p.entity_id, count(*) AS T, avg(s) AS own_mean, sum(s) AS ssum, count(s) AS sn,
         coalesce(any_value(f.sector), 'unknown') AS sector
  FROM entity_panel p LEFT JOIN firms f ON f.cik = p.entity_id GROUP BY p.entity_id
), sec AS (
  SELECT sector, sum(ssum) / sum(sn) AS sector_mean FROM per WHERE T >= 18 GROUP BY sector
)
SELECT entity_id, CAST(T AS INTEGER) AS T, own_mean, T < 18 AS fallback,
       CASE WHEN T < 18 THEN sec.sector_mean ELSE own_mean END AS used_mean
FROM per LEFT JOIN sec USING (sector)

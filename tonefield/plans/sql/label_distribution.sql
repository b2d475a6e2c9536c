-- Labelled documents per class among the rows kept by the headline ingest.
-- A clean text is empty exactly when the sentence is only white space.
WITH d AS (
  SELECT doc_id, any_value(sentence) AS sentence, any_value(label) AS label FROM headlines GROUP BY doc_id
), k AS (
  SELECT CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'neutral' WHEN 2 THEN 'positive' END AS true_label
  FROM d
  WHERE sentence IS NOT NULL AND (label IS NULL OR label IN (0, 1, 2))
    AND NOT regexp_full_match(sentence, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
)
SELECT true_label, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM k WHERE true_label IS NOT NULL GROUP BY true_label

-- Loader rules over the raw headline feed, one row per rule.
WITH s AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE sentence IS NULL) AS null_sentence,
         count(*) FILTER (WHERE label IS NULL) AS null_label,
         count(*) FILTER (WHERE sentence IS NULL OR regexp_full_match(sentence,
           '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS empty_text,
         count(DISTINCT label) FILTER (WHERE label NOT IN (0, 1, 2)) AS label_domain,
         least(count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1),
               count(*) FILTER (WHERE label = 2)) AS min_class_rows
  FROM headlines
), r AS (
  SELECT count(*) AS repeated_doc_id FROM (SELECT doc_id FROM headlines GROUP BY doc_id HAVING count(*) > 1)
)
SELECT 'row_count' AS rule, row_count::DOUBLE AS observed, row_count >= 200 AS passed FROM s
UNION ALL SELECT 'null_sentence', null_sentence, null_sentence = 0 FROM s
UNION ALL SELECT 'null_label', null_label, null_label = 0 FROM s
UNION ALL SELECT 'empty_text', empty_text, empty_text = 0 FROM s
UNION ALL SELECT 'label_domain', label_domain, label_domain = 0 AND min_class_rows > 0 FROM s
UNION ALL SELECT 'min_class_rows', min_class_rows, min_class_rows >= 100 FROM s
UNION ALL SELECT 'repeated_doc_id', repeated_doc_id, repeated_doc_id = 0 FROM r

f AS (
  SELECT filing_id, any_value(cik) AS cik, any_value(fiscal_year) AS fiscal_year,
         any_value(fiscal_quarter) AS fiscal_quarter, any_value(filed_at) AS filed_at
  FROM filing_sections GROUP BY filing_id
), keep AS (
  SELECT arg_max(filing_id, (filed_at, filing_id)) AS filing_id FROM f GROUP BY cik, fiscal_year, fiscal_quarter
), sec AS (
  SELECT s.* FROM filing_sections s JOIN keep USING (filing_id)
  WHERE NOT regexp_full_match(regexp_replace(s.body, '<[^>]*>', ' ', 'g'),
        '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
), kept AS (
  SELECT filing_id, any_value(cik) AS cik, any_value(fiscal_year) AS fiscal_year,
         any_value(fiscal_quarter) AS fiscal_quarter, any_value(filed_at) AS filed_at
  FROM sec GROUP BY filing_id
), pairs AS (
  SELECT c.filing_id, p.filing_id AS prior_filing_id, c.cik, c.fiscal_year, c.fiscal_quarter,
         CAST((c.filed_at AT TIME ZONE 'UTC')::DATE - (p.filed_at AT TIME ZONE 'UTC')::DATE AS INTEGER) AS days_between,
         (c.filed_at AT TIME ZONE 'UTC')::DATE AS cur_date, (p.filed_at AT TIME ZONE 'UTC')::DATE AS prior_date
  FROM kept c JOIN kept p ON p.cik = c.cik AND p.fiscal_quarter = c.fiscal_quarter AND p.fiscal_year = c.fiscal_year - 1
)

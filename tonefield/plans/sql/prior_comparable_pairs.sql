WITH {kept_filings}
SELECT filing_id, prior_filing_id, cik, fiscal_year, fiscal_quarter, days_between FROM pairs

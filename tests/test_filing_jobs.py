"""Whole filing jobs on small tables built by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tonefield.plans import filing_jobs
from tonefield.sources import schemas

JOBS = ["factor_alpha", "trades_between_filings", "lagged_news_regression"]
# Made-up sentences; each filing leaves out another one, so texts differ between years.
SENTENCES = ["Revenue grew in the résumé year.", "Costs may fall.", "Claims were settled quickly.",
             "Margins improved again.", "We expect new orders.", "Plants closed in Zürich."]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    firms, headlines, quotes, sections, trades = [], [], [], [], []
    for cik in range(3):
        ticker = f"T{cik}"
        firms.append((cik, ticker, f"Firm {cik}", "technology", "mid", 12, dt.date(2015, 1, 1)))
        for k in range(600):
            day = dt.date(2021, 1, 1) + dt.timedelta(days=k)
            price = 50.0 + (k * (cik + 2)) % 17
            quotes.append((ticker, day, price, price, price, price, 100, dt.datetime(2023, 1, 1)))
        for year in (2020, 2021):
            filing, filed = 10 * cik + year, dt.datetime(year + 1, 2, 1 + cik)
            body = " ".join(s for i, s in enumerate(SENTENCES) if i != (cik + year) % 6)
            sections.append((filing, filing, cik, "10-K", year, 4, dt.date(year, 12, 31), filed, None, "mdna", f"<p>{body}</p>"))
            trades.append((filing, cik, cik, None, "Director", "P", dt.date(year, 6, 1), dt.datetime(year, 6, 2), 10.0, 5.0, 10.0, False))
            for week in range(9):
                at = filed + dt.timedelta(days=7 * week)
                headlines.append((100 * filing + week, ticker, at, at, "wire", "en", f"Profit rose in week {week}", 1))
    folder = str(tmp_path_factory.mktemp("tables"))
    lexicon = [("profit", "valence", 1.5, None), ("profit", "category", None, "positive"), ("may", "category", None, "weak_modal")]
    for name, rows in {"firms": firms, "headlines": headlines, "quotes": quotes, "filing_sections": sections,
                       "insider_trades": trades, "lexicon": lexicon}.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_without_python_workers(spark, root, monkeypatch, job):
    # No Python worker can start from here on, so memory for texts can't grow there.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert getattr(filing_jobs, job)(spark, root).collect()

"""Drift sorts and their null tests against a direct computation on whole tables."""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tonefield.operators import drift as dr
from tonefield.plans import filing_jobs, inputs
from tonefield.sources.tables import read_raw

WEIGHTS = {"mdna": 1.0, "risk_factors": 0.8, "legal": 0.6, "business": 0.4}


def tiles(rows, n):
    """Tile of each row of a sorted list; lower tiles take the rows left over."""
    size, larger = divmod(len(rows), n)
    return [t + 1 for t in range(n) for _ in range(size + (t < larger))]


class Direct:
    """Drift and returns in plain Python, from the kept sections and clean prices."""

    def __init__(self, spark, root):
        d = dr.DriftInputs(read_raw(spark, root, "filing_sections"))
        self.filings = {r.filing_id: r for r in d.filings.collect()}
        self.prior = {r.filing_id: r.prior_filing_id for r in d.pairs.collect()}
        self.size = {r.filing_id: r.log_size for r in dr.readability(d).collect()}
        self.terms = {(r.filing_id, r.section): Counter(r.tokens) for r in d.tokens.collect()}
        df = Counter(term for counts in self.terms.values() for term in counts)
        n = len(self.terms)
        self.idf = {t: math.log((1 + n) / (1 + c)) + 1 for t, c in df.items() if 5 <= c <= 0.95 * n}
        tickers = {r.cik: r.ticker for r in inputs.ticker_to_cik(spark, root).collect()}
        closes = defaultdict(list)
        for r in sorted(inputs.prices(spark, root).collect(), key=lambda r: r.trade_date):
            closes[r.ticker].append((r.trade_date, r.close))
        self.closes = {cik: closes[ticker] for cik, ticker in tickers.items()}

    def drift(self, a, b):
        a, b = ({t: (1 + math.log(c)) * self.idf[t] for t, c in self.terms[k].items() if t in self.idf} for k in (a, b))
        norm = math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        return min(max(1 - sum(v * b.get(t, 0) for t, v in a.items()) / norm, 0), 1) if norm else None

    def weighted(self, prior):
        out = {}
        for f, p in prior.items():
            found = [(w, x) for s, w in WEIGHTS.items() if (f, s) in self.terms and (p, s) in self.terms
                     and (x := self.drift((f, s), (p, s))) is not None]
            if found:
                out[f] = sum(w * x for w, x in found) / sum(w for w, _ in found)
        return out

    def forward(self, f, shift):
        series = self.closes.get(self.filings[f].cik, [])
        at = bisect_right([day for day, _ in series], self.filings[f].filed_at.date() + timedelta(days=shift))
        return series[at + 63][1] / series[at][1] - 1 if at + 63 < len(series) else None

    def spreads(self, drift, shift=0):
        quarters, out = defaultdict(list), {}
        for f, x in drift.items():
            filed = self.filings[f].filed_at
            quarters[f"{filed.year}-Q{(filed.month + 2) // 3}"].append((x, f))
        for quarter, rows in quarters.items():
            returns = defaultdict(list)
            for tile, (_, f) in zip(tiles(rows, 5), sorted(rows)):
                returns[tile].append(self.forward(f, shift))
            ends = [[r for r in returns[t] if r is not None] for t in (5, 1)]
            if all(ends):
                out[quarter] = np.mean(ends[0]) - np.mean(ends[1])
        return out

    def null_tests(self):
        actual = self.weighted(self.prior)
        by_company, by_year = defaultdict(list), defaultdict(list)
        for f, r in self.filings.items():
            by_company[r.cik].append((hashlib.md5(str(f).encode()).hexdigest(), f))
        shuffled = {b: a for rows in by_company.values() for (_, a), (_, b) in zip(sorted(rows), sorted(rows)[1:])}
        mismatched = {f: x for f, p in self.prior.items() if (f, "mdna") in self.terms and (p, "risk_factors") in self.terms
                      and (x := self.drift((f, "mdna"), (p, "risk_factors"))) is not None}
        unchanged = {}
        for f, x in actual.items():
            a, b = (set(self.terms.get((k, "mdna"), ())) for k in (f, self.prior[f]))
            if a and b and len(a & b) >= 0.9 * len(a | b):
                unchanged[f] = x
        for f in actual:
            by_year[self.filings[f].fiscal_year].append((self.size[f], f))
        adjusted = {}
        for rows in by_year.values():
            deciles = defaultdict(list)
            for tile, (_, f) in zip(tiles(rows, 10), sorted(rows)):
                deciles[tile].append(f)
            adjusted |= {f: actual[f] - np.mean([actual[g] for g in own]) for own in deciles.values() for f in own}
        return {"actual": self.spreads(actual), "returns_earlier": self.spreads(actual, -365),
                "returns_later": self.spreads(actual, 365), "order_shuffle": self.spreads(self.weighted(shuffled)),
                "section_mismatch": self.spreads(mismatched), "unchanged_text": self.spreads(unchanged),
                "length_adjusted": self.spreads(adjusted)}


@pytest.fixture(scope="module")
def direct(spark, data_dir):
    return Direct(spark, f"{data_dir}/sf0.1").null_tests()


def test_quintile_returns(spark, data_dir, direct):
    found = filing_jobs.drift_quintile_returns(spark, f"{data_dir}/sf0.1").where("quintile = 0 and mean_return is not null")
    assert {r.quarter: r.mean_return for r in found.collect()} == pytest.approx(direct["actual"])


def test_null_tests(spark, data_dir, tmp_path, direct):
    found = {r.test: r for r in filing_jobs.drift_null_tests(spark, f"{data_dir}/sf0.1", str(tmp_path)).collect()}
    run, = (tmp_path / "runs").iterdir()
    stored = defaultdict(dict)
    for r in spark.read.parquet(str(run)).collect():
        stored[r.test][r.quarter] = r.spread
    assert set(found) == set(direct)
    for name, spreads in direct.items():
        assert stored[name] == pytest.approx(spreads), name
        values = np.array(list(spreads.values()))
        assert len(values) > 2 and found[name].n_quarters == len(values)
        assert found[name].mean_spread == pytest.approx(values.mean())
        assert found[name].t_stat == pytest.approx(values.mean() / values.std(ddof=1) * math.sqrt(len(values)))


def test_null_tests_without_prices_have_all_rows(spark, tiny, tmp_path):
    for name in ("filing_sections", "firms", "quotes"):
        table = read_raw(spark, tiny, name)
        (table.limit(0) if name == "quotes" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = filing_jobs.drift_null_tests(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert len(found) == 7 and {tuple(r)[1:] for r in found} == {(0, None, None)}

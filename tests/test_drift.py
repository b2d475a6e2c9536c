"""Filing drift measures on small filings built by the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_of
from tonefield.operators import drift
from tonefield.sources import schemas


def _filing(sid, fid, year, section, body, filed):
    return (sid, fid, 7, "10-K", year, 4, dt.date(year, 12, 31), filed, None, section, body)


@pytest.fixture(scope="module")
def inputs(spark):
    base = "revenue grew strongly in the year while costs fell and margins improved"
    rows = [
        _filing(1, 10, 2020, "mdna", base, dt.datetime(2021, 2, 1)),
        _filing(2, 20, 2021, "mdna", base, dt.datetime(2022, 2, 1)),
        _filing(3, 10, 2020, "legal", "claims were settled settled quickly", dt.datetime(2021, 2, 1)),
        _filing(4, 20, 2021, "legal", "new claims were filed against us", dt.datetime(2022, 2, 1)),
        _filing(5, 20, 2021, "exhibits", "<p></p>", dt.datetime(2022, 2, 1)),
    ]
    # Filler filings of other companies give the vocabulary enough documents.
    for k in range(8):
        rows.append((100 + k, 1000 + k, 50 + k, "10-K", 2021, 4, dt.date(2021, 12, 31),
                     dt.datetime(2022, 3, 1), None, "mdna", base + f" filler{k} claims were"))
    return drift.DriftInputs(spark.createDataFrame(rows, schemas.FILING_SECTIONS))


def test_identical_sections_have_zero_drift(inputs):
    d = {r.section: r for r in drift.tfidf_drift(inputs).collect()}
    assert d["mdna"].drift == 0.0
    c = {r.section: r for r in drift.count_measures(inputs).collect()}
    assert c["mdna"].count_drift == 0.0 and c["mdna"].jaccard == 1.0 and c["mdna"].change_ratio == 1.0


def test_count_measures_match_hand_counts(inputs):
    c = {r.section: r for r in drift.count_measures(inputs).collect()}["legal"]
    cur = "new claims were filed against us".split()
    prior = "claims were settled settled quickly".split()
    both, either = set(cur) & set(prior), set(cur) | set(prior)
    assert c.jaccard == pytest.approx(len(both) / len(either))
    assert c.added == 4 and c.deleted == 3
    assert c.change_ratio == pytest.approx(1 - 7 / (len(cur) + len(prior)))
    keys = set(cur) | set(prior)
    mins = sum(min(cur.count(k), prior.count(k)) for k in keys)
    maxs = sum(max(cur.count(k), prior.count(k)) for k in keys)
    assert c.weighted_jaccard == pytest.approx(mins / maxs)


def test_minhash_close_to_exact(inputs):
    est = {r.section: r.est_jaccard for r in drift.minhash_drift(inputs).collect()}
    exact = {r.section: r.jaccard for r in drift.count_measures(inputs).collect()}
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.15


def test_weighted_drift_skips_zero_weight(inputs):
    w = drift.section_weighted_drift(drift.tfidf_drift(inputs)).where(F.col("filing_id") == 20).first()
    assert w.n_sections == 2


def test_embedding_drift_one_row_per_pair(inputs):
    rows = drift.embedding_drift(inputs, vector_size=8, min_count=1, seed=1).collect()
    assert [(r.filing_id, r.prior_filing_id) for r in rows] == [(20, 10)]
    # The management discussion is unchanged but the legal section differs.
    assert 0.0 < rows[0].embedding_drift <= 2.0


def test_embedding_drift_zero_for_identical_filings(spark):
    body = "demand for our products rose while supply costs eased across all regions"
    rows = [_filing(1, 10, 2020, "mdna", body, dt.datetime(2021, 2, 1)),
            _filing(2, 20, 2021, "mdna", body, dt.datetime(2022, 2, 1)),
            _filing(3, 10, 2020, "legal", "no claims were pending", dt.datetime(2021, 2, 1)),
            _filing(4, 20, 2021, "legal", "no claims were pending", dt.datetime(2022, 2, 1))]
    d = drift.DriftInputs(spark.createDataFrame(rows, schemas.FILING_SECTIONS))
    (row,) = drift.embedding_drift(d, vector_size=8, min_count=1, seed=3).collect()
    assert row.embedding_drift == pytest.approx(0.0, abs=1e-9)


@pytest.mark.parametrize("measure", [drift.count_measures, drift.tfidf_drift, drift.minhash_drift])
def test_terms_from_small_files_are_not_broadcast(spark, tmp_path, measure):
    rows = [_filing(k, k, 2020 + k, "mdna", "the same words each year", dt.datetime(2021 + k, 2, 1)) for k in range(4)]
    spark.createDataFrame(rows, schemas.FILING_SECTIONS).write.parquet(str(tmp_path / "sections"))
    found = measure(drift.DriftInputs(spark.read.schema(schemas.FILING_SECTIONS).parquet(str(tmp_path / "sections"))))
    plan = plan_of(found)
    assert "SortMergeJoin [cur_section_id" in plan and "SortMergeJoin [prior_section_id" in plan
    assert found.count() == 3

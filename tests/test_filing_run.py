"""The whole filing run against its parts, and embeddings that don't depend on the cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tonefield.operators import drift as dr
from tonefield.sources.tables import read_raw


def test_embeddings_keep_angles_and_do_not_depend_on_partitions(spark, sf001):
    raw = read_raw(spark, sf001, "filing_sections")
    found = []
    for table, partitions in ((raw, "8"), (raw.repartition(13), "3")):
        default = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        d = dr.DriftInputs(table)
        found.append({r.section_id: r.emb for r in dr.section_embeddings(d).collect()})
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert found[0] == found[1] and len(found[0]) > 50

    drift = dr.tfidf_drift(d).where("drift is not null").join(d.section_pairs, ["filing_id", "section"]).toPandas()
    vectors = pd.Series({k: np.array(v) / np.linalg.norm(v) for k, v in found[0].items()})
    angles = [1 - vectors[a] @ vectors[b] for a, b in zip(drift.cur_section_id, drift.prior_section_id)]
    assert np.abs(np.array(angles) - drift.drift).mean() < 0.05 and np.corrcoef(angles, drift.drift)[0, 1] > 0.8

"""The corpus pipeline on a small table folder and on an odd one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_fill_the_shards(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    shards = corpus_pipeline.run(spark, root)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    sizes = [row["count"] for row in shards.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) > 0.3 * docs.count()
    assert shards.join(docs, "doc_id", "left_semi").count() + shards.where("doc_id is null").count() == shards.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_contaminated])
def test_rows_without_an_id_are_rejected_like_others(spark, tiny, stage):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    found = stage(spark, docs.unionByName(nameless), tiny).select("doc_id", "text").collect()
    with_id, without = ({r.text for r in found if (r.doc_id is None) == missing} for missing in (False, True))
    assert 0 < len(with_id) < docs.count()
    # Here every row without an id is a copy of one that has an id.
    assert without == (set() if stage is corpus_pipeline.drop_copies else with_id)

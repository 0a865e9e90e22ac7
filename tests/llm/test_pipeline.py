"""The corpus pipeline over the small test tables."""
from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_some_documents_and_their_columns(spark, small_dir, scratch_dir):
    tokens = corpus_pipeline.run(spark, small_dir, scratch_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert kept.columns == docs.columns and 0 < kept.count() <= before
        before = kept.count()
    assert tokens.count() == before and tokens.where("not round_trip").count() == 0

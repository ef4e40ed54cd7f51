"""The pipeline over the smallest tables, stage by stage."""

from __future__ import annotations

from conftest import data_dir

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage_table(stage(spark, docs, tables), f"test-{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text rlike '@[a-z0-9]+[.]'").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert tokens.count() == before and tokens.where("4 * n_tokens != octet_length(ids)").count() == 0

"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import os

import corpus_pipeline


def test_all_stages(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == [*(c for c in documents.columns if c != "text"), "token_ids"]
    found = [r.doc_id for r in tokens.collect()]
    assert len(found) == len(set(found)) > documents.count() / 10
    assert tokens.where("n_chars > 0 and size(token_ids) = 0").count() == 0

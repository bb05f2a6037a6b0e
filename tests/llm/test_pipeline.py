"""The corpus pipeline over the small tables: what goes, what stays, and in which form."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.run(spark, tables)
    assert kept.columns == ["doc_id", "n_tokens", "ids"]
    assert 0.5 * documents.count() < kept.count() < documents.count()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0

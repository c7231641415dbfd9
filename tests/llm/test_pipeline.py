"""All stages in a row over a small corpus."""

import os

import pytest


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_stages_keep_clean_documents_and_their_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns[: len(docs.columns)] == docs.columns
    kept = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(set(kept)) == len(kept) and set(kept) <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept) > docs.count() / 2

import os

import pytest

import corpus_pipeline
from recordflow.session import fresh_path
from recordflow.sources.tables import store

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_stages_keep_columns_and_rows_once_on_odd_tables(spark, odd_dir, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, store(stage(spark, docs, odd_dir), fresh_path(spark, "stage"))
        if stage is not corpus_pipeline.pack:
            assert docs.columns == odd_docs.columns and 0 < docs.count() <= before.count()
        if name == "SimHash near-dedup":
            ids = docs.where("doc_id is not null").select("doc_id")
            assert ids.count() == ids.distinct().count()
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark, odd_dir, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), odd_dir).count() == 0

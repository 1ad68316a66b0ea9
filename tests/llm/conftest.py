import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from texts; other columns are there to get in the way."""
    def build(texts, ids=None, source="s"):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, "en", source, -1, "x") for i, t in zip(ids, texts)],
            "doc_id long, text string, lang string, source string, n_chars long, bits string")
    return build

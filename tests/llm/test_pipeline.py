"""The corpus pipeline on a small table set."""

from __future__ import annotations

import os

import corpus_pipeline
from tierscope.llm.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = result.checkpoint()
        counts.append(docs.count())
    assert counts[0] >= counts[1] == counts[2] <= counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[2]

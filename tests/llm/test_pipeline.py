from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


@pytest.mark.parametrize("odd", [False, True])
def test_stages_in_order(spark, sf001, odd_docs, odd):
    docs = odd_docs if odd else spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.schema.names, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.schema.names == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert coded.count() == before
    assert sorted(bytes(r.decoded).decode() for r in coded.collect()) == sorted(r.text or "" for r in docs.collect())


def test_whole_run(spark, sf001):
    row = corpus_pipeline.run(spark, sf001).first()
    assert row.n_tokens == len(np.frombuffer(bytes(row.ids), "<u4")) > 0

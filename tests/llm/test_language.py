from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabular_prep.llm import language, queries
from tests.llm.conftest import make_docs


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    assert len(rows) == len(labels)
    held = [r for r in rows if r.held_out and labels[r.doc_id]]
    assert len(held) > 100 and np.mean([r.lang_pred == labels[r.doc_id] for r in held]) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_counts_match_a_plain_count():
    texts = [b"", b"Ab", b"abcabc", "é1x".encode()]
    matrix = language.counts(texts)
    assert matrix.sum(axis=1).tolist() == [1, 3, 7, 5]  # one sequence ends at each byte and at the gap after it
    assert all((row == language.counts([t])[0]).all() for row, t in zip(matrix, texts))  # whatever stands beside it
    assert (language.counts([b"abc"]) == language.counts([b"ABC"])).all()


def test_far_texts_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    strange = make_docs(spark, ["zzqx kkwv jjqx zzwk vvxq", "123 !!", None, ""])
    found = language.predict(strange, F.col("text"), language.fit(docs))
    rows = [r[0] for r in strange.orderBy("doc_id").select(found).collect()]
    assert rows[0].rejected and rows[0].lang != "und"
    assert [(r.lang, r.score) for r in rows[1:]] == [("und", 0.0)] * 3


def test_copies_do_not_crowd_out_a_language(spark, texts):
    some = [t for t in texts.values() if t][:40]
    many = make_docs(spark, some, "en").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    few = make_docs(spark, ["zzqx kkwv jjqx", "zzwk vvxq kkwv"], "xx")
    model = language.fit(many.drop("copy").union(few), sample=10)
    assert {model.names[i] for i in model.language} == {"en", "xx"}


def test_odd_rows(odd_docs, no_docs):
    assert language.identify(odd_docs, odd_docs).count() == odd_docs.count()
    assert {r.lang for r in language.identify(odd_docs, no_docs).collect()} == {"und"}
    assert language.identify(no_docs, odd_docs).count() == 0


def test_every_text_against_every_centroid(spark, sf001):
    """Counts, weights and cosines worked out text by text, in plain Python."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 7 = 0 AND lang IS NOT NULL AND text IS NOT NULL")
    model = language.fit(docs)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}

    def bins(text):
        plain = "".join(c.lower() if c.isascii() and c.isalpha() else c if not c.isascii() else " " for c in text).encode()
        plain = b" " + plain + b"  "
        codes = (int.from_bytes(plain[i : i + 3], "little") for i in range(len(plain) - 2))
        return Counter((code * 0x9E3779B1 % 2**32) >> 20 for code in codes)

    found = {doc_id: bins(text) for doc_id, text in texts.items()}
    holders = Counter(b for own in found.values() for b in own)
    weights = [math.log((1 + len(texts)) / (1 + holders[b])) for b in range(language.BINS)]
    assert np.allclose(model.weights, weights, atol=1e-5)
    rows = docs.select("doc_id", language.predict(docs, F.col("text"), model).alias("found")).select("doc_id", "found.*").collect()
    for r in rows:
        if r.lang == "und":
            continue
        vector = {b: math.log1p(n) * weights[b] for b, n in found[r.doc_id].items()}
        length = math.sqrt(sum(v * v for v in vector.values()))
        cosines = [sum(v * centre[b] for b, v in vector.items()) / length for centre in model.centres]
        assert abs(r.score - max(cosines)) < 1e-3
        assert max(c for c, i in zip(cosines, model.language) if model.names[i] == r.lang) > max(cosines) - 1e-4

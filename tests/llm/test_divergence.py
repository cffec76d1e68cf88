from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tabular_prep.llm import divergence, queries
from tests.compare import assert_same

COLUMNS = "doc_id long, text string, lang string, source string, term string, n long, counts string, whole long"


def compare_with_sql(spark, rows):
    docs = spark.createDataFrame([(i, *r, None, None, None, None) for i, r in enumerate(rows)], COLUMNS)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang", "source").toArrow())
    assert_same(divergence.audit_sources(docs), con, queries.SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same(queries.source_divergence(spark, folder), con, queries.SOURCE_DIVERGENCE_SQL)


def test_odd_rows_match_sql(spark):
    rows = [
        ("Red red blue", "en", "a"), ("red green É", "en", "b"), ("RED blue", "en", "b"), ("blue_blue1é", "en", None),
        (None, "en", "silent"), ("", None, None), ("lone", None, "x"), ("word " * 20_000, "fr", "s"), ("Word", "fr", "s"),
        ("word mot", "fr", "t"), ("word mot", "fr", "t"), ("12 34", "de", "only"), ("a" * 20_000, "de", "other"),
    ]
    compare_with_sql(spark, rows)


def test_more_than_the_top_terms_and_ties(spark):
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqé"]
    rows = [(" ".join(words[i % 7 :]), "en", f"s{i % 3}") for i in range(12)] + [("zz", "en", "s9")]
    compare_with_sql(spark, rows)


def test_probabilities_of_very_large_counts():
    rng = np.random.default_rng(2)
    counts, whole = rng.integers(0, 10**15, 1_000), 10**15 + 17
    assert divergence._smoothed(counts, whole).tolist() == [1 + 10**9 * (int(c) + 1) // whole for c in counts]


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0

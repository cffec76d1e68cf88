from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, fp string, node string, digest string"


def make_docs(spark, texts, lang="en"):
    rows = [(i, t, lang, "s", len(t or ""), "a", "b", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with everything that tends to break jobs: nulls in any
    column, empty and very long texts, repeated rows and ids, and columns named
    like the operators' own."""
    story = " ".join(f"w{i % 97}x{i % 89}" for i in range(400))
    rows = [
        (1, None, "en", "s", None, None, None, None, None),
        (2, "", None, None, 0, "a", "b", "c", "d"),
        (3, " \n\t ", "en", None, 4, "a", "b", "c", "d"),
        (4, "word " * 30_000, "en", "s", 150_000, "a", "b", "c", "d"),
        (5, "a" * 20_000 + "é" * 20_000, "fr", "s", 40_000, "a", "b", "c", "d"),
        (6, story, "en", "s", len(story), "a", "b", "c", "d"),
        (6, story, "en", "s", len(story), "a", "b", "c", "d"),
        (7, story, "en", "s", len(story), "a", "b", "c", "d"),
        (None, story, "en", "s", len(story), None, "b", "c", "d"),
        (None, "no id here, mail me at ann@example.com 😀", None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
        (8, "x", "en", "s", 1, "a", "b", "c", "d"),
        (9, "1 2 3 !!!    123456789012", "en", "s", 10, "a", "b", "c", "d"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def texts(spark, sf001):
    """doc_id and text of a few hundred documents."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tabular_prep.llm import fill_in_middle, queries
from tests.compare import assert_same
from tests.llm.conftest import make_docs


def test_skip_list_finds_every_line():
    rng = np.random.default_rng(1)
    for n in (0, 1, 15, 16, 17, 256, 257, 5_000):
        widths = rng.integers(1, 90, n)
        lines = fill_in_middle.SkipList(widths)
        starts = np.append(0, np.cumsum(widths))
        assert [lines.seek(k) for k in range(n + 1)] == starts.tolist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same(queries.middle_filling(spark, folder), con, queries.FILL_IN_MIDDLE_SQL)


def test_parts_and_round_trip_of_odd_texts(spark):
    texts = ["a\nbé\n\n😀", "\n", "\n\n\n", "no line end", "with <S> inside", "<P", "S>\n<", None, "", "é\n" * 5_000 + "<M"] * 8
    docs = make_docs(spark, texts)
    moved = fill_in_middle.fill_in_middle(docs)
    rows = moved.withColumn("text", fill_in_middle.restore(moved.output, moved.form)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.text == text and r.n == len(text.splitlines(keepends=True))
        assert (r.form == "plain") == (text in ("", "with <S> inside"))
        if r.form != "plain":
            head, gap = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars]
            tail = text[r.prefix_chars + r.middle_chars :]
            assert all(part == "" or part.endswith("\n") or text.endswith(part) for part in (head, gap, tail))
            assert r.output == (f"<P>{head}<S>{tail}<M>{gap}" if r.form == "psm" else f"<S>{tail}<P>{head}<M>{gap}")
    assert {"psm", "spm"} < {r.form for r in rows}


def test_share_of_moved_texts_and_markers(spark):
    docs = make_docs(spark, ["one\ntwo\nthree"] * 2_000)
    moved = fill_in_middle.fill_in_middle(docs, percent=30, suffix_first_percent=0, markers=("[a]", "[b]", "[c]")).collect()
    assert 0.25 < sum(r.form == "psm" for r in moved) / 2_000 < 0.35
    assert all(r.form != "spm" and r.output.startswith("[a]") == (r.form == "psm") for r in moved)
    for markers in (("ab", "ba", "c"), ("<a>", "<a>b", "<c>"), ("", "<b>", "<c>"), ("<a>", "<a>", "<c>")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, markers=markers)


def test_odd_rows(odd_docs, no_docs):
    moved = fill_in_middle.fill_in_middle(odd_docs)
    assert moved.count() == odd_docs.count()
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0

from __future__ import annotations

import re

import numpy as np

from tabular_prep.llm import repetition
from tests.llm.conftest import make_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    """The word counts read straight from their definition."""
    text = text or ""
    words = WORD.findall(text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    hit = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(hit),
    )


def test_counts_match_their_definition(spark, sf001, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for r in repetition.judge_repetition(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.repeated_chars <= r.word_chars and not (r.kept and r.base_failed)


def test_longest_prefixes_match_brute_force():
    rng = np.random.default_rng(1)
    for size in (2, 3, 17, 60):
        symbols = rng.integers(0, 3, size)
        want = []
        for i in range(size):
            longest = 0
            for j in range(size):
                n = 0
                while i != j and max(i, j) + n < size and symbols[i + n] == symbols[j + n]:
                    n += 1
                longest = max(longest, n)
            want.append(longest)
        assert repetition.longest_prefixes(symbols).tolist() == want


def test_longest_repeat_and_verdict(spark):
    fresh = [f"w{i}" for i in range(2000)]
    passage = [f"p{i}" for i in range(120)]
    docs = make_docs(spark, [" ".join(fresh), " ".join(fresh + passage + ["x"] + passage), " ".join(fresh + passage)])
    rows = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert [rows[i].longest_repeat for i in range(3)] == [0, 120, 0]
    assert [rows[i].kept for i in range(3)] == [True, False, True]


def test_odd_rows(odd_docs, no_docs):
    assert repetition.judge_repetition(odd_docs).count() == odd_docs.count()
    kept = repetition.keep_varied(odd_docs)
    assert kept.schema == odd_docs.schema
    assert {r.doc_id for r in kept.collect()} == {6, 7, None} and kept.count() == 4
    assert repetition.keep_varied(no_docs).count() == 0

"""All addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tabular_prep.llm import pii, queries
from tests.llm.conftest import make_docs

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they stand, each match checked and dropped if it fails."""
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append((k, *m.span()))
    return spans


ODD = [
    "a@b@c.de x@y.z@q.r.s @no.local a.b+c%d@e-f.gh.ij. é@x.fr",
    "1.2.3.4.5 999.1.1.1 1.2.3.256 001.002.003.004 1..2.3.4 12.34.56.78.",
    "4111 1111 1111 1111 4111-1111-1111-1111-22 4111  1111 41111111111111111",
    "+1 (386) 555-3733. +1-2 +12345678901234567 ++49 30 1234567 +1 234 567 890 1 2",
    "😀 +1 204 555 2971 ann@example.com😀4744476943978051",
    "",
]


def test_known_spans_match_the_patterns(texts):
    for text in [*ODD, *(t or "" for t in texts.values())]:
        assert pii.known_spans(text) == expected(text)


def test_context_reveals_numbers_in_unusual_form(spark):
    seeds = [f"note {i} please call me on +1 (204) 555-{1000 + i} today" for i in range(30)]
    noise = [f"order {10_000_000 + i} has part {20_000_000 + i} in stock" for i in range(30)]
    docs = make_docs(spark, [*seeds, *noise, "then call me on 204 555 7777 again", "from part 204 555 8888 again"])
    rows = {r.doc_id: r for r in pii.find_identifiers(docs).collect()}
    assert [tuple(s) for s in rows[60].spans] == [(3, 16, 28)] and not rows[60].known
    assert all(not rows[i].spans for i in [*range(30, 60), 61])
    assert all(len(rows[i].spans) == 1 for i in range(30))
    cleaned = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert cleaned[60].text == "then call me on <phone> again" and cleaned[60].n_chars == 29
    assert cleaned[61].text == "from part 204 555 8888 again"


def test_a_few_lucky_hits_are_no_evidence(spark):
    docs = make_docs(spark, [f"call me on +1 204 555 100{i}" for i in range(3)] + ["call me on 204 555 7777"])
    assert [len(r.spans) for r in pii.find_identifiers(docs).orderBy("doc_id").collect()] == [1, 1, 1, 0]


def test_spans_written_out(spark):
    docs = make_docs(spark, ["x +1 204 555 2971 and ann@example.com", "none"])
    rows = pii.find_identifiers(docs).orderBy("doc_id").select(pii.written_out(F.col("spans"))).collect()
    assert [r[0] for r in rows] == ["email:22:37,phone:2:17", ""]


def test_odd_rows(odd_docs, no_docs):
    assert pii.find_identifiers(odd_docs).count() == odd_docs.count()
    cleaned = pii.redact(odd_docs)
    assert cleaned.schema.names == odd_docs.schema.names and cleaned.count() == odd_docs.count()
    assert cleaned.where("text LIKE '%<email>%'").count() == 1
    assert cleaned.where("text IS NULL").count() == 2
    assert pii.find_identifiers(no_docs).count() == 0


def test_a_context_with_half_of_its_numbers_in_unusual_form_reveals_them(spark):
    usual = [f"call me on +1 (204) 555-{1000 + i} today" for i in range(40)]
    unusual = [f"call me on 204 555 {2000 + i} today" for i in range(40)]
    noise = [f"order {10_000_000 + i} has part {20_000_000 + i} in stock" for i in range(40)]
    rows = pii.find_identifiers(make_docs(spark, [*usual, *unusual, *noise])).collect()
    assert all([s.kind for s in r.spans] == ([3] if r.doc_id < 80 else []) for r in rows)


def test_the_longest_context_with_evidence_decides(spark):
    phones = [f"call me on +1 (204) 555-{1000 + i} now" for i in range(200)]
    dates = [f"the shop opened on {i % 28 + 1:02}.{i % 12 + 1:02}.{1900 + i % 99} in town" for i in range(300)]
    parts = [f"it runs on 55{i % 10} 20{i % 7}-{1000 + i} only" for i in range(300)]
    loose = [f"call me on 204 555 {3000 + i} now" for i in range(100)]
    rare = [f"w{i} on 204 555 {6000 + i}" for i in range(30)]
    docs = make_docs(spark, [*phones, *loose, *dates, *parts, *rare])
    rows = pii.find_identifiers(docs).collect()
    assert all([s.kind for s in r.spans] == ([3] if r.doc_id < 300 else []) for r in rows)


def test_long_runs_are_judged_whole(spark):
    base = [f"mail me at someone{i}@example.com" for i in range(40)]
    odd = ["mail me at " + "é" * 65 + "@example.com", "mail me at " + "é" * 64 + "@example.com", "mail me at 1" + " 2" * 40 + "@x"]
    rows = pii.find_identifiers(make_docs(spark, [*base, *odd])).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in rows[40:]] == [[], [(0, 11, len(odd[1]))], []]


def test_secrets_and_clashing_columns(spark):
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"  # made up
    docs = make_docs(spark, [f'x\ntoken = "{secret}"\ny', f"API_KEY: {secret}", "the key: internationalisation", "token = 12"])
    docs = docs.withColumnsRenamed({"kept": "_more", "fp": "_digest", "node": "more", "digest": "digest_"})
    rows = pii.redact(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ['x\ntoken = "<secret>"\ny', "API_KEY: <secret>", "the key: internationalisation", "token = 12"]
    assert rows[0]._more == "a" and rows[0].digest_ == "d"


def test_counts_of_each_kind(spark, tmp_path):
    texts = ["x@y.org 1.2.3.4", "5.6.7.8 and 9.9.9.9", "+1 204 555 2971", "4111 1111 1111 1111 a@b.org c@d.org", None]
    make_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(1, 1, 0, 0), (0, 2, 0, 0), (0, 0, 0, 1), (2, 0, 1, 0), (0, 0, 0, 0)]

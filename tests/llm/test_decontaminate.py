from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tabular_prep.llm import decontaminate
from tests.llm.conftest import make_docs


def distances(a: list, b: list) -> list[int]:
    """Edit distance of ``a`` to every beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_edit_distance_matches_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, 14)) for _ in range(2))
        assert decontaminate.edit_distance(a, b) == min(distances(a.tolist(), b.tolist()))


def test_every_verbatim_item_is_found_and_nothing_else(spark, sf001, texts):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    passages = {r.item_id: r.text for r in items.collect()}
    want = {(d, i) for d, t in texts.items() for i, p in passages.items() if p in (t or "")}
    rows = decontaminate.find_leaks(docs, items).collect()
    assert want and {(r.doc_id, r.item_id) for r in rows if r.edits == 0} >= want
    assert {(r.doc_id, r.item_id) for r in rows} - want == set()
    clean = decontaminate.drop_leaks(docs, items)
    assert {r.doc_id for r in clean.select("doc_id").collect()} == set(texts) - {d for d, _ in want}


def test_edited_passages_are_found():
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [random.choices(vocabulary, k=random.randint(15, 60)) for _ in range(150)]
    index = decontaminate.Index([" ".join(x) for x in items])
    docs = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) * 15 // 100):
            at, kind = random.randrange(len(edited)), random.randrange(3)
            edited[at : at + (kind < 2)] = [random.choice(vocabulary)] * (kind > 0)
        docs.append(" ".join(random.choices(vocabulary, k=40) + edited + random.choices(vocabulary, k=40)))
    found = index.search(pa.array(docs)).to_pylist()
    assert sum(any(x["item"] == i for x in f) for i, f in enumerate(found)) >= 0.95 * len(items)
    assert all(x["item"] == i for i, f in enumerate(found) for x in f)


def test_blocks_of_items_give_the_same(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 3000)
    assert sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())) == whole


def test_odd_rows(spark, odd_docs, no_docs):
    odd_items = spark.createDataFrame(
        [(1, None), (2, ""), (3, "too short"), (None, "word " * 12), (4, "Eins, zwei. drei vier fünf sechs sieben acht neun zehn")],
        "item_id int, text string",
    )
    extra = make_docs(spark, ["so: eins zwei drei vier fünf sechs sieben acht neun zehn!"])
    assert [r.item_id for r in decontaminate.find_leaks(extra, odd_items).collect()] == [4]
    assert [r.doc_id for r in decontaminate.find_leaks(odd_docs, odd_items).collect()] == [4]
    kept = decontaminate.drop_leaks(odd_docs, odd_items)
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.count() - 1
    assert decontaminate.drop_leaks(odd_docs, odd_items.limit(0)).count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, odd_items).count() == 0


def test_short_items_are_found_word_for_word():
    index = decontaminate.Index(["Who wrote Faust?", "one two three four five six seven", "", None])
    docs = ["Quiz: who wrote Faust? Goethe", "who wrote the Faust", "one two three four five six", "0 one two three four five six seven 8", None]
    found = index.search(pa.array(docs)).to_pylist()
    assert [[(x["item"], x["edits"], x["word"]) for x in f] for f in found] == [[(0, 0, 1)], [], [], [(1, 0, 1)], []]


def test_items_without_spaces_are_found_within_longer_text():
    items = ["中国的首都是哪一座城市", "เมืองหลวงของประเทศไทยคือเมืองใด", "日本の首都はどこですか"]
    docs = ["请问中国的首都是哪一座城市呢", "请问中国的首都在哪一座城市呢", "ถามว่าเมืองหลวงของประเทศไทยคือเมืองใดครับ", "では日本の首都はどこですかね", "今天天气很好"]
    found = decontaminate.Index(items).search(pa.array(docs)).to_pylist()
    assert [[(x["item"], x["edits"]) for x in f] for f in found] == [[(0, 0)], [(0, 1)], [(1, 0)], [(2, 0)], []]


def test_edits_of_every_kind_at_every_place():
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [random.choices(vocabulary, k=20) for _ in range(12)]
    index = decontaminate.Index([" ".join(x) for x in items])
    docs, wanted = [], []
    for i, item in enumerate(items):
        for kind in range(3):  # put in, replaced, left out
            for n in range(1, 5):
                for at in range(1, 20 - n):
                    edited = item[:at] + random.choices(vocabulary, k=n) * (kind < 2) + item[at + n * (kind > 0) :]
                    docs.append(" ".join([*random.choices(vocabulary, k=30), *edited, *random.choices(vocabulary, k=30)]))
                    wanted.append((i, kind, n))
    found = index.search(pa.array(docs)).to_pylist()
    missed = [w for w, f in zip(wanted, found) if not any(x["item"] == w[0] and x["edits"] <= w[2] for x in f)]
    assert len(missed) <= 0.05 * len(wanted), (len(missed) / len(wanted), missed[:9])


def test_a_very_long_item_needs_little_memory():
    item = " ".join(f"w{i * i % 9973}" for i in range(10_000))
    tracemalloc.start()
    index = decontaminate.Index([item, "a b c d e f g h i j"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20 and index.longest == 10_000

from __future__ import annotations

import zlib

import numpy as np

from tabular_prep.llm import kd_shards
from tabular_prep.llm.queries import SHARD_DIMENSIONS


def check(rows, texts_by_id, shards):
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert 0 <= r.shard < shards
        if texts_by_id is not None:
            raw = (texts_by_id[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_balanced_and_slots_have_no_gaps(spark, sf001, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = kd_shards.assign_shards(docs, 10, SHARD_DIMENSIONS).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    check(rows, texts, 10)
    sizes = np.bincount([r.shard for r in rows], weights=[r.size for r in rows], minlength=10)
    assert abs(sizes - sizes.mean()).max() <= max(r.size for r in rows)


def test_a_source_with_most_rows_is_cut(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 100) AS text", "if(id % 10 = 0, 'rare', 'hot') AS source")
    rows = kd_shards.assign_shards(docs, 7, ["source"]).collect()
    check(rows, None, 7)
    counts = np.bincount([r.shard for r in rows])
    assert counts.max() < 1.03 * counts.min()


def test_odd_rows(odd_docs, no_docs):
    rows = kd_shards.assign_shards(odd_docs, 4, SHARD_DIMENSIONS).collect()
    assert len(rows) == odd_docs.count()
    check(rows, None, 4)
    assert kd_shards.assign_shards(no_docs, 4, SHARD_DIMENSIONS).count() == 0


def split_by_hand(cells, low, high):
    """(cell, shard) of every cell (two dimensions, piece, bytes, n), one node after another."""
    if high - low == 1 or not cells:
        return [(c, low) for c in cells]
    widths = [max(c[d] for c in cells) - min(c[d] for c in cells) for d in (0, 1)]
    widest = 0 if widths[0] >= widths[1] else 1
    middle = low + (high - low) // 2
    goal = sum(c[3] for c in cells) * (middle - low) / (high - low)
    sides, passed = ([], []), 0
    for cell in sorted(cells, key=lambda c: (c[widest], c[:3])):
        sides[passed + cell[3] / 2 > goal].append(cell)
        passed += cell[3]
    return split_by_hand(sides[0], low, middle) + split_by_hand(sides[1], middle, high)


def test_the_tree_equals_one_built_by_hand(spark):
    rng = np.random.default_rng(4)
    cells = [(int(a), int(b), piece, int(rng.integers(1, 1000)), 1) for a, b in {tuple(rng.integers(0, 20, 2)) for _ in range(150)} for piece in range(3)]
    table = spark.createDataFrame(cells, "d0 int, d1 int, piece long, bytes long, n long")
    for shards in (1, 11):
        rows = kd_shards.split_tree(table, shards, ["d0", "d1"]).select("d0", "d1", "piece", "bytes", "n", "shard").collect()
        assert sorted((tuple(r)[:5], r.shard) for r in rows) == sorted(split_by_hand(cells, 0, shards))

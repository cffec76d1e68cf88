from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
import xxhash

from tabular_prep.llm import simhash
from tests.llm.conftest import make_docs


def fingerprint(text: str | None, size: int = 3) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest member of each component, comparing every pair."""
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(ids, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_fingerprints_and_groups_match_brute_force(spark, sf001, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert prints == {i: fingerprint(texts[i]) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, 2)


@pytest.mark.parametrize("radius", [1, 2])
def test_no_close_pair_is_missed(spark, radius):
    rng = np.random.default_rng(3)
    prints = set()
    for base in rng.integers(0, 2**63, 12, dtype=np.uint64).tolist():
        for _ in range(14):  # up to six bits away, so some are linked only through others
            flips = rng.choice(64, rng.integers(0, 7), replace=False).tolist()
            prints.add(base ^ sum(1 << b for b in flips))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "fp long"), radius).collect()
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        a, b = r.a % 2**64, r.b % 2**64
        root[find(a)] = find(b)
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= radius:
            assert find(a) == find(b)
    if radius == 1:
        assert all(((r.a ^ r.b) % 2**64).bit_count() == 1 for r in links)
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links)


def test_masks_drop_any_bits_within_the_radius():
    for radius in (1, 2):
        masks = simhash.covering_masks(radius)
        for bits in itertools.combinations(range(64), radius):
            assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_one_of_each_group_stays(spark):
    story = " ".join(f"w{i}" for i in range(300))
    docs = make_docs(spark, [story, "another text of its own", story, story.upper()])
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == [0, 1]


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.component_id for r in found.where("fingerprint = 0").collect()} == {1}
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9]
    assert simhash.keep_one_of_each(no_docs).count() == 0

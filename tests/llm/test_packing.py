from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_prep.llm import batches, packing, queries

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, queries.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    """Another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def ids_of(text, library):
    return [*library.encode(text or "", add_special_tokens=False).ids, packing.END]


def check_places(rows, capacity):
    """Sequences are filled from 0 without gaps or overlaps, up to the capacity."""
    placed = defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for parts in placed.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(placed)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_against_trying_every_bin(sizes):
    free, want = [], []
    for size in sizes:
        found = next((i for i, room in enumerate(free) if room >= size), len(free))
        if found == len(free):
            free.append(20)
        want.append((found, 20 - free[found]))
        free[found] -= size
    assert list(zip(*packing.first_fit(sizes, 20))) == want


def test_every_token_lies_in_one_piece(spark, sf001, texts, library):
    rows = queries.packed_sequences(spark, sf001).collect()
    n_sequences = check_places(rows, packing.CAPACITY)
    assert sum(r.length for r in rows) > 0.97 * packing.CAPACITY * n_sequences
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, found in pieces.items():
        ids = ids_of(texts[doc_id], library)
        end = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : end], "<u4").tobytes())
        assert end == len(ids)


def test_sequences_hold_the_tokens_and_padding(spark, odd_docs, library):
    cut = odd_docs.select("text", F.inline(packing.token_pieces(odd_docs, F.col("text"), PATH, 100)))
    packed = packing.pack_pieces(cut, 100, group=300).cache()
    rows = packed.collect()
    check_places(rows, 100)
    built = {r.sequence_id: (np.frombuffer(bytes(r.ids), "<u4").tolist(), r.length) for r in packing.sequences(packed, 100, 7).collect()}
    assert all(len(ids) == 100 and set(ids[length:]) <= {7} for ids, length in built.values())
    for r in rows:
        assert built[r.sequence_id][0][r.offset : r.offset + r.length] == np.frombuffer(bytes(r.ids), "<u4").tolist()
    want = sum(len(ids_of(r.text, library)) for r in odd_docs.collect())
    assert sum(length for _, length in built.values()) == want
    packed.unpersist()


def test_no_documents(spark, no_docs):
    cut = no_docs.select("doc_id", F.inline(packing.token_pieces(no_docs, F.col("text"), PATH)))
    packed = packing.pack_pieces(cut)
    assert packed.count() == 0 and packing.sequences(packed).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab1 \n\t'st 　é.", max_size=60), st.integers(1, 9))
def test_parts_of_a_text_encode_as_the_whole(library, text, size):
    parts = list(batches.exact_parts(text, size))
    assert "".join(parts) == text
    ids = [i for part in parts for i in library.encode(part, add_special_tokens=False).ids]
    assert ids == library.encode(text, add_special_tokens=False).ids

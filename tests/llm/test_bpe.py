from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabular_prep.llm import bpe, token_lengths
from tabular_prep.llm.queries import VOCABULARY
from tests.llm.conftest import make_docs

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=token_lengths.PATTERN, mergeable_ranks=bpe.read_ranks(PATH), special_tokens={})


def check(rows, texts, library):
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        want = library.encode_ordinary(text)
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want and r.n_tokens == len(want)
        assert bytes(r.decoded) == text.encode()


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, sf001, texts, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 400")
    check(bpe.encode_texts(docs, PATH).collect(), {i: t for i, t in texts.items() if i < 400}, library)


def test_white_space_scripts_and_long_pieces(spark, library):
    texts = [
        "  a  b\t\tc \n\n d\u00a0\u00a0e\u2003 f\u3000\u3000g\x85h\x1ci  ",
        "it's we'll I'D 've 日本語のテキスト мир ١٢٣ ½² e\u0301 😀😀 <|endoftext|>",
        "a" * 3001 + " " * 257 + "ab" * 500 + "!?" * 300 + "\n" * 99,
        "\0\x01\x7f",
        None,
        "",
    ]
    check(bpe.encode_texts(make_docs(spark, texts), PATH).collect(), texts, library)


def test_both_queries_encode_alike(library):
    coder = bpe.Coder(bpe.read_ranks(PATH))
    @settings(max_examples=60, deadline=None)
    @given(st.text(alphabet="abehilnorst 😀é", min_size=1, max_size=60))
    def run(piece):
        once = coder.encode(pa.array([piece]))[0].to_pylist()
        limit, bpe.LONG_PIECE = bpe.LONG_PIECE, 0
        try:
            assert coder.encode(pa.array([piece]))[0].to_pylist() == once
        finally:
            bpe.LONG_PIECE = limit

    run()


def test_very_long_and_very_many_pieces_without_white_space(library):
    coder = bpe.Coder(bpe.read_ranks(PATH))
    rng = np.random.default_rng(3)
    letters = "".join(map(chr, rng.integers(97, 123, 20_000)))
    han = ["".join(map(chr, x)) for x in rng.integers(0x4E00, 0x9FA5, (8_000, 20))]
    pieces = [letters, "".join(han[:500]), "=" * 200_001, *han, *(a + b for a, b in zip(han, han[1:]))]
    ids, back = coder.recall(pa.array(pieces))
    assert ids.to_pylist() == library.encode_ordinary_batch(pieces)
    assert back.to_pylist() == [p.encode() for p in pieces]


def test_forgetting_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 3)
    coder = bpe.Coder(bpe.read_ranks(PATH))
    for pieces in (["one", " two", " three"], [" four", " two"], ["one"]):
        ids, back = coder.recall(pa.array(pieces))
        assert ids.to_pylist() == [library.encode_ordinary(p) for p in pieces]
        assert [b.decode() for b in back.to_pylist()] == pieces


def test_odd_rows(odd_docs, no_docs):
    assert bpe.encode_texts(odd_docs, PATH).count() == odd_docs.count()
    assert bpe.encode_texts(no_docs, PATH).count() == 0

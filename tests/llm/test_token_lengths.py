from __future__ import annotations

import os

import tiktoken

from tabular_prep.llm import bpe, token_lengths
from tabular_prep.llm.queries import VOCABULARY

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


def test_every_limit_against_the_lengths_themselves(spark, sf001, texts):
    library = tiktoken.Encoding("own", pat_str=token_lengths.PATTERN, mergeable_ranks=bpe.read_ranks(PATH), special_tokens={})
    lengths = [len(library.encode_ordinary(t or "")) for t in texts.values()]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs, PATH)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > r.n_tokens)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.quantile - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12


def test_odd_rows(odd_docs, no_docs):
    rows = token_lengths.context_limits(token_lengths.length_histogram(odd_docs, PATH)).collect()
    assert sum(r.n_docs for r in rows) == odd_docs.count()
    assert token_lengths.context_limits(token_lengths.length_histogram(no_docs, PATH)).count() == 0


def test_parts_and_long_white_space_encode_as_one_text():
    encoder = token_lengths.Encoder(bpe.read_ranks(PATH))

    def ids(text):
        return [i for part in encoder.encode(text) for i in part]

    text = "one" + " " * 600_000 + "two" + "\n" * 700_000 + " three" + "\u3000" * 500_001
    assert ids(text) == encoder.words.encode_ordinary(text)
    text = "some words and é 😀 " * 150_000
    assert ids(text) == encoder.words.encode_ordinary(text)
    run = ids(" " * 1_099_999)
    assert ids(" " * 1_100_000 + "word") == run + encoder.words.encode_ordinary(" word")
    assert encoder.words.decode(run) == " " * 1_099_999

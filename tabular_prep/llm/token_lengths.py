"""How many tokens a corpus has, and how many survive a context limit.

Documents are counted by their exact encoded length. Sums over the lengths
above and below each entry of that histogram then answer totals, quantiles and
truncated totals for every limit, without going back to the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_prep.llm.batches import exact_parts
from tabular_prep.llm.bpe import WHITE_SPACE, read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 512
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{500000,}}")  # the library gives up at a million


class Encoder:
    """The library's encoder, for texts of any length and any white space."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Takes a text as one piece."""
        return tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of consecutive parts of a text."""
        for part in exact_parts(text):
            while len(part) >= 500_000 and (space := _LONG_SPACE.search(part)):
                # the pattern leaves the last white space to the word that follows
                end = space.end() - (space.end() < len(part))
                yield self.words.encode_ordinary(part[: space.start()])
                yield self.whole.encode_ordinary(part[space.start() : end])
                part = part[end:]
            yield self.words.encode_ordinary(part)


@lru_cache(maxsize=1)
def shared_encoder(shared: Broadcast) -> Encoder:
    return Encoder(shared.value)


def token_count(docs: DataFrame, text: Column, vocabulary: str) -> Column:
    """Number of tokens of each whole text; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = shared_encoder(shared).encode
        return pa.array((sum(map(len, encode(x.as_py() or ""))) for x in texts), pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs) for every encoded length that occurs; repeated rows count each time."""
    return docs.select(token_count(docs, F.col(text_col), vocabulary).alias("n_tokens")).groupBy("n_tokens").agg(
        F.count("*").alias("n_docs")
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, one row per length that occurs:

    * ``docs_longer`` and ``tokens_longer``: documents over the limit, and all their tokens;
    * ``tokens_kept``: tokens left when every document is cut at the limit;
    * ``quantile``: share of documents that fit whole.

    A limit between two lengths keeps the lower one's ``tokens_kept`` plus
    ``docs_longer`` for each token above it. The last row's ``tokens_kept`` is
    the corpus total. An empty corpus has no rows.

    Sums run within blocks of ``BLOCK`` lengths and over the block totals, so no
    task holds more than one block or one row for each. The histogram is stored
    first, since both need it.
    """
    counted = histogram.checkpoint().select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), F.floor(F.col("n_tokens") / BLOCK).alias("block")
    )
    blocks = counted.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(whole).alias("all_docs"),
        F.sum("block_tokens").over(whole).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (
        counted.join(blocks, "block")
        .withColumns({"docs_longer": docs_longer, "tokens_longer": tokens_longer})
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
        )
    )

"""Byte-level BPE encoding and decoding with recursive queries.

Spark splits every text by the vocabulary's pattern. In each task, DuckDB
encodes the distinct pieces of a batch: a recursive query joins neighbouring
token positions to the merge table and contracts each piece's leftmost pair of
minimum rank, until no pair is left. An ordered aggregation over the tokens
gives the bytes back. What a piece became is kept for later batches, up to a
fixed number of pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices

# White space as Unicode defines it; Java's \s would only know the ASCII part.
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)
ENCODED = "n_tokens long, ids binary, decoded binary"
MAX_REMEMBERED = 1_000_000
LONG_PIECE = 1024
SLICE_PIECES = 1 << 19
SLICE_BYTES = 1 << 19  # of distinct pieces in one query, which keeps its states within DuckDB's memory

# One contraction a step and piece. A piece is a row with its list of tokens, of
# which only the latest is kept; the pairs it could contract are its positions.
ENCODE_SQL = """
WITH RECURSIVE state(piece, ids) USING KEY (piece) AS (
  SELECT piece, ids FROM pieces
  UNION
  SELECT piece, ids[:cut - 1] || [best] || ids[cut + 2:]
  FROM state JOIN (
    SELECT piece, (min(found) >> 32)::INT AS best, (min(found) & 4294967295)::INT AS cut
    FROM (
      SELECT piece, (merged::BIGINT << 32) + pos AS found
      FROM (
        SELECT piece, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids))) AS pos
        FROM state WHERE len(ids) > 1
      ) JOIN merges ON first = a AND second = b
    ) GROUP BY piece
  ) USING (piece)
)
SELECT piece, ids FROM state
"""

# Long pieces are rows of token positions. A step contracts every pair that
# ranks lowest among those within the reach of one token: merges never make a
# token that ranks before its parts, so nothing farther away can take a part of
# the pair first. Where equal pairs overlap, every other one is contracted, from
# the left. The result is that of one contraction at a time, in a number of
# steps that hardly grows with length.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(piece, pos, id) USING KEY (piece, pos) AS (
  SELECT piece, unnest(range(len(ids))), unnest(ids) FROM pieces
  UNION
  SELECT piece, pos, CASE WHEN hit THEN merged END
  FROM (
    SELECT *, lag(hit, 1, false) OVER w AS swallowed
    FROM (
      SELECT *, lowest AND run % 2 = 1 AND (nth - run // 2) % 2 = 0 AS hit
      FROM (
        SELECT *, max(CASE WHEN opens THEN 2 * nth + lowest::INT END) OVER w AS run
        FROM (
          SELECT *, row_number() OVER w AS nth, merged IS DISTINCT FROM lag(merged) OVER w AS opens,
                 coalesce(merged = min(merged) OVER (
                   w ROWS BETWEEN getvariable('reach') PRECEDING AND getvariable('reach') FOLLOWING
                 ), false) AS lowest
          FROM (
            SELECT *, lead(id) OVER w AS follower FROM recurring.state WHERE id IS NOT NULL
            WINDOW w AS (PARTITION BY piece ORDER BY pos)
          ) LEFT JOIN merges ON first = id AND second = follower
          WINDOW w AS (PARTITION BY piece ORDER BY pos)
        ) WINDOW w AS (PARTITION BY piece ORDER BY pos)
      )
    ) WINDOW w AS (PARTITION BY piece ORDER BY pos)
  ) WHERE hit OR swallowed
)
SELECT piece, list(id ORDER BY pos) AS ids FROM state WHERE id IS NOT NULL GROUP BY piece
"""

# Tokens are spelled with one character per byte, since they need not be valid UTF-8.
DECODE_SQL = """
SELECT piece, string_agg(spelling, '' ORDER BY pos) AS bytes
FROM (SELECT piece, unnest(ids) AS id, unnest(range(len(ids))) AS pos FROM encoded) JOIN vocabulary USING (id)
GROUP BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Coder:
    """A DuckDB connection with one vocabulary, and the pieces it has encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = (pa.array(x, pa.int32()) for x in (zip(*merges) if merges else ([], [], [])))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": ""})
        self._load("merges", pa.table({"first": first, "second": second, "merged": merged}))
        ids = pa.array(list(ranks.values()), pa.int32())
        self._load("vocabulary", pa.table({"id": ids, "spelling": [t.decode("latin-1") for t in ranks]}))
        self.db.execute(f"SET VARIABLE reach = {max(map(len, ranks))}")
        self.forget()

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.bytes = pa.array([], pa.binary())

    def _run(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, rows in tables.items():
            self.db.register(name, rows)
        out = self.db.sql(sql).to_arrow_table()
        for name in tables:
            self.db.unregister(name)
        return out

    def encode(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Token ids and decoded bytes of each piece, in order."""
        raw = pieces.cast(pa.binary())
        lengths = pc.binary_length(raw).to_numpy()
        flat = self.of_byte[np.frombuffer(b"".join(raw.to_pylist()), np.uint8)]
        start = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), flat)
        table = pa.table({"piece": pa.array(np.arange(len(pieces)), pa.int32()), "ids": start})
        long = pa.array(lengths > LONG_PIECE)
        done = [self._run(ENCODE_SQL, pieces=table.filter(pc.invert(long)))]
        if pc.any(long).as_py():
            done.append(self._run(ENCODE_LONG_SQL, pieces=table.filter(long)))
        encoded = pa.concat_tables(done).sort_by("piece")
        decoded = self._run(DECODE_SQL, encoded=encoded).sort_by("piece")["bytes"]
        back = pa.array([x.encode("latin-1") for x in decoded.to_pylist()], pa.binary())
        return encoded["ids"].combine_chunks(), back

    def recall(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """As ``encode``, looking up what earlier batches had."""
        at = pc.index_in(pieces, self.known)
        fresh = pieces.filter(at.is_null())
        if len(fresh):
            if len(self.known) + len(fresh) > MAX_REMEMBERED:
                self.forget()
                fresh = pieces
            for part in text_slices(fresh, SLICE_BYTES):
                ids, back = self.encode(part)
                self.known = pa.concat_arrays([self.known, part])
                self.ids = pa.concat_arrays([self.ids, ids])
                self.bytes = pa.concat_arrays([self.bytes, back])
            at = pc.index_in(pieces, self.known)
        return self.ids.take(at), self.bytes.take(at)


def _joined(values: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` between ``bounds`` in the given order, and where each begins."""
    lengths = np.diff(bounds)[order]
    ends = np.cumsum(lengths)
    shift = bounds[:-1][order] - (ends - lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths)], np.append(0, ends)


def _small_slices(pieces: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(pieces), SLICE_PIECES):
        yield from text_slices(pieces.slice(start, SLICE_PIECES))


def _encode_batch(texts: pa.Array, coder: Coder) -> pa.Array:
    """``texts``: the pieces of each text in order.

    Pieces are encoded a few megabytes at a time, whichever texts they belong to,
    so that beside the result only little is in memory.
    """
    lengths = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))  # the piece that each text begins with
    token_ends, char_ends = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    tokens, chars = [], []
    done = n_tokens = n_chars = 0
    for part in _small_slices(texts.flatten()):
        pieces = part.dictionary_encode()
        ids, back = coder.recall(pieces.dictionary)
        order = pieces.indices.to_numpy()
        id_at = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        found, token_at = _joined(ids.flatten().to_numpy(), id_at, order)
        sizes = np.append(0, np.cumsum(pc.binary_length(back).to_numpy()))
        spelled, char_at = _joined(np.frombuffer(b"".join(back.to_pylist()), np.uint8), sizes, order)
        here = (ends > done) & (ends <= done + len(part))
        token_ends[here] = n_tokens + token_at[ends[here] - done]
        char_ends[here] = n_chars + char_at[ends[here] - done]
        tokens.append(found.astype("<u4"))
        chars.append(spelled)
        done, n_tokens, n_chars = done + len(part), n_tokens + len(found), n_chars + len(spelled)

    def blobs(data: list[np.ndarray], offsets: np.ndarray) -> pa.Array:
        whole = np.concatenate(data) if data else np.zeros(0, np.uint8)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(whole)])

    return pa.StructArray.from_arrays(
        [pa.array(np.diff(token_ends), pa.int64()), blobs(tokens, 4 * token_ends), blobs(chars, char_ends)],
        names=["n_tokens", "ids", "decoded"],
    )


@lru_cache(maxsize=1)
def _coder(shared: Broadcast) -> Coder:
    return Coder(shared.value)


def encode_column(docs: DataFrame, text: Column, vocabulary: str) -> Column:
    """Struct of ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the bytes that the ids stand for.

    ``vocabulary`` is a rank file that only the driver reads; tasks get its
    ranks, whose size the file bounds. A null text is encoded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf(ENCODED)
    def encode(pieces: pa.Array) -> pa.Array:
        return _encode_batch(pieces, _coder(shared))

    return encode.asNondeterministic()(F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0)))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` with the token ids of its whole text and the bytes decoded from them, one row per row of ``docs``, repeated ones too."""
    coded = docs.select(F.col(id_col).alias("doc_id"), encode_column(docs, F.col(text_col), vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.*")

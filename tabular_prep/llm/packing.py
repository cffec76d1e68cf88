"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are cut. The pieces are spread over random
groups of bounded size, and each group is packed on its own by first-fit
decreasing: the longest piece first, each into the first sequence with room for
it. A tournament tree over the sequences' free room finds that one in a number
of steps that grows with the logarithm of the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabular_prep.llm.batches import text_slices
from tabular_prep.llm.bpe import read_ranks
from tabular_prep.llm.token_lengths import Encoder, shared_encoder

CAPACITY = 1024
GROUP = 50_000  # pieces packed together, on average
END = 0
PIECES = "array<struct<start: long, length: long, ids: binary>>"


def _ids(text: str, encoder: Encoder) -> np.ndarray:
    return np.concatenate([*(np.array(x, "<u4") for x in encoder.encode(text)), np.array([END], "<u4")])


def token_pieces(docs: DataFrame, text: Column, vocabulary: str, capacity: int = CAPACITY) -> Column:
    """Array of the pieces that a whole text is cut into after each ``capacity``
    tokens: ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Token ``END`` closes every text; a null text has only that.

    Only the driver reads ``vocabulary``, a rank file; its size bounds what tasks get.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder(shared)
        starts, lengths, ids, per_text = [], [], [], []
        for part in text_slices(texts):
            for text in part:
                found = _ids(text.as_py() or "", encoder)
                at = range(0, len(found), capacity)
                pieces = [found[i : i + capacity] for i in at]
                starts += at
                lengths += map(len, pieces)
                ids += [x.tobytes() for x in pieces]
                per_text.append(len(pieces))
        rows = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], names=["start", "length", "ids"]
        )
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), rows)

    return cut(text)


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, placed in the given order into the first bin with room.

    ``room`` is a tournament tree: the leaves hold what is free in each bin,
    every other node the larger value of its two children.
    """
    leaves = 1 << (len(sizes) - 1).bit_length() if sizes else 1
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP, seed: int = 1) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Pieces of a sequence lie side by side from offset 0. Sequence ids are unique
    but have gaps. Every row is placed once, equal rows too; no rows give no
    sequences. Columns named ``sequence_id`` or ``offset`` are replaced.

    The pieces are stored first: groups are drawn by row, not by any value, so
    that no frequent key fills one, and a rerun task must draw the same again.
    """
    stored = pieces.drop("sequence_id", "offset").checkpoint()
    groups = stored.count() // group + 1
    columns = stored.columns
    schema = StructType([*stored.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        number = key[0].as_py()
        rows = rows.sort_by([("length", "descending"), ("row number", "ascending")]).select(columns)
        bins, offsets = first_fit(rows["length"].to_pylist(), capacity)
        ids = pa.array(np.array(bins, np.int64) * groups + number)
        return rows.append_column("sequence_id", ids).append_column("offset", pa.array(offsets, pa.int64()))

    drawn = stored.withColumns({"packing group": F.floor(F.rand(seed) * groups), "row number": F.monotonically_increasing_id()})
    return drawn.groupBy("packing group").applyInArrow(place, schema)


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad: int = END) -> DataFrame:
    """``sequence_id``, ``ids`` padded to ``capacity`` tokens, and ``length`` without the padding."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("length"))
    filler = int(pad).to_bytes(4, "little") * capacity
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return joined.select("sequence_id", F.rpad(ids, F.lit(4 * capacity), F.lit(filler)).alias("ids"), "length")

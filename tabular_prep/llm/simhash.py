"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint. Bit positions carry short binary codes,
and each non-zero code vector v keeps the bits whose code has odd parity with
v. Two fingerprints that differ in at most r bits put r linear conditions on
v; with codes of r + 1 bits some v meets them all, so that v's table keeps
none of the differing bits and both land in one bucket. No pair within the
radius is missed, whatever its bits.

Inside a bucket fingerprints are not compared pair by pair. Two of them differ
in at most two bits exactly if some value lies within one bit of both, so each
member names the values within one bit of it, and all that name one value are
linked to the smallest of them. The work grows with the members, not with
their pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices, utf8
from tabular_prep.llm.components import connected_components
from tabular_prep.session import new_work_path

BITS = 64
SEED = 42


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words joined by spaces, repeats included;
    a text with fewer words is one shingle, one without words has none."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(joined, SEED)] if words else []
    starts = [0, *accumulate([len(w) + 1 for w in words])]
    return [digest(joined[s : e - 1], SEED) for s, e in zip(starts, starts[size:])]


def _bit_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each bit is set in each run of ``sizes`` hashes.

    Eight one-byte counters are added at a time as one 64-bit number, over
    stretches of at most 255 hashes so that no counter overflows."""
    lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    stretches = -(-sizes // 255)
    run_of = np.repeat(np.arange(len(sizes)), stretches)
    first = np.cumsum(stretches) - stretches
    within = np.arange(len(run_of)) - first[run_of]
    starts = (np.cumsum(sizes) - sizes)[run_of] + 255 * within
    parts = np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(-1, BITS)
    return np.add.reduceat(parts, first, axis=0, dtype=np.int64)


def _fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    prints = np.zeros(len(texts), np.uint64)
    hashes = [np.array(shingle_hashes(t, size), np.uint64) for t in utf8(texts)]
    counts = np.array([len(h) for h in hashes])
    filled = np.flatnonzero(counts)
    if len(filled):
        ones = _bit_counts(np.concatenate(hashes), counts[filled])
        major = (2 * ones > counts[filled, None]).astype(np.uint8)
        prints[filled] = np.packbits(major, axis=1, bitorder="little").view(np.uint64).ravel()
    return prints


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a long; a bit is set if more than half of
    the shingle hashes have it. A null text or one without words gives zero."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(x, shingle_words).view(np.int64) for x in text_slices(texts, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return prints.asNondeterministic()(text)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """One mask of kept bits per table; any ``radius`` bits are dropped together by one of them."""
    codes = range(1, 1 << (radius + 1))
    code_of = [codes[i % len(codes)] for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (v & code_of[i]).bit_count() % 2) for v in codes]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) among distinct fingerprints (column ``fp``) that connect every pair
    differing in at most ``radius`` bits, and no others; ``radius`` is 1 or 2."""
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.explode(
        F.array(*[F.struct(F.lit(i).alias("tab"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("kept")) for i, m in enumerate(masks)])
    )
    member = prints.select("fp", tables.alias("t")).select("fp", "t.tab", "t.kept")
    shared = member.groupBy("tab", "kept").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    member = member.join(shared, ["tab", "kept"])
    # A bucket's members agree in the kept bits, so only the dropped ones can differ.
    dropped = [[_signed(1 << i) for i in range(BITS) if not m >> i & 1] for m in masks]
    flips = F.array(*[F.array(*[F.lit(b) for b in bits]) for bits in dropped])[F.col("tab")]
    if radius == 2:
        hubs = F.concat(F.array("fp"), F.transform(flips, lambda b: F.col("fp").bitwiseXOR(b)))
        named = member.select("fp", F.explode(hubs).alias("hub")).distinct()
        keys = ["hub"]
    else:
        pairs = F.transform(flips, lambda b: F.struct(F.col("fp").bitwiseOR(b).alias("hub"), b.alias("bit")))
        named = member.select("fp", F.explode(pairs).alias("h")).select("fp", "h.hub", "h.bit").distinct()
        keys = ["hub", "bit"]
    first = named.groupBy(*keys).agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b < top").drop("top")
    return named.join(first, keys).where("fp > b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id that links of at most ``radius``
    differing bits lead to, its own included.

    Texts without words share the fingerprint zero and are linked like any
    others. A document without an id belongs to its component but never names
    it; a component without any id has a null ``component_id``. Repeated rows
    stay. Fingerprints are stored once, so the texts are read once.
    """
    stored, named = _groups(docs, id_col, text_col, shingle_words, radius)
    return stored.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fp) of every document, and (fp, component, component_id) of every fingerprint."""
    spark = docs.sparkSession
    path = new_work_path(spark, "simhash")
    docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).write.parquet(path)
    stored = spark.read.parquet(path)
    prints = stored.groupBy("fp").agg(F.min("doc_id").alias("low"))
    component = connected_components(close_links(prints, radius))
    of_print = prints.join(component, F.col("fp") == F.col("node"), "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    lowest = of_print.groupBy("component").agg(F.min("low").alias("component_id"))
    return stored, of_print.join(lowest, "component").select("fp", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with
    the smallest ``doc_id``. Of rows that share this id one stays, and one of
    the rows of a group that has no id at all."""
    stored, named = _groups(docs, "doc_id", "text", shingle_words, radius)
    winners = named.select(F.col("component_id").alias("doc_id")).distinct()
    repeated = stored.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if repeated.isEmpty():
        return docs.join(winners, "doc_id", "left_semi").select(docs.columns)
    # An id that several rows share doesn't tell which of them stays, so those rows are told apart by component.
    same_id = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    single = docs.join(repeated, same_id, "left_anti").join(winners, "doc_id", "left_semi").select(docs.columns)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    shared = docs.join(repeated, same_id, "left_semi").select(whole, fingerprint(docs["text"], shingle_words).alias("fp"))
    picked = shared.join(named, "fp").where(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    return single.union(picked.dropDuplicates(["component"]).select("row.*"))

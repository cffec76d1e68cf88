"""Language of a text by its nearest centroid.

Texts are vectors of hashed three-byte sequences, weighted by how rare a
sequence is in the training documents (TF-IDF) and scaled to length one. Each
language is described by a few centroids, since its texts may fall into
several kinds. A text gets the language of the centroid with the highest
cosine, and is marked as rejected if even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices, utf8

BINS = 4096
CENTROIDS = 3
SAMPLE = 400
NEAR = 0.5
MATRIX_ROWS = 256

_LETTER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def counts(texts: list[bytes]) -> np.ndarray:
    """How often each hashed sequence of three bytes occurs in each text, one row per text."""
    # Two spaces lie between texts, so that no sequence reaches from one into the next.
    data = np.frombuffer(b"  ".join([b"", *texts, b""]).translate(_LETTER), np.uint8).astype(np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    code = np.delete(code, np.cumsum(sizes + 2) - sizes - 2)
    bins = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    return np.bincount(row * BINS + bins, minlength=len(texts) * BINS).reshape(-1, BINS).astype(np.float32)


def _matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in text_slices(texts):
        for i in range(0, len(part), MATRIX_ROWS):
            yield counts(utf8(part.slice(i, MATRIX_ROWS)))


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(bin, n): in how many documents each hashed sequence occurs; bin -1 counts all documents."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BINS, np.int64), 0
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                seen += (matrix > 0).sum(axis=0)
                n += len(matrix)
        yield pa.record_batch({"bin": np.arange(-1, BINS), "n": np.append(n, seen)})

    return docs.select(text_col).mapInArrow(partial, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit vectors by cosine. Each start is the row farthest from those before it."""
    centres = unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        moved = [rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]
        centres = unit(np.array(moved))
    return centres


@dataclass
class Model:
    """``weights`` of the hashed sequences; ``centres`` and the index into ``names`` of each one's language."""

    names: list[str]
    weights: np.ndarray
    centres: np.ndarray
    language: np.ndarray

    def vectors(self, matrix: np.ndarray) -> np.ndarray:
        return unit(np.log1p(matrix) * self.weights)


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = SAMPLE) -> Model:
    """Learn from labelled rows. Weights come from all of them; centroids from about
    ``sample`` different texts of each language, chosen by their hash."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    frequency = {r["bin"]: r["n"] for r in document_frequencies(rows).collect()}
    n = frequency.get(-1, 0)
    weights = np.log((1 + n) / (1 + np.array([frequency.get(b, 0) for b in range(BINS)]))).astype(np.float32)
    sizes = dict(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for m in _matrices(texts) for row in np.minimum(m, 65535).astype(np.uint16)], pa.binary())

    names, centres, language = sorted(sizes), [], []
    shares = F.create_map(*[F.lit(x) for name in names for x in (name, int(min(1.0, sample / sizes[name]) * (1 << 30)))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")]) if names else rows
    found: dict[str, list] = {}
    distinct = chosen.select("lang", packed("text").alias("vector")).distinct()
    for name, vector in distinct.limit(2 * sample * len(names)).collect():
        found.setdefault(name, []).append(np.frombuffer(vector, np.uint16))
    for i, name in enumerate(names):
        if name in found:
            own = cluster(unit(np.log1p(np.array(found[name], np.float32)) * weights), CENTROIDS)
            centres.append(own)
            language += [i] * len(own)
    stacked = np.vstack(centres) if centres else np.zeros((0, BINS))
    return Model(names, weights, stacked.astype(np.float32), np.array(language, np.int64))


def predict(docs: DataFrame, text: Column, model: Model, near: float = NEAR) -> Column:
    """Struct of ``lang``, ``score`` (cosine to the nearest centroid, 0 to 1) and
    ``rejected`` (that centroid is farther than ``near``).

    A text that is null or has no letter, and any text if nothing was learned, is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<i: int, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        own = shared.value
        cosines = [own.vectors(m) @ own.centres.T for m in _matrices(texts)]
        every = np.vstack(cosines) if cosines else np.zeros((0, len(own.centres)))
        best = every.argmax(axis=1)
        score = np.clip(every.max(axis=1, initial=0), 0, 1)
        return pa.StructArray.from_arrays([pa.array(own.language[best], pa.int32()), pa.array(score, pa.float64())], names=["i", "score"])

    if not len(model.centres):
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    found = nearest(text)
    letters = F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))
    names = F.array(*map(F.lit, model.names))
    score = F.when(letters, found["score"]).otherwise(0.0)
    return F.struct(
        F.when(letters, names[found["i"]]).otherwise("und").alias("lang"), score.alias("score"), (score < near).alias("rejected")
    )


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``score`` and ``rejected``, learned from ``labelled``."""
    found = predict(docs, F.col(text_col), fit(labelled))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")

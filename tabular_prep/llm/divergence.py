"""How the wording of each source differs from the other sources of its language.

Every kept term is a row of counts, one for each source. Rows with equal counts
are merged and the rest sorted, so that a source's column over the vocabulary
turns into few runs of one count. For two sources, the boundaries of their runs
are intersected, and the divergence within a common run is computed once and
multiplied by the run's length.

Probabilities are integers in billionths, with one added to each count, so all
sums are exact and do not depend on how Spark divides the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices
from tabular_prep.llm.words import find_words

UNIT = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200
BETWEEN = np.ones(256, dtype=bool)  # terms are ASCII letters and everything beyond ASCII
BETWEEN[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = False
COUNTS = "lang string, source string, term string, n long, docs long"


def _count_slice(lang: pa.Array, source: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Occurrences of each term, and texts with it, for every language and source of a slice."""
    words = find_words(texts, BETWEEN, lower=True)
    langs, sources = lang.dictionary_encode(), source.dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    size = max(1, len(words.spelled))
    in_text, n = np.unique(words.doc * size + words.ids, return_counts=True)
    found, where = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, where, n)
    owner = found // size
    return pa.record_batch(
        [
            langs.dictionary.take(pa.array(owner // max(1, len(sources.dictionary)))),
            sources.dictionary.take(pa.array(owner % max(1, len(sources.dictionary)))),
            words.spelled.take(pa.array(found % size)).cast(pa.large_string()).cast(pa.string()),
            pa.array(total),
            pa.array(np.bincount(where, minlength=len(found)).astype(np.int64)),
        ],
        names=["lang", "source", "term", "n", "docs"],
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_slices(batch["text"]):
            yield _count_slice(batch["lang"].slice(done, len(texts)), batch["source"].slice(done, len(texts)), texts)
            done += len(texts)


def vocabulary(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``term``, ``n`` and ``counts`` by source, for terms in at least ``min_docs`` documents of the language.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. ``counts`` lists
    only sources with the term, in order of their names.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS)
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    return by_term.where(F.col("docs") >= min_docs).drop("docs")


def _smoothed(count: np.ndarray, whole: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / whole), by long division in steps that 64 bits can hold."""
    quotient, rest = np.divmod(count + 1, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return 1 + quotient


def _runs(where: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of one column: where each run ends, and its count.

    ``where``: rows with a count, the rest being 0; ``ends``: where each row ends.
    """
    column = np.zeros(len(ends), np.int64)
    column[where] = counts
    last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
    return ends[last], column[last]


def _diverge(columns: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
    """(i, j, divergence of column i from column j) for columns as runs of probabilities."""
    for i, (ends, p) in enumerate(columns):
        for j in range(i):
            other_ends, other_p = columns[j]
            common = np.union1d(ends, other_ends)
            length = np.diff(common, prepend=0)
            a, b = p[np.searchsorted(ends, common)], other_p[np.searchsorted(other_ends, common)]
            square = (a - b) ** 2
            yield i, j, int((square // b * length).sum())
            yield j, i, int((square // a * length).sum())


def source_pairs(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far ``source`` is from ``item``, for languages with terms.

    ``sizes`` has ``lang``, ``source`` and ``whole``, the divisor of its
    probabilities. Every task gets it all: one entry a source, while the result
    has one for each pair of sources.
    """
    wholes: dict[str, dict[str, int]] = {}
    for row in sizes.select("lang", "source", "whole").toLocalIterator():
        wholes.setdefault(row.lang, {})[row.source] = row.whole

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pa.array(langs.indices.to_numpy() == k))
                ends = np.cumsum(rows["width"].to_numpy())
                lists = rows["counts"]
                row = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                entries = lists.flatten()
                named = entries.field("source").dictionary_encode()
                code, counts = named.indices.to_numpy(), entries.field("n").to_numpy()
                codes = {name: i for i, name in enumerate(named.dictionary.to_pylist())}
                names, columns = list(wholes[lang]), []
                for name in names:
                    mine = code == codes.get(name, -1)
                    at, count = _runs(row[mine], counts[mine], ends)
                    columns.append((at, _smoothed(count, wholes[lang][name])))
                found = list(_diverge(columns))
                yield pa.record_batch(
                    [
                        pa.array([lang] * len(found), pa.string()),
                        pa.array([names[i] for i, _, _ in found], pa.string()),
                        pa.array([names[j] for _, j, _ in found], pa.string()),
                        pa.array([value for _, _, value in found], pa.int64()),
                    ],
                    names=["lang", "source", "item", "value"],
                )

    merged = terms.groupBy("lang", "counts").agg(F.count("*").alias("width"))
    ordered = merged.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    parts = ordered.mapInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _billionths(count: Column, whole: Column) -> Column:
    return F.call_function("div", (count + 1).cast("decimal(28,0)") * UNIT, whole.cast("decimal(20,0)")) + 1


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source of each language.

    * part ``pair``: every other source of the language, the most different first;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    The value of one term is floor((p - q)^2 / q), with p the source's
    probability and q the other side's. Ties are ranked by the item's bytes.
    Nulls in ``lang``, ``source`` or ``text`` count as empty; a source without
    terms still has its pairs; a language without kept terms has pairs of value 0
    and no terms. Repeated rows count each time. No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = vocabulary(docs, min_docs).checkpoint()
    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    of_lang = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("n_terms"))
    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = (
        docs.select("lang", "source").distinct().join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left")
        .select(
            "lang",
            "source",
            (F.coalesce("total", F.lit(0)) + F.col("n_terms")).alias("whole"),
            (F.col("lang_total") + F.col("n_terms")).alias("lang_whole"),
        )
        .checkpoint()
    )
    other = sizes.select("lang", F.col("source").alias("item"))
    found = source_pairs(terms, sizes.where("whole IS NOT NULL"))
    pairs = (
        sizes.join(other, "lang").where(F.col("source") != F.col("item")).join(found, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    p, q = _billionths(F.col("n"), F.col("whole")), _billionths(F.col("lang_n"), F.col("lang_whole"))
    typical = (
        used.join(sizes, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= top))

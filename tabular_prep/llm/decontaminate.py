"""Benchmark items that documents contain, word for word or slightly edited.

A passage leaks an item if at most a fifth of the item's words would have to
be inserted, deleted or replaced to get it; items of fewer than ``MIN_WORDS``
words have to be there word for word. In scripts that put no spaces between
words, every character counts as a word. Documents are searched in windows
of the item's own length. The CGK embedding turns edits into mismatches: a
random walk copies a window's words to its output, and the word it is at
decides whether it moves on or stays, so that after an edit two walks soon run
in step again. Repeated tables of a few sampled output positions then propose
items for a window, and the edit distance decides.

Most windows can't be within reach of any item and are left out beforehand,
without loss: with at most d edits, one of any d + 1 words of the item has to
be there, at most d words from its place, and all but d of the window's words
have to occur in the benchmark.

The benchmark is taken in blocks of bounded size. All documents are searched for
every block, and a task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices
from tabular_prep.llm.words import IS_MARK, Words, find_words

MAX_EDITS = 0.2
MIN_WORDS = 8
TABLES = 32
SAMPLED = 2
BLOCK_BYTES = 8 << 20
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
LEAK = "array<struct<item: int, edits: int, word: int>>"
_ARROW = pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32()), ("word", pa.int32())]))


def _split(texts: pa.Array) -> Words:
    return find_words(pc.replace_substring_regex(texts, UNSPACED, r" \0 "), IS_MARK, lower=True)


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Fewest insertions, deletions and replacements that turn ``a`` into some
    beginning of ``b``, a column of the distance table at a time as bits of
    whole numbers."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << max(len(a) - 1, 0)
    up, down, distance, best = full, 0, len(a), len(a)
    for x in b.tolist():
        match = where.get(x, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        best = min(best, distance)
        right = right << 1 | 1
        up = (left << 1 | ~(diagonal | right)) & full
        down = right & diagonal & full
    return best


class Index:
    """One block of benchmark items, ready to search slices of documents for."""

    def __init__(self, texts: list[str | None], max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS):
        words = _split(pa.array(texts, pa.string()))
        sizes = np.diff(words.first)
        self.vocabulary = words.spelled
        self.items = [words.ids[a:b] for a, b in zip(words.first, words.first[1:])]
        self.longest = int(sizes.max(initial=1))
        self.allowed = np.floor(max_edits * np.arange(self.longest + 1)).astype(np.int64)
        self.allowed[:min_words] = 0
        rng = np.random.default_rng(7)
        self.steps = 2 * self.longest
        self.moves = rng.integers(1, 2**63, (TABLES, 1), dtype=np.uint64) | np.uint64(1)
        self.turns = rng.integers(0, 2**63, (self.steps, TABLES, 1), dtype=np.uint64)
        # Positions are sampled as fractions of a walk of twice the window's length.
        self.share = rng.random((SAMPLED, TABLES, 1))
        searched = np.flatnonzero(sizes)
        self._set_anchors(searched, np.bincount(words.ids, minlength=len(words.spelled)))
        starts = words.first[searched]
        keys = self.signatures(words.ids, starts, sizes[searched])
        order = np.argsort(keys, axis=None)
        self.keys, self.item_of = keys.ravel()[order], np.tile(searched, TABLES)[order]

    def _set_anchors(self, searched: np.ndarray, common: np.ndarray) -> None:
        """The d + 1 least common words of each item: (word, window length, offset), by word."""
        length = pc.binary_length(self.vocabulary).to_numpy()
        rows = [
            (self.items[i][p], len(self.items[i]), p)
            for i in searched
            for p in np.lexsort((-length[self.items[i]], common[self.items[i]]))[: self.allowed[len(self.items[i])] + 1]
        ]
        rows = np.unique(np.array(rows, np.int64).reshape(-1, 3), axis=0)
        self.anchor_size, self.anchor_offset = rows[:, 1], rows[:, 2]
        self.anchor_first = np.searchsorted(rows[:, 0], np.arange(len(self.vocabulary) + 1))

    def signatures(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each table, the hashed sample of each window's embedding."""
        at = np.tile(starts, (TABLES, 1))
        ends = starts + sizes
        padded = np.append(ids, -1).astype(np.uint64) + np.uint64(2)
        keys = np.tile(sizes.astype(np.uint64), (TABLES, 1)) * self.moves
        sampled = (self.share * 2 * sizes).astype(np.int32)
        for step in range(2 * int(sizes.max(initial=0))):
            word = np.where(at < ends, padded[np.minimum(at, len(ids))], np.uint64(0))
            keys = np.where((sampled == step).any(axis=0), (keys ^ word) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), keys)
            coin = (word + self.turns[step]) * self.moves
            coin ^= coin >> np.uint64(29)
            at += ((coin * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63)).astype(np.int64)
        keys ^= keys >> np.uint64(31)
        return keys * self.moves

    def windows(self, ids: np.ndarray, doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the windows that could be within reach of an item."""
        place = np.flatnonzero(ids >= 0)
        count = np.diff(self.anchor_first)[ids[place]]
        ends = np.cumsum(count)
        row = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.anchor_first[ids[place]] - (ends - count), count)
        place = np.repeat(place, count)
        size, start = self.anchor_size[row], place - self.anchor_offset[row]
        low, high = first[doc[place]], first[doc[place] + 1]
        known = np.concatenate([[0], np.cumsum(ids >= 0)])

        def fits(start: np.ndarray, stop: np.ndarray, size: np.ndarray) -> np.ndarray:
            return known[stop] - known[start] >= size - self.allowed[size]

        # Words put in or left out before the anchor shift the window by up to d.
        d = self.allowed[size]
        near = fits(np.maximum(start - d, low), np.minimum(start + size + d, high), size)
        start, size, low, high, d = (x[near] for x in (start, size, low, high, d))
        count = 2 * d + 1
        ends = np.cumsum(count)
        shift = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count + d, count)
        start, size, low, high = (np.repeat(x, count) for x in (start, size, low, high))
        start = np.maximum(start + shift, low)
        kept = (start < high) & fits(np.minimum(start, high), np.minimum(start + size, high), size)
        both = np.unique(start[kept] * (self.longest + 1) + size[kept])
        return both // (self.longest + 1), both % (self.longest + 1)

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, the items it contains with the fewest edits and where they begin."""
        words = _split(texts)
        known = pc.fill_null(pc.index_in(words.spelled, self.vocabulary), -1).to_numpy()
        ids = known[words.ids].astype(np.int64) if len(known) else words.ids
        starts, sizes = self.windows(ids, words.doc, words.first)
        best: list[dict] = [{} for _ in range(len(texts))]
        for part in range(0, len(starts), 20_000):
            start, size = starts[part : part + 20_000], sizes[part : part + 20_000]
            keys = self.signatures(ids, start, size).ravel()
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            hit = np.flatnonzero(high > low)
            pairs = {(h % len(start), i) for h in hit.tolist() for i in self.item_of[low[h] : high[h]].tolist()}
            for w, item in pairs:
                a = int(start[w])
                doc = int(words.doc[a])
                allowed = int(self.allowed[size[w]])
                passage = ids[a : min(a + int(size[w]) + allowed, int(words.first[doc + 1]))]
                edits = edit_distance(self.items[item], passage)
                if edits <= allowed:
                    found = (edits, a - int(words.first[doc]))
                    best[doc][item] = min(best[doc].get(item, found), found)
        return pa.array([[{"item": i, "edits": e, "word": w} for i, (e, w) in sorted(b.items())] for b in best], _ARROW)


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, in blocks of at most ``BLOCK_BYTES`` of text."""
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if size + len(row[1]) > BLOCK_BYTES and ids:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if ids:
        yield ids, texts


def _search_for(index: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        parts = [index.value.search(x) for x in text_slices(texts, 4 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], _ARROW)

    return search.asNondeterministic()


def _hits(text: Column, ids: list, texts: list, items: DataFrame, id_col: str, min_words: int) -> Column:
    """The items of one block that each whole text leaks: an array of (item_id, edits, word)."""
    found = _search_for(items.sparkSession.sparkContext.broadcast(Index(texts, min_words=min_words)))(text)
    names = F.lit(ids).cast(f"array<{items.schema[id_col].dataType.simpleString()}>")
    return F.transform(found, lambda x: F.struct(names[x["item"]].alias("item_id"), x["edits"].alias("edits"), x["word"].alias("word")))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row for each document and benchmark item it leaks: ``doc_id``,
    ``item_id``, ``edits`` (in words) and ``word``, where the passage begins.

    Documents without a leak have no row. Case and ASCII punctuation don't
    count. Items of fewer than ``min_words`` words are found word for word only,
    so one of a single word is found wherever that word stands. Null and empty
    texts leak nothing. Repeated rows are reported each.
    """
    none = F.array().cast(f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, edits: int, word: int>>")
    found = [_hits(F.col(text_col), *block, items, "item_id", min_words) for block in _blocks(items, "item_id", "text")]
    # Each block is a branch with tasks of its own.
    parts = [docs.select(F.col(id_col).alias("doc_id"), hits.alias("leaks")) for hits in found or [none]]
    return reduce(DataFrame.unionByName, parts).select("doc_id", F.inline("leaks"))


def drop_leaks(docs: DataFrame, items: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text leaks no benchmark item, unchanged."""
    for i, block in enumerate(_blocks(items, "item_id", "text")):
        if i:
            docs = docs.checkpoint()  # so that no task searches for two blocks
        docs = docs.where(F.size(_hits(F.col("text"), *block, items, "item_id", min_words)) == 0)
    return docs

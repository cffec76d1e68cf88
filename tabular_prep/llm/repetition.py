"""Quality rules on what a text repeats of itself.

A suffix array over the words of each text shows every passage that occurs
twice or more: neighbouring suffixes that share a long prefix. The union of
those passages gives the repeated share of the text, the longest shared
prefix its longest repeat; a text over either limit is rejected, as is one
that is too short or fails the word-window rule.

Suffixes can only share ``WINDOW`` words where an equal window of words occurs
again, so the array is built over those stretches alone; a text without
repeats costs one sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import text_slices, utf8
from tabular_prep.llm.words import Words, find_words, sums_between

WINDOW = 8
MIN_WORDS = 20
MAX_WINDOW_PERCENT = 30
MAX_REPEATED_SHARE = 0.3
MAX_LONGEST_REPEAT = 100

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " repeated_chars long, longest_repeat long"
)
_FIELDS = [f.split()[0] for f in PROFILE.split(",")]

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_windows(words: Words, size: int) -> np.ndarray:
    """Start of every window of ``size`` words that its text holds twice or more."""
    n = len(words.ids) - size + 1
    if n < 2:
        return np.zeros(0, np.int64)
    inside = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    odd = np.random.default_rng(size).integers(1, 2**63, size + 1, dtype=np.uint64) | np.uint64(1)
    key = words.doc[:n].astype(np.uint64) * odd[size]
    for j in range(size):
        key += (words.ids[j : j + n].astype(np.uint64) + np.uint64(1)) * odd[j]
    key = key[inside]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.searchsorted(twice, key)
    found = inside[twice[np.minimum(at, len(twice) - 1)] == key]
    # The key only proposes; the words themselves decide.
    rows = np.column_stack([words.doc[found], *(words.ids[found + j] for j in range(size))])
    _, group, count = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    return found[count[group.ravel()] > 1]


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the given spans."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def longest_prefixes(symbols: np.ndarray) -> np.ndarray:
    """For each suffix of ``symbols``, the longest prefix it shares with any other one.

    Ranks of the first 1, 2, 4... symbols are refined until all differ (prefix
    doubling). The last ranks order the suffix array; the kept ones give the
    common prefix of neighbours from the longest power of two down.
    """
    n = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1].ravel()]
    step = 1
    while ranks[-1].max() < n - 1:
        now = ranks[-1]
        after = np.zeros(n, np.int64)
        after[: n - step] = now[step:] + 1
        ranks.append(np.unique(now * (n + 1) + after, return_inverse=True)[1].ravel())
        step *= 2
    suffixes = np.argsort(ranks[-1])
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        fits = np.flatnonzero((a + size <= n) & (b + size <= n))
        same = fits[ranks[level][a[fits]] == ranks[level][b[fits]]]
        shared[same] += size
        a[same] += size
        b[same] += size
        a, b = np.minimum(a, n), np.minimum(b, n)
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = shared
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], shared)
    return longest


def repeats(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest repeat, of ``min_words`` or more, that begins at each word."""
    again = repeated_windows(words, min_words)
    n = len(words.ids)
    if not len(again):
        return again, again
    place = np.flatnonzero(covered(again, min_words, n))
    # A separator that occurs once ends each stretch, so no repeat crosses it.
    cut = np.flatnonzero((np.diff(place) > 1) | np.diff(words.doc[place]).astype(bool)) + 1
    symbols = words.doc[place] * (words.ids.max() + 1) + words.ids[place]
    single = symbols.max() + 1 + np.arange(len(cut) + 1)
    symbols = np.append(np.insert(symbols, cut, single[:-1]), single[-1])
    origin = np.append(np.insert(place, cut, -1), -1)
    longest = longest_prefixes(symbols)
    keep = (origin >= 0) & (longest >= min_words)
    return origin[keep], longest[keep]


def _profile(texts: pa.Array) -> pa.Array:
    words = find_words(texts)
    n = len(words.ids)
    point = (words.data & 0xC0) != 0x80  # not a continuation byte: one per code point
    in_word_points = words.in_word & point
    size = sums_between(in_word_points, np.append(words.starts, len(words.data)))
    starts, lengths = repeats(words, WINDOW)
    # Every repeat of WINDOW words or more is made of repeated windows.
    hit = covered(starts, lengths, n) if len(starts) else np.zeros(n, bool)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.doc[starts], lengths)
    lines = []
    for text in utf8(texts):
        filled = [x for x in text.split(b"\n") if x and not x.isspace()]
        lines.append(len(filled) - len(set(filled)))
    columns = [
        np.diff(words.first),
        sums_between(in_word_points, words.offsets),
        sums_between(_IS_SYMBOL[words.data], words.offsets),
        np.array(lines, np.int64),
        sums_between(hit, words.first),
        sums_between(np.where(hit, size, 0), words.first),
        longest,
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_FIELDS)


def repetition_profile(text: Column) -> Column:
    """Struct of word counts and repeats (``PROFILE``) of each whole text."""

    @F.arrow_udf(PROFILE)
    def profile(texts: pa.Array) -> pa.Array:
        parts = [_profile(x) for x in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else _profile(texts)

    return profile.asNondeterministic()(text)  # evaluated once, never copied into a pushed-down filter


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_WINDOW_PERCENT * n_words)


def passes(
    profile: Column,
    max_repeated_share: float = MAX_REPEATED_SHARE,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
) -> Column:
    """The verdict: long enough, and neither the repeated share of its
    characters nor its longest repeat (in words) over the limit."""
    return (
        ~base_failed(profile["n_words"], profile["n_repeat_words"])
        & (profile["repeated_chars"] <= max_repeated_share * profile["word_chars"])
        & (profile["longest_repeat"] <= max_longest_repeat)
    )


def judge_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its profile, ``base_failed`` and ``kept``.

    A null or empty text has no words and is rejected as too short. Repeated
    rows are judged each for itself; other columns of ``docs`` are not read.
    """
    judged = docs.select(F.col(id_col).alias("doc_id"), repetition_profile(F.col(text_col)).alias("profile"))
    p = F.col("profile")
    return judged.select(
        "doc_id", "profile.*", base_failed(p["n_words"], p["n_repeat_words"]).alias("base_failed"), passes(p).alias("kept")
    )


def keep_varied(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns unchanged."""
    name = "_profile"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, repetition_profile(F.col(text_col))).where(passes(F.col(name))).drop(name)

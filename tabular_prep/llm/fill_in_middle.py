"""Fill-in-middle: texts rewritten so that a model learns to fill a gap.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end, behind markers. The cuts are drawn by line number. An
indexable skip list over each text's lines turns them into code points: its
express lanes carry how many lines and how many code points a step passes, so
that going down the lanes by these widths ends exactly at the line wanted.
"""

from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.llm.batches import raw_bytes, text_slices

MARKERS = ("<P>", "<S>", "<M>")  # prefix, suffix, middle
STEP = 16
CUTS = "n long, prefix_chars long, middle_chars long"


class SkipList:
    """Lines of one text in order.

    The lowest lane has a node for every line, each lane above one node for
    ``STEP`` nodes of the lane below. A node's widths are the lines and the code
    points from its start to the next node's start.
    """

    def __init__(self, chars: np.ndarray):
        """``chars``: code points of each line."""
        lines = np.ones(len(chars), np.int64)
        self.lanes = [(lines, chars)]
        while len(lines) > STEP:
            heads = np.arange(0, len(lines), STEP)
            lines, chars = np.add.reduceat(lines, heads), np.add.reduceat(chars, heads)
            self.lanes.append((lines, chars))

    def seek(self, rank: int) -> int:
        """Code points before line ``rank``, counted from 0; the number of lines means the end."""
        node = passed = at = 0
        for lines, chars in reversed(self.lanes):
            node *= STEP
            while node < len(lines) and passed + lines[node] <= rank:
                passed += int(lines[node])
                at += int(chars[node])
                node += 1
        return at


def _line_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every line of a slice, and where each text's lines begin among them."""
    data, offsets = raw_bytes(texts)
    starts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    first = np.searchsorted(starts, offsets)
    opens = (data & 0xC0) != 0x80  # bytes that begin a code point
    return np.add.reduceat(opens, starts, dtype=np.int64) if len(starts) else starts, first


def _cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws = np.stack([one.to_numpy(), other.to_numpy()])
    rows, done = [], 0
    for part in text_slices(texts):
        widths, first = _line_widths(part)
        n = np.diff(first)
        low, high = np.sort(draws[:, done : done + len(part)] % (n + 1), axis=0)
        done += len(part)
        for i in range(len(part)):
            lines = SkipList(widths[first[i] : first[i + 1]])
            begin = lines.seek(low[i])
            rows.append((n[i], begin, lines.seek(high[i]) - begin))
    return pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))], names=["n", "prefix_chars", "middle_chars"]
    )


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could appear where a text meets a marker: the output would not tell where its parts end."""
    for a, b in product(markers, repeat=2):
        if any(a.endswith(b[:k]) for k in range(1, len(b))):
            raise ValueError(f"markers {a!r} and {b!r} can overlap")
    for a, b in permutations(markers, 2):
        if a in b:
            raise ValueError(f"marker {a!r} is part of {b!r}")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: unchanged, with null for both lengths. Plain are texts
    that are empty or null or contain a marker, and those that ``percent`` leaves
    out. Everything is drawn from a digest of ``seed`` and the id, so that equal
    ids are treated alike and reruns give the same result; a null id counts as
    an empty one. Cuts may coincide with each other and with either end.
    """
    _check_markers(markers)
    before, after, middle = markers
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= percent)
    for marker in markers:
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), form.alias("form"), F.arrow_udf(_cut, CUTS)(text, draw[0], draw[1]).alias("cut"))

    begin, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    head = F.substring("text", F.lit(1), begin)
    gap = F.substring("text", begin + 1, length)
    tail = F.substring("text", begin + length + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(before), head, F.lit(after), tail, F.lit(middle), gap))
        .when(F.col("form") == "spm", F.concat(F.lit(after), tail, F.lit(before), head, F.lit(middle), gap))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    before, after, middle = markers

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, F.lit(len(first) + 1), F.length(output))
        rest = F.substring_index(body, second, -1)
        return F.substring_index(body, second, 1), F.substring_index(rest, middle, 1), F.substring_index(rest, middle, -1)

    head, tail, gap = parts(before, after)
    tail_first, head_second, gap_last = parts(after, before)
    return (
        F.when(form == "psm", F.concat(head, gap, tail))
        .when(form == "spm", F.concat(head_second, gap_last, tail_first))
        .otherwise(output)
    )

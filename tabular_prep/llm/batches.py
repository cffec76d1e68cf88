"""Cutting Arrow batches of texts into pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
PART_CHARS = 1 << 20
_WORD_END = re.compile(r"\S(?=[ \n])")


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` of text each, so that working
    arrays stay small however long the batch is. A longer text is its own slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a slice as one array, and the offset where each text
    starts (one entry more than texts). Null texts count as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    if data is None or not len(filled):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def exact_parts(text: str, min_chars: int = PART_CHARS) -> Iterator[str]:
    """A long text in parts that byte-level BPE encodes as it would the whole.

    Its patterns never match across the end of a run of other characters than
    white space, so a text may be cut there. A part is longer than ``min_chars``
    only where the text has no such place.
    """
    start = 0
    while len(text) - start > min_chars and (end := _WORD_END.search(text, start + min_chars)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]

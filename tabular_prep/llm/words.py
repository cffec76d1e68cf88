"""Words of many texts at once, as numbers.

A word is a run of characters other than space and the control characters
9 to 13, so ``bytes.split()`` and the byte table here find the same words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabular_prep.llm.batches import raw_bytes

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
IS_MARK = IS_SPACE.copy()  # white space, and ASCII punctuation besides
IS_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Words:
    """``ids``: equal for equal words of the slice; ``doc``: the text each word
    belongs to; ``first``: index of each text's first word, and the total last."""

    ids: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    spelled: pa.Array


def find_words(texts: pa.Array, between: np.ndarray = IS_SPACE, lower: bool = False) -> Words:
    """``between``: which bytes separate words; ``lower``: take A-Z as a-z."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = _LOWER[data]
    in_word = ~between[data]
    opens = in_word.copy()
    opens[1:] &= ~in_word[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = in_word[heads]  # a text's first character never continues the text before it
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, offsets)
    letters = np.concatenate([[0], np.cumsum(in_word)])
    bounds = np.append(letters[starts], letters[-1]).astype(np.int64)
    spelled = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[in_word])]
    ).dictionary_encode()
    ids = spelled.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(ids, doc, first, data, offsets, in_word, starts, spelled.dictionary)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[bounds])

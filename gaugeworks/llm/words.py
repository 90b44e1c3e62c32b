"""Words as every operator of this package counts them, and hashes of word windows.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; it is taken unchanged.  In Python
``text.encode().split()`` splits at exactly these characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL and for blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def order_key(doc_id: Column) -> Column:
    """The id as a number to order by; NULL comes before all others."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def text_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Rows of Arrow batches in lists holding about ``size`` bytes of their last, binary column.

    No list is kept here once it is handed over, so its receiver can free it.
    """
    lists, held = [[]], 0
    for batch in batches:
        *keys, texts = batch.columns
        for *key, text in zip(*(k.to_pylist() for k in keys), texts):
            text = text.as_py() or b""
            lists[0].append((*key, text))
            held += len(text)
            if held >= size:
                lists.append([])
                held = 0
                yield lists.pop(0)
    if lists[0]:
        yield lists.pop()


class Vocabulary:
    """Numbers words from 0 as they come, so that arrays of numbers stand for texts."""

    def __init__(self):
        self._codes = defaultdict(count().__next__)

    def encode(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self._codes.__getitem__, found), np.uint32, len(found))

    def words(self) -> np.ndarray:
        return np.array([*self._codes, b""], dtype=object)[:-1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return pd.util.hash_array(self.words(), categorize=False) if self._codes else np.empty(0, np.uint64)


_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values, from prefix sums of a polynomial modulo 2**64."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up = np.full(len(values), _BASE, np.uint64)
    up[0] = 1
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.multiply.accumulate(up), out=total[1:])
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    down[0] = 1
    return mixed((total[width:] - total[:-width]) * np.multiply.accumulate(down))

"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

The texts of a block are laid end to end in one byte array, so finding and hashing words
costs a few passes of array arithmetic however many texts there are.  A to Z count as
a to z; nothing else is folded.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

BLOCK_BYTES, BLOCK_ROWS = 1 << 21, 1 << 13
#: Base of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that end a word: the space and tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that end a word where only ASCII letters, digits and non-ASCII characters form words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range (a one-to-one mapping)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1 ... modulo 2**64."""
    out = np.ones(max(size, 1), np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < size:
        _tables[base] = _powers(base, max(size, 2 * BLOCK_BYTES))
    return _tables[base][:size]


class Words:
    """Words of a block of texts.

    ``data`` holds the folded bytes of all texts, ``start`` and ``end`` each word's place in it,
    ``hash`` its 64-bit hash, ``text`` the index of its text, and ``first`` for every text (and
    one past the last) the index of its first word.
    """

    def __init__(self, texts: pa.Array, breaks: np.ndarray = WHITE_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.data = _LOWER[raw]
        inside = ~breaks[self.data]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)), out=sums[1:])
        self.hash = mixed((sums[self.end] - sums[self.start]) * powers(INVERSE, len(raw) + 1)[self.start])
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words within a text, and the index of its first word."""
        count = len(self.hash) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = self.hash[:count].copy()
        for k in range(1, size):
            out = mixed(out * np.uint64(BASE) + self.hash[k : k + count])
        whole = np.flatnonzero(self.text[:count] == self.text[size - 1 :])
        return out[whole], whole


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most BLOCK_ROWS rows and about BLOCK_BYTES of text."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0), np.int64)
    ends = np.cumsum(sizes + 16)
    at = 0
    while at < len(ends):
        floor = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, floor + BLOCK_BYTES, side="right")))
        to = min(to, at + BLOCK_ROWS)
        yield batch.slice(at, to - at)
        at = to


def map_blocks(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``make`` to blocks of rows with a ``text`` column; it returns the output columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield pa.RecordBatch.from_pydict(make(block))
    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrays of longs: the i-th one ends before ``ends[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))

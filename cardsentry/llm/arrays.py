"""Whole Arrow batches of text as numpy arrays: bytes, words and span hashes.

The operators that hash many overlapping pieces of text work on the UTF-8 bytes of a
run of documents at once.  ``runs`` cuts an Arrow column into such runs of bounded size
(one document may exceed the bound; it is then a run of its own).  ``SpanHash`` hashes
any span of an array in constant time from prefix sums of a polynomial modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse up to n; the largest tables made so far are kept."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class SpanHash:
    """Hashes of spans ``[lo, hi)`` of an array of 64-bit values; equal spans hash alike."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        up, self.down = _power_tables(n)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * up[:n], out=self.sums[1:])

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self.sums[hi] - self.sums[lo]) * self.down[lo])


def runs(column: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows with at most ``limit`` bytes.

    Yields ``first_row, end_row, data, offsets``: the bytes of the rows and where each
    row begins in them (one more entry than rows).  Nulls are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


PUNCTUATION = _SPACE.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of a run of documents: maximal pieces without ASCII white space.

    ``between`` may name other bytes that separate words, as a table of 256 booleans.

    ``first[d]`` is the index of document d's first word (one more entry than documents);
    ``hashes`` holds one 64-bit hash for each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE):
        inside = ~between[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]  # a word never crosses documents
        ends[edges - 1] = inside[edges - 1]
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begins, offsets)
        self.hashes = SpanHash(BYTE_VALUES[data])(self.begins, self.ends)

    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return x.view(np.int64)


def settled(keys: np.ndarray, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tell which rows have a copy in another place, and which are ``later`` than their first.

    Returns the rows to keep (a place counts once), ``copied`` and ``later``.  They stay in the
    order of the text, since neighbours in a shuffle file compress well.
    """
    order = np.lexsort((*places[::-1], keys))
    keys = keys[order]
    equal = np.zeros(len(keys) + 1, dtype=bool)
    equal[1:-1] = keys[1:] == keys[:-1]
    same = equal.copy()
    for place in places:
        same[1:-1] &= place[order[1:]] == place[order[:-1]]
    once = ~same[:-1]
    equal = np.zeros(once.sum() + 1, dtype=bool)
    kept = keys[once]
    equal[1:-1] = kept[1:] == kept[:-1]
    rows = order[once]
    back = np.argsort(rows)
    return rows[back], (equal[:-1] | equal[1:])[back], equal[:-1][back]


def own_keys(keys: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Keys by which rows that are already settled spread over all partitions."""
    return np.where(later, mix(keys + mix(np.arange(len(keys), dtype=np.uint64))), keys)

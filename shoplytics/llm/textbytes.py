"""Array kernels over the UTF-8 bytes of many texts at once.

Spark hands a task Arrow batches; the functions here split the texts of a batch into words or
lines and hash them with NumPy, without creating a Python object per word.  They keep no state
between batches.  Word and line separators are ASCII bytes, so working on bytes is exact for
any UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is still handled whole.
SLICE_BYTES = 1 << 21

#: Texts handled at once; a text's number in its slice fits into 16 bits.
MAX_ROWS = 1 << 16

_BYTES = np.arange(256)
#: Letters, digits and everything outside ASCII.
ALNUM = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A))
#: Everything but the ASCII blanks.
NOT_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Everything but the line feed.
NOT_NEWLINE = _BYTES != 0x0A

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Tokens(NamedTuple):
    """Words or lines of several texts, in order. ``row`` is the text's number in its slice."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Texts(NamedTuple):
    """The bytes of the texts ``first`` to ``first + len(bounds) - 1`` of a column."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, min(at + MAX_ROWS, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def runs(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the maximal runs of the bytes marked in ``inside``."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    kept = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    if n:
        before[1:] |= ~kept[:-1]
        after[:-1] |= ~kept[1:]
    start = np.flatnonzero(kept & before)
    end = np.flatnonzero(kept & after) + 1
    return np.searchsorted(bounds, start, "right") - 1, start, end


def range_hashes(texts: Texts, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each range."""
    return mixed(scaled_prefix((_LOWER_VALUES if lower else _VALUES)[texts.data], start, end))


def tokens(texts: Texts, inside: np.ndarray, lower: bool = False) -> Tokens:
    """Maximal runs of the bytes marked in ``inside``, each with a 64-bit hash of its bytes."""
    row, start, end = runs(texts, inside)
    return Tokens(row, start, end, range_hashes(texts, start, end, lower))


def scaled_prefix(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """An order-sensitive sum of ``values[start:end]`` for each range, equal for equal contents."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return (sums[end] - sums[start]) * _power(_INVERSE, len(values) + 1)[start]


def row_counts(rows: np.ndarray, n: int) -> np.ndarray:
    """How many of the ascending ``rows`` are 0, 1, ... n - 1."""
    return np.bincount(rows, minlength=n).astype(np.int64)


def ngrams(words: Tokens, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a row with fewer words, but any, is one run."""
    h, row = words.hash, words.row
    full = max(0, len(h) - size + 1)
    grams = np.zeros(full, np.uint64)
    for i in range(size):
        grams = (grams + h[i : i + full]) * np.uint64(_BASE)
    same = row[:full] == row[size - 1 : size - 1 + full]
    counts = row_counts(row, n_rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([[0], np.cumsum(counts)])
    extra = np.array([_folded(h[starts[r] : starts[r + 1]]) for r in short], np.uint64)
    rows = np.concatenate([row[:full][same], short])
    return rows, mixed(np.concatenate([grams[same], extra]))


def distinct_ngrams(texts: Texts, inside: np.ndarray, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Row and 48-bit hash of every text's distinct runs of ``size`` words, sorted by both.

    48 bits tell the n-grams of two texts apart, and they leave room to sort a whole slice by
    text and hash as single numbers.
    """
    rows, grams = ngrams(tokens(texts, inside, lower), texts.count, size)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (grams >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def _folded(hashes: np.ndarray) -> np.uint64:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value + h) * _BASE % 2**64
    return np.uint64(value)

"""Vectorised access to text columns inside Arrow batches.

The helpers treat a column of texts as one run of UTF-8 bytes with document
offsets, so that words, lines and windows are found and hashed with a few
NumPy passes instead of a Python loop over words.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and the accented Latin-1 capitals in lower case."""
    out = LOWER[data]
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 32
    return out


class SpanHasher:
    """Polynomial hashes, modulo 2**64, of any spans of one sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, len(codes)), out=self._sums[1:])
        self._unshift = _power_table(_INVERSE, len(codes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every full window of ``width`` codes, in order."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._unshift[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and the n+1 offsets of its rows."""
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the n+1 bounds of each row's words.

    A word is a run of bytes other than ASCII white space; it never crosses rows.
    """
    inside = ~SPACE[data]
    return runs(inside, offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row bounds of the runs of true values, cut at row offsets."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """The row of each item, given the n+1 bounds of the rows' items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's items, zero for rows without items."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of about ``max_bytes`` of text, so that working arrays stay small."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def map_text(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Add columns that ``compute`` derives from the text column, range of rows by range of rows.

    ``keep`` lists the input columns to pass on (default: all).  A result
    column replaces an input column of the same name.
    """
    made = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in made]
    own = T.StructType([df.schema[c] for c in kept])
    new = T.StructType(fields)
    schema = T.StructType(own.fields + new.fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text", max_bytes):
                columns = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(part.column("__text")), arrow)]
                passed = [part.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(passed + columns, names=[f.name for f in schema.fields])

    return df.select(*[df[c] for c in kept], df[text].cast("string").alias("__text")).mapInArrow(run, schema)

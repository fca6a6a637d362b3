"""Vectorised words and rolling hashes over Arrow text columns.

Texts are handled as UTF-8 bytes in NumPy, a block of documents at a time, so
working memory stays near sixty bytes per text byte of one block.  All
hashes are 64-bit polynomial hashes, computed from prefix sums: any substring or
any run of words costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

U64 = np.uint64
BLOCK_BYTES = 1 << 20
#: Rows that a Python worker changes and returns at once; Arrow batches hold more.
BATCH_ROWS = 1000
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes; a longer text stands alone."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, side="right")) - 1)
        yield first, last
        first = last


@lru_cache(maxsize=1)
def _grown(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(size, base, U64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    size = 1 << max(20, int(n).bit_length())
    up, down = _grown(size)
    return up[:n], down[:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    keys = (keys ^ (keys >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> U64(27))) * U64(0x94D049BB133111EB)
    return keys ^ (keys >> U64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times powers of the base; input of ``span_hashes``."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(len(values))[0], out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def span_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the spans [first, last) that ``sums`` covers; equal spans have equal hashes."""
    return mix((sums[last] - sums[first]) * _powers(len(sums))[1][first])


def run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` values, one per start."""
    n = len(sums) - length
    return mix((sums[length:] - sums[:n]) * _powers(len(sums))[1][:n]) if n > 0 else np.zeros(0, U64)


class Spans:
    """Spans of bytes within a block of texts.

    ``begin`` and ``end`` are byte offsets in ``data``, ``row`` the text of each span,
    ``first`` the n + 1 offsets of each text's spans and ``index`` a span's place in its text.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.data, self.starts, self.begin, self.end = data, starts, begin, end
        self.first = np.searchsorted(begin, starts)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(starts) - 1), self.count)
        self.index = np.arange(len(begin)) - self.first[self.row] if len(begin) else np.zeros(0, np.int64)

    def hashes(self) -> np.ndarray:
        return span_hashes(byte_sums(self.data), self.begin, self.end)

    def fits(self, length: int) -> np.ndarray:
        """Places where a run of ``length`` spans stays within its text."""
        return np.flatnonzero(self.index + length <= self.count[self.row])


class Words(Spans):
    """The words of a block of texts: runs of bytes other than ASCII white space."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lower: bool = False):
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[starts] = True
        before = np.ones(len(data), bool)
        before[1:] = ~solid[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = ~solid[1:]
        super().__init__(_LOWER[data] if lower else data, starts, np.flatnonzero(solid & (before | edge[:-1])), np.flatnonzero(solid & (after | edge[1:])) + 1)


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in one of the spans [begin, end)."""
    if not len(begin):
        return np.zeros(n, bool)
    steps = np.bincount(begin, minlength=n + 1).astype(np.int64) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def packed(rows: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others as one struct ``rest``, so that columns added later cannot clash with them."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns) if c not in own]
    return rows.select(*own, F.struct(F.lit(0).alias("none"), *rest).alias("rest"))


def unpacked(columns: list[str], *own: str) -> dict[str, Column]:
    """The original ``columns`` by name, as expressions over rows that ``packed`` made."""
    return {c: F.col(c if c in own else f"rest.c{i}").alias(c) for i, c in enumerate(columns)}


def with_column(rows: DataFrame, column: str, added: str, kind: str, change: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add (or replace) a column of SQL type ``kind`` computed from another one, ``BATCH_ROWS`` rows at a time."""
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                row = batch.column("row").slice(first, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([row, change(row.field(column))], ["row", added])

    schema = StructType().add("row", rows.schema.toNullable()).add(added, DataType.fromDDL(kind))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c != added]
    return whole.mapInArrow(run, schema).select(*kept, added)

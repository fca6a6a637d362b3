"""Global counts of 64-bit keys, returned to the group of rows that holds them.

Which passages, shingles or words occur elsewhere in the corpus is one
question: how often does each key occur in all?  Rows are dealt into buckets.
Each bucket sends every distinct key once, with its local count, in sorted
arrays cut into key ranges; one task per range adds the counts up and answers
each bucket.  However common a key is, its range receives it at most once per bucket.

Packed arrays keep a key at five bytes ("short": matches may be false about once
in 2**40 times the number of ranges, so they only serve as a filter) or eight.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

U64 = np.uint64
_LOW, _SHORT = U64(0xFFFFFFFF), U64((1 << 40) - 1)
SENT = "span int, bucket int, low binary, high binary, counts binary"
_SENT_ARROW = pa.schema([("span", pa.int32()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("low", "high", "counts"))])


def ranges(spark: SparkSession) -> int:
    """How many key ranges a job uses: its shuffle partitions, so that sizing those sizes both."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_bucket(rows: DataFrame, *by: str) -> DataFrame:
    """Deal rows into twice as many buckets as there are shuffle partitions."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*by), F.lit(2 * ranges(rows.sparkSession))).cast("int"))


class Keys:
    """How keys are packed: in how many ranges, and whether in five bytes or eight."""

    def __init__(self, spans: int, short: bool = False):
        self.spans, self.short = spans, short

    def packed(self, keys: np.ndarray) -> np.ndarray:
        """Keys as they are compared: a short key keeps its range and its lowest 40 bits."""
        return self._span(keys) << U64(40) | keys & _SHORT if self.short else keys

    def _span(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> U64(40)) * U64(self.spans) >> U64(24)

    def send(self, bucket: int, keys: np.ndarray, counts: np.ndarray | None = None) -> pa.Table:
        """The rows by which a bucket reports its keys (repeats allowed; ``counts`` weighs them)."""
        if counts is None:
            keys, counts = np.unique(self.packed(keys), return_counts=True)
        else:
            keys, at = np.unique(self.packed(keys), return_inverse=True)
            counts = np.bincount(at, counts, len(keys))
        return self._rows(bucket, keys, counts.astype(np.int64))

    def _rows(self, bucket: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        spans = (keys >> U64(40)) if self.short else self._span(keys)
        cuts = np.searchsorted(spans, np.arange(self.spans + 1, dtype=U64))
        full = np.flatnonzero(np.diff(cuts))
        return pa.Table.from_pylist([self._row(int(s), bucket, keys[cuts[s] : cuts[s + 1]], counts[cuts[s] : cuts[s + 1]]) for s in full], _SENT_ARROW)

    def _row(self, span: int, bucket: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        high = (keys >> U64(32)).astype(np.uint8 if self.short else np.uint32)
        return {"span": span, "bucket": bucket, "low": (keys & _LOW).astype(np.uint32).tobytes(), "high": high.tobytes(), "counts": counts.astype(np.int64).tobytes()}

    def _read(self, table: pa.Table) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        out = []
        for span, bucket, low, high, counts in zip(*(table[c].to_pylist() for c in _SENT_ARROW.names)):
            keys = np.frombuffer(high, np.uint8 if self.short else np.uint32).astype(U64) << U64(32) | np.frombuffer(low, np.uint32)
            out.append((span, bucket, keys | U64(span << 40) if self.short else keys, np.frombuffer(counts, np.int64)))
        return out

    def totals(self, sent: DataFrame, at_least: int = 2) -> DataFrame:
        """Answer each bucket: its keys whose counts over all buckets reach ``at_least``, with the totals."""

        def add(table: pa.Table) -> pa.Table:
            parts = self._read(table)
            keys, at = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, at, np.concatenate([p[3] for p in parts]))
            rows, done = [], 0
            for span, bucket, own, _ in parts:
                count = total[at[done : done + len(own)]]
                done += len(own)
                if (keep := count >= at_least).any():
                    rows.append(self._row(span, bucket, own[keep], count[keep]))
            return pa.Table.from_pylist(rows, _SENT_ARROW)

        return sent.groupBy("span").applyInArrow(add, SENT)

    def answers(self, table: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """A function from keys to their totals (0: below the limit) for the bucket that got ``table``."""
        parts = sorted(self._read(table), key=lambda p: p[0])
        if not parts:
            return lambda keys: np.zeros(len(keys), np.int64)
        known, total = np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts])

        def look(keys: np.ndarray) -> np.ndarray:
            keys = self.packed(keys)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            return np.where(known[at] == keys, total[at], 0)

        return look


def per_bucket(rows: DataFrame, answers: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``step(rows, answers)`` to each bucket."""
    return rows.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(step, schema)

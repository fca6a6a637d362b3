"""Encoding many words through a slow encoder, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from kickstat.llm.textblocks import Spans


class SpanCodes:
    """Remembers the ids of the spans it has encoded.

    Text repeats few words often, so nearly all spans are looked up by their hash in NumPy.
    Beyond ``most`` remembered spans it starts anew, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 1 << 20):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans end to end, and how many each span has."""
        if max(len(self.known), len(self.ids) >> 3) > self.most:
            self._clear()
        new, first, which = np.unique(spans.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, new)
        missing = np.append(self.known, np.uint64(0))[at] != new
        missing[at == len(self.known)] = True
        if missing.any():
            self._learn(spans, new[missing], first[missing], at[missing])
            at += np.cumsum(missing) - missing
        at = at[which]
        size = self.size[at]
        return self.ids[gathered(self.begin[at], size)], size

    def _learn(self, spans: Spans, keys: np.ndarray, first: np.ndarray, at: np.ndarray) -> None:
        """Encode the spans ``first`` and enter their ids under ``keys`` before the places ``at``."""
        whole = spans.data.tobytes()
        sizes, ids = [], [self.ids]
        for k in range(0, len(first), 5000):  # encoders return many small objects
            part = first[k : k + 5000]
            codes = self.encode([whole[a:b].decode("utf-8", "replace") for a, b in zip(spans.begin[part].tolist(), spans.end[part].tolist())])
            sizes += map(len, codes)
            ids.append(np.fromiter(chain.from_iterable(codes), np.uint32))
        size = np.array(sizes, np.int32)
        self.known = np.insert(self.known, at, keys)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate(ids)


def gathered(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices begin, begin + 1, ... (``size`` of them) for each entry, end to end."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))

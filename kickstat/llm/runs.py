"""Text that repeats itself: stretches of words with a period, such as a phrase said over and over.

The words of a document are sorted as suffixes; neighbouring suffixes with a long common prefix form a tree of intervals.
Walking it from the longest prefixes up, each interval holds its places in text order.  Two places next to each other there
whose prefix is at least as long as their distance, with different words before and after, are a maximal pair, and exactly
such pairs are the runs: their prefix and distance give the run's length and period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstat.llm.textblocks import with_column

_FOUND = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling the length that is compared."""
    rank, n, step = np.unique(words, return_inverse=True)[1], len(words), 1
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key)
        ranked = key[order]
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
        rank, step = new, 2 * step
        if step >= n or rank[order[-1]] == n - 1:
            return np.argsort(rank)


def common_prefixes(words: list[int], order: np.ndarray) -> list[int]:
    """The words that each suffix shares with the one before it in sorted order (Kasai)."""
    n, shared, out = len(words), 0, [0] * len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    for i, (j, at) in enumerate(zip(before.tolist(), rank.tolist())):
        if j < 0:
            shared = 0
            continue
        end = n - max(i, j)
        while shared < end and words[i + shared] == words[j + shared]:
            shared += 1
        out[at] = shared
        shared -= shared > 0
    return out


def _join(large: list[int], small: list[int], prefix: int, words: list[int], found: dict[tuple[int, int], int]) -> list[int]:
    """Bring two children of an interval together, and note the maximal pairs between them no farther apart than ``prefix``."""
    if len(large) < len(small):
        large, small = small, large
    for place in small:
        at = bisect_left(large, place)
        for other in large[max(0, at - 1) : at + 1]:
            first, last = (other, place) if other < place else (place, other)
            if last - first <= prefix and (first == 0 or words[first - 1] != words[last - 1]):
                run = first, last - first + prefix
                found[run] = min(found.get(run, last - first), last - first)
    if len(small) < 8:
        for place in small:
            insort(large, place)
    else:
        large += small
        large.sort()
    return large


def find_runs(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``shortest`` words and two periods, by start and period."""
    least = (shortest + 1) // 2
    if not _may_repeat(words, least):
        return []
    order, plain = suffix_order(words), words.tolist()
    found: dict[tuple[int, int], int] = {}
    open_: list[tuple[int, list[int]]] = []
    node: list[int] = []
    for place, prefix in zip(order.tolist(), common_prefixes(plain, order)):
        while open_ and open_[-1][0] > prefix:
            shared, places = open_.pop()
            node = _join(places, node, shared, plain, found)
        if prefix >= least:
            if open_ and open_[-1][0] == prefix:
                node = _join(open_.pop()[1], node, prefix, plain, found)
            open_.append((prefix, node))
        node = [place]
    while open_:
        shared, places = open_.pop()
        node = _join(places, node, shared, plain, found)
    return sorted(((start, length, period) for (start, length), period in found.items() if length >= shortest), key=lambda run: (run[0], run[2]))


def _may_repeat(words: np.ndarray, length: int) -> bool:
    """Whether any ``length`` words occur twice; by hash, so now and then true without need."""
    n = len(words) - length + 1
    if n < 2:
        return False
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _search(text: str | None, shortest: int) -> dict:
    words = (text or "").encode().split()
    known: dict[bytes, int] = {}
    runs = find_runs(np.array([known.setdefault(word, len(known)) for word in words], np.int64), shortest)
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        words = [word for word, inside in zip(words, np.cumsum(drop).tolist()) if not inside]
    return {"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs], "collapsed": b" ".join(words).decode()}


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 12, added: str = "found") -> DataFrame:
    """Find the runs of each text and shorten them to one period.

    Words are what ASCII white space separates.  Adds the struct ``added``: ``runs`` (start, length and smallest period in words;
    ordered by start, then period) of at least ``shortest`` words and two periods, and ``collapsed``, the text without the
    words that repeat what came a period earlier in a run, joined by single spaces.  Null and empty texts have no runs and
    collapse to an empty text.  Every row is kept with its other columns, repeated rows included; a column named like ``added`` is
    replaced.  Texts are searched whole, one at a time, in memory of about 300 bytes a word.
    """
    return with_column(docs, text, added, FOUND, lambda column: pa.array([_search(t, shortest) for t in column.to_pylist()], _FOUND))


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; of equal ones the first by start, then period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))
    return best["run"]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs in figures and as a digest, its longest run, and a digest of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "found.*").withColumn("best", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

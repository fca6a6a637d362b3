"""Removing repeated byte strings with suffix arrays.

Every window of ``window`` bytes is filed under its anchor: the 64-byte string inside it with the smallest hash.
Equal windows have equal anchors, so anchors that occur once are settled by counting alone.  The
passages around the others go to one shard per anchor.  A shard sorts all
suffixes of its distinct passages (prefix doubling that refines only groups still tied, after Larsson and
Sadakane), takes the common prefixes of neighbours (Kasai) and so finds the windows that
occur twice.  A shard holds at most ``SHARD_BYTES``; an anchor with more passages spreads over several,
whose window lists are merged by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.keycounts import SENT, Keys, per_bucket, ranges, with_bucket
from kickstat.llm.textblocks import blocks, byte_sums, covered, run_hashes, span_hashes, text_bytes

ANCHOR = 64
SHARD_BYTES = 1 << 20
_PLACE = np.uint64(31)
_PASSAGE = "shard int, bucket int, anchor long, digest long, times long, passage binary"
_FOUND = "bucket int, digest binary, begin binary, end binary"


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    tiles = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring window starts with one anchor: first start, last start + 1, anchor hash, digest of the passage."""
    sums = byte_sums(data)
    grams = run_hashes(sums, ANCHOR)
    place = np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_least(grams >> _PLACE << _PLACE | place, window - ANCHOR + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    fits = covered(len(anchor), starts[:-1][np.diff(starts) >= window], (starts[1:] - window + 1)[np.diff(starts) >= window])
    edge = np.zeros(len(anchor) + 1, bool)
    edge[starts[starts <= len(anchor)]] = True
    new = fits & (edge[:-1] | ~np.concatenate([[False], fits[:-1]]) | np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
    begin = np.flatnonzero(new)
    last = np.flatnonzero(fits & np.concatenate([new[1:] | ~fits[1:], [True]])[: len(anchor)]) + 1
    return begin, last, grams[anchor[begin]], span_hashes(sums, begin, last + window - 1)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``text``, and the first eight bytes of each suffix as a number."""
    n = len(text)
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head |= wide[k : k + n] << np.uint64(56 - 8 * k)
    order = np.argsort(head)
    first = np.concatenate([[True], head[order[1:]] != head[order[:-1]]])
    rank, known = np.zeros(n + 1, np.int64), 8  # rank: 1 + place of the group's first suffix; 0 beyond the end
    rank[order] = 1 + np.maximum.accumulate(np.where(first, np.arange(n), 0))
    while len(tied := np.flatnonzero(~(first & np.concatenate([first[1:], [True]])))):
        own = order[tied]
        key = rank[own] << 32 | rank[np.minimum(own + known, n)]
        by = np.argsort(key)
        own, key = own[by], key[by]
        order[tied] = own
        first[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = 1 + np.maximum.accumulate(np.where(first[tied], tied, 0))
        known *= 2
    return order, head


def common_prefixes(order: np.ndarray, head: np.ndarray, begin: np.ndarray, end: np.ndarray, cap: int) -> np.ndarray:
    """Length, up to ``cap``, that each sorted window start shares with the one before it.

    Going through the text, a common prefix shrinks by one byte at most per step, so each comparison starts
    where the last one ended.  All passages [begin, end) of starts advance together, a step each.
    """
    n = len(order)
    place, out = np.zeros(int(end.max()) + 1, np.int64), np.zeros(n, np.int64)
    place[order] = np.arange(n)
    final = np.zeros(len(place) + 1, bool)
    final[end - 1] = True
    by = np.argsort(begin - end)
    begin, end = begin[by], end[by]
    long = np.zeros(len(begin), np.int64)
    for step in range(int((end - begin).max())):
        live = int(np.searchsorted(begin - end, -step))  # longest first
        at = begin[:live] + step
        where = place[at]
        before = order[where - 1]
        size = np.maximum(long[:live] - 1, 0)
        going = np.flatnonzero(where > 0)
        size[where == 0] = 0
        while len(going):
            apart = head[np.minimum(at[going] + size[going], len(head) - 1)] ^ head[np.minimum(before[going] + size[going], len(head) - 1)]
            same = sum((apart < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8)) + (apart == 0)
            size[going] = np.minimum(size[going] + same, cap)
            going = going[(same == 8) & (size[going] < cap)]
        out[where] = size
        long[:live] = np.where(final[before], 0, size)  # the start before has no successor to compare with
    return out


def repeated_windows(passages: list[bytes], times: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage, which of its window starts hold a string that occurs twice in the passages.

    ``times`` says how often each passage occurs.  All passages form one shard.
    """
    size = np.array([len(p) for p in passages])
    text = np.frombuffer(b"".join(passages), np.uint8)
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    end = begin + size - window + 1
    starts = covered(len(text), begin, end)
    order, head = suffix_array(text)
    order = order[starts[order]]
    same = np.cumsum(common_prefixes(order, head, begin, end, window) < window) - 1
    weight = np.repeat(times, size)[order]
    flags = np.zeros(len(text), bool)
    flags[order] = np.bincount(same, weight)[same] > 1
    return [flags[a:b] for a, b in zip(begin, end)]


def _shards(anchor: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Cut passages sorted by anchor into shards, between anchors where possible."""
    cuts, total = [0], np.concatenate([[0], np.cumsum(size)])
    heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    while cuts[-1] < len(anchor):
        far = max(cuts[-1] + 1, int(np.searchsorted(total, total[cuts[-1]] + SHARD_BYTES, side="right")) - 1)
        between = heads[(heads > cuts[-1]) & (heads <= far)]
        cuts.append(len(anchor) if far >= len(anchor) else int(between[-1]) if len(between) else far)
    return list(zip(cuts[:-1], cuts[1:]))


def _resolve(anchor: np.ndarray, times: np.ndarray, passages: list[bytes], window: int) -> list[np.ndarray]:
    """``repeated_windows`` over passages sorted by anchor, shard by shard, and across the shards of one anchor."""
    found, lists, cuts = [], {}, _shards(anchor, np.array([len(p) for p in passages]))
    for a, b in cuts:
        found += repeated_windows(passages[a:b], times[a:b], window)
    split = {int(anchor[a]) for a, _ in cuts[1:] if anchor[a] == anchor[a - 1]}
    for key in split:
        for a, b in cuts:
            own = [i for i in range(a, b) if anchor[i] == key]
            if own:
                hashes = [run_hashes(byte_sums(np.frombuffer(passages[i], np.uint8)), window) for i in own]
                lists[a] = (own, hashes, np.unique(np.concatenate(hashes)))
        merged = np.sort(np.concatenate([x[2] for x in lists.values()]))
        for own, hashes, _ in lists.values():
            for i, h in zip(own, hashes):
                found[i] = found[i] | (np.searchsorted(merged, h, side="right") - np.searchsorted(merged, h) > 1)
        lists.clear()
    return found


def drop_repeated_strings(docs: DataFrame, window: int = 400, text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes; matches never cross documents, may overlap and are judged on the input.  ``docs`` keeps
    its columns and rows; added are ``kept`` (binary: the rest, joined), ``n_bytes``, ``n_removed`` and ``removed_spans`` (byte ranges [from,
    to)).  A null text is empty; texts shorter than ``window`` stay whole.  All copies go, the first one
    too.  Repeated rows and ids are kept and count as further copies.  Input columns named like added ones are
    replaced.  ``window`` must be above ANCHOR.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be above {ANCHOR} bytes")
    added = ("kept", "n_bytes", "n_removed", "removed_spans")
    docs = docs.drop(*added)
    spans = ranges(docs.sparkSession)
    keys = Keys(spans, short=True)
    rows = with_bucket(docs.select(F.struct(*docs.columns).alias("row")), "row")

    def parts(table: pa.Table):
        data, starts = text_bytes(table["row"].combine_chunks().field(text))
        for a, b in blocks(starts):
            own = data[starts[a] : starts[b]]
            yield own, starts[a : b + 1] - starts[a], anchored_runs(own, starts[a : b + 1] - starts[a], window)

    def send(table: pa.Table) -> pa.Table:
        return keys.send(table["bucket"][0].as_py(), np.concatenate([runs[2] for _, _, runs in parts(table)]))

    def passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        total, found = keys.answers(answers), {}
        for data, _, (begin, end, anchor, digest) in parts(table) if len(answers) and len(table) else ():
            for i in np.flatnonzero(total(anchor) > 1).tolist():
                key = (int(anchor[i]), int(digest[i]))
                found[key] = (found[key][0] + 1, found[key][1]) if key in found else (1, data[begin[i] : end[i] + window - 1].tobytes())
        anchor, digest = np.array(list(found), np.uint64).reshape(-1, 2).T
        bucket = table["bucket"][0].as_py() if len(table) else 0
        return pa.table({"shard": (anchor % np.uint64(2 * spans)).astype(np.int32), "bucket": np.full(len(found), bucket, np.int32), "anchor": anchor.view(np.int64) if len(found) else np.zeros(0, np.int64),
                         "digest": digest.astype(np.int64), "times": pa.array([f[0] for f in found.values()], pa.int64()), "passage": pa.array([f[1] for f in found.values()], pa.binary())})

    def search(table: pa.Table) -> pa.Table:
        anchor, digest, bucket = (table[c].to_numpy() for c in ("anchor", "digest", "bucket"))
        _, first, at = np.unique(np.stack([anchor, digest], 1), axis=0, return_index=True, return_inverse=True)
        times = np.bincount(at.ravel(), table["times"].to_numpy()).astype(np.int64)
        anchor, own = anchor[first], table["passage"].take(pa.array(first)).to_pylist()
        found = [np.full(len(p) - window + 1, t > 1) for p, t in zip(own, times)]
        # Only passages that share their anchor with a different one need comparing.
        _, group, many = np.unique(anchor, return_inverse=True, return_counts=True)
        single = np.bincount(group, times == 1) > 0
        mixed = np.flatnonzero((many > 1)[group] & single[group])
        if len(mixed):
            for i, flags in zip(mixed, _resolve(anchor[mixed], times[mixed], [own[i] for i in mixed], window)):
                found[i] = found[i] | flags
        size = np.array([len(f) for f in found])
        flags, offset = np.concatenate(found), np.concatenate([[0], np.cumsum(size)])
        inner = np.ones(len(flags) + 1, bool)
        inner[offset] = False
        begin = np.flatnonzero(flags & ~(np.concatenate([[False], flags[:-1]]) & inner[:-1]))
        end = np.flatnonzero(flags & ~(np.concatenate([flags[1:], [False]]) & inner[1:])) + 1
        passage = np.searchsorted(offset, begin, side="right") - 1
        cuts = np.searchsorted(passage, np.arange(len(found) + 1))
        out = []
        order = np.argsort(bucket, kind="stable")
        for rows_ in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            of = at.ravel()[rows_]
            many_runs = cuts[of + 1] - cuts[of]
            pick = np.concatenate([np.arange(cuts[p], cuts[p + 1]) for p in of])
            if len(pick):
                out.append({"bucket": int(bucket[rows_[0]]), "digest": np.repeat(digest[rows_], many_runs).tobytes(),
                            "begin": (begin[pick] - offset[passage[pick]]).astype(np.int32).tobytes(), "end": (end[pick] - offset[passage[pick]]).astype(np.int32).tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("bucket", pa.int32()), ("digest", pa.binary()), ("begin", pa.binary()), ("end", pa.binary())]))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        digest, first, last = (np.frombuffer(b"".join(answers[c].to_pylist()), t) for c, t in (("digest", np.int64), ("begin", np.int32), ("end", np.int32)))
        order = np.argsort(digest)
        digest, first, last = digest[order], first[order].astype(np.int64), last[order].astype(np.int64)
        kept, size, removed, spans_ = [], [], [], []
        for data, starts, (begin, _, _, own) in parts(table):
            low, high = (np.searchsorted(digest, own.view(np.int64), side=s) for s in ("left", "right"))
            run = np.repeat(np.arange(len(own)), high - low)
            entry = np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]
            gone = covered(len(data), begin[run] + first[entry], begin[run] + last[entry] + window - 1)
            edge = np.zeros(len(data) + 1, bool)
            edge[starts] = True
            a = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            b = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            doc = np.searchsorted(starts, a, side="right") - 1
            found: list[list] = [[] for _ in starts[1:]]
            for d, x, y in zip(doc.tolist(), (a - starts[doc]).tolist(), (b - starts[doc]).tolist()):
                found[d].append([x, y])
            spans_ += found
            rest, left = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[starts]
            kept += [rest[x:y] for x, y in zip(left[:-1], left[1:])]
            size += np.diff(starts).tolist()
            removed += (np.diff(starts) - np.diff(left)).tolist()
        return pa.table({"row": table["row"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "removed_spans": pa.array(spans_, pa.list_(pa.list_(pa.int64())))})

    shared = keys.totals(rows.groupBy("bucket").applyInArrow(send, SENT))
    found = per_bucket(rows, shared, passages, _PASSAGE).groupBy("shard").applyInArrow(search, _FOUND)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, removed_spans array<array<long>>"
    return per_bucket(rows, found, clean, schema).select("row.*", *added)


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as part of repeated 400-byte strings, and a digest of the bytes left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_strings(docs, 400).select("doc_id", "n_bytes", "n_removed", F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

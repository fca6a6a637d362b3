"""Removing repeated passages: difference-cover anchors.

A passage of ``window`` words that stands at word i of one text and word j of
another need not be aligned.  A difference cover D modulo a period holds, for every
difference of positions, two members that far apart; so for some shift below the
period both i + shift and j + shift fall on D.  Hashing short anchors at positions in
D alone (under a quarter of all) thus meets every repeated passage.  Repeated anchors are
then extended: the full windows around them are compared, and only those
that occur twice are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from kickstat.llm.keycounts import SENT, Keys, per_bucket, ranges, with_bucket
from kickstat.llm.textblocks import Words, blocks, covered, prefix_sums, run_hashes, text_bytes

#: Period and a perfect difference cover of it: every difference modulo 21 occurs once.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _windows(words: Words, anchors: np.ndarray, window: int) -> np.ndarray:
    """Starts of windows that hold one of the anchors within their first PERIOD words."""
    near = covered(len(words.begin), np.maximum(anchors - PERIOD + 1, words.first[words.row[anchors]]), anchors + 1)
    return np.intersect1d(np.flatnonzero(near), words.fits(window), assume_unique=True)


def _kept_text(words: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words joined by one space."""
    out = np.where(covered(len(words.data), words.begin[keep], words.end[keep]), words.data, 0)
    gaps = words.end[keep]
    gaps = gaps[gaps < words.starts[words.row[keep] + 1]]
    mask = covered(len(words.data), words.begin[keep], words.end[keep])
    mask[gaps], out[gaps] = True, 0x20
    ends = np.concatenate([[0], np.cumsum(mask)])[words.starts]
    whole = out[mask].tobytes()
    return [whole[a:b].rstrip(b" ") for a, b in zip(ends[:-1], ends[1:])]


def drop_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Remove every word covered by a ``window``-word passage that starts anywhere else too.

    ``docs`` keeps its columns and rows, repeated rows and null ids included; added are ``kept_text`` (kept
    words joined by one space), ``n_words``, ``n_removed`` and ``removed_spans`` (word ranges [from, to)).  Words are runs of characters
    other than ASCII white space, compared unchanged.  A null or empty text has no words and an empty
    ``kept_text``.  All copies of a passage go, the first one too.  ``window`` must be at least PERIOD.
    Input columns with the names of added ones are replaced.  Windows are compared by 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    added = ("kept_text", "n_words", "n_removed", "removed_spans")
    docs = docs.drop(*added)
    spans = ranges(docs.sparkSession)
    anchors, wholes, anchor = Keys(spans, short=True), Keys(spans), window - PERIOD + 1
    shape = docs.schema.toNullable()  # what Arrow functions return
    rows = with_bucket(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).cast(shape).alias("row")), "row")

    def parts(table: pa.Table):
        data, starts = text_bytes(table["row"].combine_chunks().field(text))
        for a, b in blocks(starts):
            words = Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            yield words, prefix_sums(words.hashes())

    def at_cover(words: Words) -> np.ndarray:
        fits = words.fits(anchor)
        return fits[np.isin(words.index[fits] % PERIOD, COVER) & (words.count[words.row[fits]] >= window)]

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = [run_hashes(sums, anchor)[at_cover(words)] for words, sums in parts(table)]
        return anchors.send(table["bucket"][0].as_py(), np.concatenate(keys))

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return wholes.send(0, np.zeros(0, np.uint64))
        total, keys = anchors.answers(answers), [np.zeros(0, np.uint64)]
        for words, sums in parts(table) if len(answers) else ():
            at = at_cover(words)
            hits = at[total(run_hashes(sums, anchor)[at]) > 1]
            keys.append(run_hashes(sums, window)[_windows(words, hits, window)] if len(hits) else keys[0])
        return wholes.send(table["bucket"][0].as_py(), np.concatenate(keys))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        total, kept, removed, counts, cut = wholes.answers(answers), [], [], [], []
        for words, sums in parts(table):
            n, at = len(words.begin), words.fits(window)
            hits = at[total(run_hashes(sums, window)[at]) > 1] if len(answers) and len(at) else at[:0]
            gone = covered(n, hits, hits + window)
            kept += _kept_text(words, np.flatnonzero(~gone))
            counts += words.count.tolist()
            removed += np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]).tolist()
            begins = np.flatnonzero(gone & ((words.index == 0) | ~np.concatenate([[False], gone[:-1]])))
            ends = np.flatnonzero(gone & ((words.index == words.count[words.row] - 1) | ~np.concatenate([gone[1:], [False]]))) + 1
            found: list[list] = [[] for _ in words.count]
            for r, a, b in zip(words.row[begins].tolist(), words.index[begins].tolist(), (words.index[ends - 1] + 1).tolist()):
                found[r].append([a, b])
            cut += found
        return pa.table({"row": table["row"], "kept_text": pa.array([k.decode() for k in kept], pa.string()), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "removed_spans": pa.array(cut, pa.list_(pa.list_(pa.int64())))})

    repeated = anchors.totals(rows.groupBy("bucket").applyInArrow(send_anchors, SENT))
    twice = wholes.totals(per_bucket(rows, repeated, send_windows, SENT))
    schema = StructType().add("row", shape).add("kept_text", "string").add("n_words", "long").add("n_removed", "long").add("removed_spans", ArrayType(ArrayType(LongType())))
    return per_bucket(rows, twice, clean, schema).select("row.*", *added)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as part of repeated 35-word passages, and a digest of the text that is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

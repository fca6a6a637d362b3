"""Finding benchmark items in training text, edited copies included.

Seeds are runs of ``SEED`` words of an item that are rare: by the corpus frequencies of their words, a
chance match is unlikely.  Wherever a text holds a seed, the words around it are aligned with the item
(Smith and Waterman): a matching word scores 1, a changed, missing or extra one costs 1.
An item counts as found when its best alignment scores at least ``share`` of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.textblocks import Words, blocks, packed, prefix_sums, run_hashes, text_bytes, unpacked, with_column

SEED = 3
#: A run of words is rare when it is expected less often than once in so many places.
RARE = 1e7
#: Items handled in one pass over the corpus; more take more passes.
ITEMS = 20_000
LEAK = "array<struct<item_id:bigint,score:double,begin:bigint,end:bigint>>"
_LEAK_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("begin", pa.int64()), ("end", pa.int64())]))


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in ``text``."""
    place = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.maximum(row - 1, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(fresh + place) - place  # words of the text left out
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _word_counts(docs: DataFrame, text: str, known: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each known word hash occurs in all texts, and how many words there are."""

    def count(batches):
        sums, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            for a, b in blocks(starts):
                keys = Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True).hashes()
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                sums += np.bincount(at[known[at] == keys], minlength=len(known))
                total += len(keys)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))), pa.array(np.append(total, sums))], ["word", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r.word: r.n for r in rows}
    return np.array([found.get(i, 0) for i in range(len(known))]), found.get(-1, 0)


def _seeds(items: Words, docs: DataFrame, text: str) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: sorted hashes of the items' seeds, with their item and place."""
    words = items.hashes()
    known, at = np.unique(words, return_inverse=True)
    count, total = _word_counts(docs, text, known)
    chance = np.concatenate([[0.0], np.cumsum(np.log((count[at] + 1) / (total + len(known))))])
    sums, out = prefix_sums(words), {}
    for length in range(1, SEED + 1):
        # Items with fewer words than a seed are one seed as a whole.
        own = items.fits(length)
        own = own[(items.count[items.row[own]] == length) | (length == SEED)]
        if not len(own):
            continue
        odds = chance[own + length] - chance[own]
        rarest = np.full(len(items.count), np.inf)
        np.minimum.at(rarest, items.row[own], odds)
        own = own[(odds <= -np.log(RARE)) | (odds == rarest[items.row[own]])]
        keys = run_hashes(sums, length)[own]
        order = np.argsort(keys)
        out[length] = keys[order], items.row[own][order], items.index[own][order]
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items found in each text, with score (share of the item's words) and
    word range [begin, end).

    Words are compared with A-Z in lower case.  Null and empty texts have no leaks, and
    null or empty items are never found; items that repeat are all reported.  All rows of ``docs`` and their other columns are kept; a column named
    ``leaks`` is replaced.  An item is reported once per text, where it fits best.
    """
    found = packed(docs, text).withColumn("leaks", F.array().cast(LEAK))
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("body")).filter("body is not null")
    passes = -(-items.count() // ITEMS)
    for turn in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "body"), F.lit(passes)) == turn).toArrow()
        found = _with_leaks(found, docs, part, share, text)
    return found.select(*[c for name, c in unpacked(docs.columns, text).items() if name != "leaks"], "leaks")


def _with_leaks(found: DataFrame, docs: DataFrame, part: pa.Table, share: float, text: str) -> DataFrame:
    items, ids = Words(*text_bytes(part["body"]), lower=True), part["id"].to_pylist()
    if not len(items.begin):
        return found
    words, seeds = items.hashes(), _seeds(items, docs, text)

    def search(column: pa.Array) -> pa.Array:
        data, starts = text_bytes(column)
        out = []
        for a, b in blocks(starts):
            own = Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True)
            hashes = own.hashes()
            sums, hits = prefix_sums(hashes), [np.zeros((0, 3), np.int64)]
            for length, (keys, item, place) in seeds.items():
                at = own.fits(length)
                found = run_hashes(sums, length)[at]
                near = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                at, found = at[keys[near] == found], found[keys[near] == found]
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
                entry = np.concatenate([np.arange(x, y) for x, y in zip(low, high)]) if len(at) else low
                at = np.repeat(at, high - low)
                hits.append(np.stack([own.row[at], item[entry], at - place[entry]], 1))
            best: list[dict] = [{} for _ in own.count]
            hits = np.concatenate(hits)
            hits = hits[np.lexsort(hits.T[::-1])]
            size = items.count[hits[:, 1]]
            # Seeds of one item that lie on nearby diagonals share an alignment.
            new = np.ones(len(hits), bool)
            new[1:] = (hits[1:, :2] != hits[:-1, :2]).any(1) | (np.diff(hits[:, 2]) > size[1:])
            first = np.flatnonzero(new)
            for x, y in zip(first, np.append(first[1:], len(hits))):
                row, item, begin = hits[x]
                n = int(size[x])
                low = max(int(begin) - n, int(own.first[row]))
                high = min(int(hits[y - 1, 2]) + 2 * n, int(own.first[row + 1]))
                target = words[items.first[item] : items.first[item + 1]]
                score, end = align(target, hashes[low:high])
                if score >= share * n and score / n > best[row].get(item, (0,))[0]:
                    back = align(target[::-1], hashes[low : low + end][::-1])[1]
                    best[row][item] = (score / n, low + end - back - int(own.first[row]), low + end - int(own.first[row]))
            out += [[{"item_id": ids[i], "score": s, "begin": x, "end": y} for i, (s, x, y) in sorted(found.items())] for found in best]
        return pa.array(out, _LEAK_ARROW)

    more = with_column(found, text, "_more", LEAK, search)
    return more.withColumn("leaks", F.concat("leaks", "_more")).drop("_more")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document: ids, score and word range."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

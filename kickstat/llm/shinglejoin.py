"""Near-duplicate documents: an exact Jaccard join of word n-gram sets in prefix trees.

1. Count every n-gram over the corpus.  A set with too many n-grams of its own cannot
   reach the threshold with any other and is settled.
2. Order the remaining sets by one global order, rare n-grams first.  Two similar sets
   share an n-gram among their first ones; linking sets that do gives small
   groups outside which no similar pair exists.
3. In each group, store the sets in a prefix tree, common n-grams first, and walk it with
   each set: overlaps of a shared path are counted once, and a subtree is
   left as soon as its path has more foreign n-grams than any similar set may hold.

Sets already known to be connected are not compared again, so large groups of copies cost little.  Groups
above ``BLOCK`` sets are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.graph import components, name_groups
from kickstat.llm.keycounts import SENT, Keys, per_bucket, ranges, with_bucket
from kickstat.llm.textblocks import Words, blocks, mix, prefix_sums, run_hashes, span_hashes, text_bytes
from kickstat.session import cut_lineage

BLOCK = 2000


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, end to end, with the n + 1 offsets of the texts."""
    sums = prefix_sums(words.hashes())
    at = words.fits(length)
    few = np.flatnonzero((words.count > 0) & (words.count < length))
    keys = np.concatenate([run_hashes(sums, length)[at], span_hashes(sums, words.first[few], words.first[few + 1])])
    row = np.concatenate([words.row[at], few])
    order = np.argsort(keys)
    row = row[order].astype(np.uint16 if len(words.count) < 2**16 else np.int64)
    order = order[np.argsort(row, kind="stable")]
    keys, row = keys[order], np.sort(row, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(len(words.count) + 1))


def linked_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of the first set it is connected with by similar pairs.

    ``sets`` hold n-grams in one global order, most common first, without those that no other set has;
    ``sizes`` count all.  Two sets are similar when 100 * intersection >= percent * union.
    """
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    paths = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())  # a walk in this order visits the tree depth first
    shared = [0] * len(order)
    for k in range(1, len(order)):
        a, b = paths[order[k - 1]], paths[order[k]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared[k] = int(differ[0]) if len(differ) else n
    group = np.arange(len(sets))
    mine, hits = np.zeros(int(ids.max()) + 1 if len(ids) else 1, bool), np.zeros(max(map(len, sets)) + 1, np.int64)
    sized = sizes[order]
    for s in range(len(sets)):
        near = (100 * sized >= percent * sizes[s]) & (percent * sized <= 100 * sizes[s]) & (group[order] != group[s])
        if not near.any():
            continue
        mine[paths[s]] = True
        most, known, last, pruned = sizes[s] * (100 - percent) // percent, 0, -1, None
        for k in np.flatnonzero(near).tolist():
            depth = min(shared[last + 1 : k + 1]) if last >= 0 else 0
            last = k
            known = min(known, depth)
            if pruned is not None and depth >= pruned:
                continue  # the same subtree
            pruned, t = None, order[k]
            if group[t] == group[s]:
                continue
            path = paths[t]
            hits[known + 1 : len(path) + 1] = hits[known] + np.cumsum(mine[path[known:]])
            known = len(path)
            both = int(hits[known])
            if known - both > most:
                pruned = int(np.argmax(np.arange(known + 1) - hits[: known + 1] > most))
            elif 100 * both >= percent * (int(sizes[s]) + int(sizes[t]) - both):
                old, new = max(group[s], group[t]), min(group[s], group[t])
                group[group == old] = new
        mine[paths[s]] = False
    return group


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its group of near copies: ``doc_id``, ``n_shingles``, ``component_id``, ``text_hash``, ``group_hash``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A document's set holds
    its distinct runs of ``length`` words, or all its words as one run if it has fewer.  Documents are linked when 100 * intersection
    >= percent * union; ``component_id`` is the smallest id reachable by links.  Documents without words (null
    and empty texts too) are linked with nothing.  Repeated rows and ids are kept; a null id is never a
    ``component_id`` of others.  ``text_hash`` (Spark's xxhash64 of the text) tells rows with the same id apart.
    ``group_hash`` names the group by its texts, so that unrelated texts under one id stay apart; it is null for texts that share too little
    with any other.  Other columns are ignored.
    """
    keys = Keys(ranges(docs.sparkSession), short=True)
    rows = with_bucket(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.xxhash64(F.col(text).cast("string")).alias("text_hash")), "doc_id", "text_hash")

    def sets_of(table: pa.Table):
        data, starts = text_bytes(table["text"])
        for a, b in blocks(starts):
            yield a, *shingle_sets(Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True), length)

    def send(table: pa.Table) -> pa.Table:
        return keys.send(table["bucket"][0].as_py(), np.concatenate([k for _, k, _ in sets_of(table)]))

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        total, sizes, digests, grams, seen = keys.answers(answers), [], [], [], set()
        for _, found, cuts in sets_of(table):
            count = total(found)
            size, common = np.diff(cuts), np.diff(np.concatenate([[0], np.cumsum(count > 1)])[cuts])
            whole = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)))])
            digest = mix(np.diff(whole[cuts]) + size.astype(np.uint64)).view(np.int64)
            open_ = (100 * common >= percent * size) & (size > 0)
            for i in range(len(size)):
                first = open_[i] and int(digest[i]) not in seen  # copies in this bucket need the set once
                if first:
                    seen.add(int(digest[i]))
                    own, n = found[cuts[i] : cuts[i + 1]], count[cuts[i] : cuts[i + 1]]
                    own = own[n > 1][np.lexsort((own[n > 1], n[n > 1]))]
                grams.append(own.tobytes() if first else None)
                digests.append(int(digest[i]) if open_[i] else None)
            sizes += size.tolist()
        return pa.table({"doc_id": table["doc_id"], "text_hash": table["text_hash"], "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.int64()), "grams": pa.array(grams, pa.binary())})

    counted = keys.totals(rows.groupBy("bucket").applyInArrow(send, SENT))
    sets = cut_lineage(per_bucket(rows, counted, settle, "doc_id long, text_hash long, n_shingles long, digest long, grams binary"))
    links = _similar(sets.filter("grams is not null").select("digest", "n_shingles", "grams").dropDuplicates(["digest"]), percent)
    named = name_groups(sets.filter("digest is not null").select("digest", "doc_id"), links).withColumnRenamed("class", "digest")
    return sets.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", F.col("group_class").alias("group_hash"))


def _similar(sets: DataFrame, percent: int) -> DataFrame:
    """Edges between digests that connect exactly the sets connected by similar pairs."""
    sets = cut_lineage(sets)

    def prefixes(batches):
        for batch in batches:
            digest, gram = [], []
            for d, n, own in zip(*(batch.column(c).to_pylist() for c in ("digest", "n_shingles", "grams"))):
                own = np.frombuffer(own, np.int64)
                first = n - (percent * n + 99) // 100 + 1 - (n - len(own))
                gram.append(own[:first])
                digest.append(np.full(len(gram[-1]), d, np.int64))
            if gram:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(digest)), pa.array(np.concatenate(gram))], ["digest", "gram"])

    first = sets.mapInArrow(prefixes, "digest long, gram long")
    least = first.groupBy("gram").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).filter("least != most")
    groups = components(first.join(least, "gram").select("digest", "least"))
    grouped = sets.join(groups, sets.digest == groups.node).select("component", "digest", "n_shingles", "grams")
    blocks_ = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    # Every pair of blocks meets in one task; a group of one block is a single task.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    tasks = grouped.join(blocks_, "component").select("component", "digest", "n_shingles", "grams", F.explode(pairs).alias("pair"))
    tasks = tasks.withColumn("task", F.pmod(F.xxhash64("component", "pair"), F.lit(8 * ranges(sets.sparkSession))))

    def join(table: pa.Table) -> pa.Table:
        digest, size = table["digest"].to_numpy(), table["n_shingles"].to_numpy()
        grams = [np.frombuffer(g, np.uint64)[::-1] for g in table["grams"].to_pylist()]
        parts: dict[tuple, list[int]] = {}
        for at, key in enumerate(zip(table["component"].to_pylist(), (tuple(p.values()) for p in table["pair"].to_pylist()))):
            parts.setdefault(key, []).append(at)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for members in parts.values():
            own = np.array(members)
            a.append(digest[own])
            b.append(digest[own[linked_sets([grams[i] for i in members], size[own], percent)]])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return tasks.groupBy("task").applyInArrow(join, "a long, b long")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of five-word runs and the smallest id among its near copies (Jaccard 0.75)."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_hash", "group_hash")

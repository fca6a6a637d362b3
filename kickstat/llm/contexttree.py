"""Scoring text by context-tree weighting over bytes.

A byte is coded as eight yes-no choices, each with its own tree of contexts (the bytes before it, up to ``DEPTH``).  Every context
estimates a choice after Krichevsky and Trofimov, (n + 1/2) / (total + 1), and context-tree weighting
mixes the estimates of all depths by how well each context, or its longer contexts, coded the training text.

Every context of the training text counts, however rare.  The tree is never in one place: a place in a text is coded by the bytes before
it, latest first, and the byte itself, so each context is a range of codes.  Each task weighs the contexts within one range of codes and
answers the texts that need them.  Only the few contexts that cross the ends of ranges are weighed centrally.

Texts are also scored by a plain unigram word model, as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.keycounts import SENT, Keys, per_bucket, ranges, with_bucket
from kickstat.llm.textblocks import U64, Words, blocks, text_bytes
from kickstat.session import cut_lineage

DEPTH = 6
#: Texts, and characters of each, from which the ends of the ranges are drawn; they only balance the tasks.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
#: Distinct codes that a task holds before it hands them on.
CODES = 1 << 21
#: Stands before and after each text; no UTF-8 text holds it.
END = 0xFF
_LN2 = np.log(2)
_CODES = "span int, bucket int, n long, codes binary, counts binary"


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + k) for k in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From byte counts (a row per context) to the counts of no and yes at each of the 255 choices (column 0 is unused)."""
    tree = np.zeros((len(counts), 512))
    tree[:, 256:] = counts
    for k in range(7, -1, -1):
        n = 1 << k
        tree[:, n : 2 * n] = tree[:, 2 * n : 4 * n].reshape(-1, n, 2).sum(2)
    return tree[:, 0::2], tree[:, 1::2]


def _log_evidence(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """Log probability that the sequential estimates give to all the counted choices."""
    return _log_gamma(no + 0.5) + _log_gamma(yes + 0.5) - _log_gamma(no + yes + 1) - np.log(np.pi)


def place_codes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for each byte of the texts and for each end, and the n + 1 offsets of the texts' codes.

    A code's lowest byte is the one to predict; above it stand the ``depth`` bytes before, the latest one highest.
    """
    n = len(starts) - 1
    first = starts + np.arange(n + 1)
    at = np.arange(first[-1]) + DEPTH * np.repeat(np.arange(n), np.diff(first))
    framed = np.full(len(data) + n * (DEPTH + 1) + 8, END, np.uint8)
    text = np.ones(len(at), bool)
    text[first[1:] - 1] = False
    framed[at[text] + 7] = data
    eight = np.ndarray(len(framed) - 7, "<u8", framed, strides=(1,)).copy()[at]
    return (eight << U64(8) >> U64(8 * (8 - depth))) << U64(8) | eight >> U64(56), first


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, their lowest bytes first, then the next ones: of sorted codes and small counts little is left."""
    return pa.compress(values.astype(U64).view(np.uint8).reshape(-1, 8).T.tobytes(), "lz4", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "lz4", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(U64).ravel()


class CrossingContexts:
    """The contexts that ends of ranges fall into, by depth, with the counts and weights of their choices."""

    def __init__(self, ends: np.ndarray, depth: int):
        self.ends, self.depth = ends, depth
        self.names = [np.unique(ends >> U64(8 * (depth - d)) >> U64(8)) for d in range(depth)]

    def find(self, depth: int, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``names`` cross an end, and their places in the tables."""
        if depth == self.depth or not len(self.ends):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.names[depth], names), len(self.names[depth]) - 1)
        own = np.flatnonzero(self.names[depth][at] == names)
        return own, at[own]

    def weigh(self, parts: pa.Table) -> CrossingContexts:
        """Add up what the ranges hold of each context, and weigh the contexts from the longest to the empty one."""
        counts, split = ([np.zeros((len(x), 256)) for x in self.names] for _ in range(2))
        self.no, self.yes, self.alone = ([None] * self.depth for _ in range(3))
        for batch in parts.to_batches():
            for d, at, n, value in zip(*(batch.column(c).to_pylist() for c in ("depth", "place", "counts", "split"))):
                counts[d][at] += np.frombuffer(n)
                split[d][at] += np.frombuffer(value)
        for d in range(self.depth - 1, -1, -1):
            self.no[d], self.yes[d] = _choices(counts[d])
            own = _log_evidence(self.no[d], self.yes[d])
            both = np.logaddexp(own, split[d]) - _LN2
            self.alone[d] = np.exp(own - _LN2 - both)
            if d:
                np.add.at(split[d - 1], np.searchsorted(self.names[d - 1], self.names[d] >> U64(8)), both)
        return self


class RangeTree:
    """The contexts of all depths in a range of codes.  ``codes`` are sorted and distinct; those with count 0 are only asked for."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, crossing: CrossingContexts):
        self.crossing, depth = crossing, crossing.depth
        self.codes, self.counts, self.shorter = [codes], [counts.astype(np.float64)], []
        for _ in range(depth):
            codes, at = np.unique(codes >> U64(16) << U64(8) | codes & U64(255), return_inverse=True)
            self.shorter.insert(0, at)
            self.counts.insert(0, np.bincount(at, self.counts[0], len(codes)))
            self.codes.insert(0, codes)

    def _weigh(self, k: int):
        """For choice ``k`` of each byte, from the longest contexts to the empty one: the depth, each code's choice, the counts of
        no and yes there, the share of the context alone, and what the longer contexts give to the choice."""
        depth, below, first = self.crossing.depth, None, None
        for d in range(depth, -1, -1):
            codes, counts = self.codes[d], self.counts[d]
            node = codes >> U64(8 - k)
            new = np.concatenate([[True], node[1:] != node[:-1]])
            choice = np.cumsum(new) - 1
            bit = (codes >> U64(7 - k) & U64(1)).astype(bool)
            no, yes = np.bincount(choice, counts * ~bit), np.bincount(choice, counts * bit)
            split = np.zeros(len(no)) if d == depth else np.bincount(choice[self.shorter[d][first]], below, len(no))
            own = _log_evidence(no, yes)
            both = own if d == depth else np.logaddexp(own, split) - _LN2
            alone = np.ones(len(no)) if d == depth else np.exp(own - _LN2 - both)
            first = np.flatnonzero(new)
            crosses, at = self.crossing.find(d, codes[first] >> U64(8))
            here = (1 << k) + (node[first[crosses]] & U64((1 << k) - 1)).astype(np.int64)
            yield d, choice, bit, no, yes, alone, split, crosses, at, here
            below = both.copy()
            below[crosses] = 0  # these are added centrally

    def parts(self) -> pa.Table:
        """What this range adds to the contexts that cross its ends."""
        counts, split = {}, {}
        for d in range(self.crossing.depth):
            own, at = self.crossing.find(d, self.codes[d] >> U64(8))
            for place in np.unique(at):
                mine = own[at == place]
                counts[d, int(place)] = np.bincount((self.codes[d][mine] & U64(255)).astype(np.int64), self.counts[d][mine], 256)
                split[d, int(place)] = np.zeros(256)
        for k in range(8):
            for d, *_, value, crosses, at, here in self._weigh(k):
                for place in np.unique(at):
                    split[d, int(place)][here[at == place]] = value[crosses[at == place]]
        return pa.table({"depth": pa.array([d for d, _ in counts], pa.int32()), "place": pa.array([p for _, p in counts], pa.int32()),
                         "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary()), "split": pa.array([s.tobytes() for s in split.values()], pa.binary())})

    def scores(self) -> np.ndarray:
        """Log10 probability of each code's lowest byte after the others."""
        total, top = np.zeros(len(self.codes[-1])), self.crossing
        for k in range(8):
            steps = []
            for d, choice, bit, no, yes, alone, _, crosses, at, here in self._weigh(k):
                if len(crosses):
                    no[crosses], yes[crosses], alone[crosses] = top.no[d][at, here], top.yes[d][at, here], top.alone[d][at, here]
                steps.append((alone[choice], (np.where(bit, yes[choice], no[choice]) + 0.5) / (no + yes + 1)[choice]))
            mixed, left = np.zeros(len(self.codes[0])), np.ones(len(self.codes[0]))
            for d, (alone, estimate) in enumerate(reversed(steps)):
                if d:
                    mixed, left = mixed[self.shorter[d - 1]], left[self.shorter[d - 1]]
                mixed, left = mixed + left * alone * estimate, left * (1 - alone)
            total += np.log10(mixed)
        return total


def _range_ends(docs: DataFrame, text: str, n_docs: int, depth: int) -> np.ndarray:
    """Codes that cut the contexts of the texts into about equal ranges, one per shuffle partition."""
    some = docs.select(F.substring(F.col(text).cast("string"), 1, SAMPLE_CHARS).alias("text")).sample(min(1.0, SAMPLE / max(1, n_docs)), seed=1).toArrow()
    codes = np.unique(place_codes(*text_bytes(some["text"]), depth)[0])
    n = ranges(docs.sparkSession)
    return np.unique(codes[np.arange(1, n) * len(codes) // n] >> U64(8) << U64(8)) if len(codes) else codes


def learn_contexts(docs: DataFrame, text: str, ends: np.ndarray, depth: int) -> tuple[DataFrame, CrossingContexts]:
    """Count the codes of all texts: a row per range with its codes, and the weighed contexts that cross the ends of ranges."""

    def count(batches):
        held = []
        for batch in batches:
            for part in _counted_blocks(batch.column(0), depth):
                held.append(part)
                if sum(len(codes) for codes, _ in held) > 2 * CODES:
                    held = [_merged(held)]
                    if len(held[0][0]) > CODES:
                        yield from _by_range(-1, held[0][0], ends, held[0][1]).to_batches()
                        held = []
        if held:
            codes, counts = _merged(held)
            yield from _by_range(-1, codes, ends, counts).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        codes, counts, _ = _read(table)
        return _by_range(-1, codes, ends, counts)

    def parts(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                codes, counts, _ = _read(pa.Table.from_batches([batch.slice(i, 1)]))
                yield from RangeTree(codes, counts, crossing).parts().to_batches()

    crossing = CrossingContexts(ends, depth)
    learned = docs.select(F.col(text).cast("string")).mapInArrow(count, _CODES).groupBy("span").applyInArrow(merge, _CODES)
    learned = cut_lineage(learned)
    return learned, crossing.weigh(learned.mapInArrow(parts, "depth int, place int, counts binary, split binary").toArrow())


def context_scores(rows: DataFrame, text: str, learned: DataFrame, crossing: CrossingContexts) -> DataFrame:
    """Answer each bucket: log10 probabilities of its distinct codes, in order, as ``span``, ``bucket``, ``n`` and ``scores``.

    ``rows`` have ``bucket`` and ``row``, a struct with the text.
    """
    ends, depth = crossing.ends, crossing.depth
    weighed = rows.sparkSession.sparkContext.broadcast(crossing)

    def ask(table: pa.Table) -> pa.Table:
        codes, _ = _merged(list(_counted_blocks(table["row"].combine_chunks().field(text), depth)))
        return _by_range(table["bucket"][0].as_py(), codes, ends, np.zeros(len(codes), np.int64))

    def answer(table: pa.Table) -> pa.Table:
        codes, counts, at = _read(table)
        scores = RangeTree(codes, counts, weighed.value).scores().astype(np.float32).view(np.uint32)[at]
        cuts = np.concatenate([[0], np.cumsum(table["n"].to_numpy())])
        out = pa.table({"span": table["span"], "bucket": table["bucket"], "n": table["n"], "scores": pa.array([_pack(scores[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})
        return out.filter(pc.greater_equal(out["bucket"], 0))

    asked = rows.groupBy("bucket").applyInArrow(ask, _CODES)
    return asked.union(learned).groupBy("span").applyInArrow(answer, "span int, bucket int, n long, scores binary")


def _by_range(bucket: int, codes: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A row for each range that holds some of the codes, which are distinct and in order."""
    cuts = np.concatenate([[0], np.searchsorted(codes, ends), [len(codes)]])
    out = [{"span": i, "bucket": bucket, "n": int(b - a), "codes": _pack(codes[a:b]), "counts": _pack(counts[a:b])} for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.Table.from_pylist(out, pa.schema([("span", pa.int32()), ("bucket", pa.int32()), ("n", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())]))


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of all rows, their counts, and the place of each row's codes among them."""
    codes, counts = (np.concatenate([_unpack(x, n) for x, n in zip(table[c].to_pylist(), table["n"].to_pylist())]) for c in ("codes", "counts"))
    codes, at = np.unique(codes, return_inverse=True)
    return codes, np.bincount(at, counts, len(codes)), at


def _counted_blocks(column: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct codes of all places in the texts and their counts, a block of texts at a time."""
    data, starts = text_bytes(column)
    for a, b in blocks(starts):
        yield np.unique(place_codes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], depth)[0], return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of all parts, with their counts added up."""
    codes = np.concatenate([np.zeros(0, U64), *(codes for codes, _ in parts)])
    counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in parts)])
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def score_texts(docs: DataFrame, learn: Column, text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every text with models of the rows where ``learn`` holds.

    ``docs`` keeps its columns and rows; added are ``n_tokens`` (words with A-Z in lower case, and one end), ``n_known`` (those
    that occur in the training text), ``train_tokens``, ``base_score`` and ``score`` (log10 probability by words, with 0.1 added to all counts,
    and by context trees), and ``bits_per_byte`` (the code length, the end counted as a byte).  A null text counts as
    empty.  Without training rows every score is that of empty counts.  Input columns named like added ones are replaced.
    Contexts have up to ``depth`` bytes, ``DEPTH`` at most.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    docs, spark = docs.drop(*added), docs.sparkSession
    learn = F.coalesce(learn, F.lit(False))
    keys = Keys(ranges(spark))

    def lower_words(column):
        data, starts = text_bytes(column)
        for a, b in blocks(starts):
            yield a, b, Words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True)

    def send_all(batches):
        for batch in batches:
            hashes = [w.hashes() for _, _, w in lower_words(batch.column(0))]
            if hashes:
                yield from keys.send(0, np.concatenate(hashes)).to_batches()

    def sizes(table: pa.Table) -> pa.Table:
        parts = [(np.frombuffer(low, np.uint32).astype(np.uint64) | np.frombuffer(high, np.uint32).astype(np.uint64) << np.uint64(32), np.frombuffer(n, np.int64).sum())
                 for low, high, n in zip(*(table[c].to_pylist() for c in ("low", "high", "counts")))]
        return pa.table({"words": [len(np.unique(np.concatenate([p[0] for p in parts])))], "total": [int(sum(p[1] for p in parts))]})

    counted = docs.filter(learn).select(F.col(text).cast("string")).mapInArrow(send_all, SENT).groupBy("span").applyInArrow(sizes, "words long, total long")
    found = counted.agg(F.sum("words").alias("words"), F.sum("total").alias("total")).first()
    n_docs, ends = docs.agg(F.count("*"), F.count_if(learn)).first()
    total, distinct = (found.total or 0) + ends, (found.words or 0) + (ends > 0)
    rows = with_bucket(docs.select(F.struct(*docs.columns).alias("row"), learn.alias("learn")), "row")

    def send(table: pa.Table) -> pa.Table:
        own, hashes, weights = table["learn"].to_numpy(), [], []
        for a, b, words in lower_words(table["row"].combine_chunks().field(text)):
            hashes.append(words.hashes())
            weights.append(own[a:b][words.row].astype(np.int64))
        return keys.send(table["bucket"][0].as_py(), np.concatenate(hashes), np.concatenate(weights))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        by_context = answers.filter(answers["scores"].is_valid()).sort_by("span")
        count, column, out = keys.answers(answers.filter(answers["scores"].is_null())), table["row"].combine_chunks().field(text), []
        data, starts = text_bytes(column)
        known_codes = pa.array(_merged(list(_counted_blocks(column, depth)))[0])
        packed = [_unpack(x, n) for x, n in zip(by_context["scores"].to_pylist(), by_context["n"].to_pylist())]
        scores = np.concatenate([np.zeros(0, U64), *packed]).astype(np.uint32).view(np.float32)
        floor = np.log10(total + 0.1 * (distinct + 1))
        for a, b, words in lower_words(column):
            c = count(words.hashes())
            known, base = (np.diff(np.concatenate([[0], np.cumsum(v)])[words.first]) for v in (c > 0, np.log10(c + 0.1) - floor))
            size = np.diff(starts[a : b + 1])
            places, first = place_codes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], depth)
            value = np.add.reduceat(scores[pc.index_in(pa.array(places), known_codes).to_numpy()].astype(np.float64), first[:-1])
            out.append((words.count + 1, known + (ends > 0), np.full(b - a, total), base + np.log10(ends + 0.1) - floor, value, -value / np.log10(2) / (size + 1)))
        return pa.table({"row": table["row"], **{name: np.concatenate([o[i] for o in out]) if out else pa.array([], pa.int64() if i < 3 else pa.float64()) for i, name in enumerate(added)}})

    totals = keys.totals(rows.groupBy("bucket").applyInArrow(send, SENT), at_least=1)
    contexts = context_scores(rows, text, *learn_contexts(docs.filter(learn), text, _range_ends(docs, text, n_docs, depth), depth))
    answers = totals.unionByName(contexts, allowMissingColumns=True)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return per_bucket(rows, answers, score, schema).select("row.*", *added)


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

Anchors are clustered.  Every task sorts its rows once per cluster, by the highest score that an anchor within the cluster's
widest angle could give them.  All anchors of the cluster walk down that list together, and each stops when no later row
can enter its result, so results are exact.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kickstat.session import fresh_path

#: Anchors that are sent to all tasks at once, and rows of a list that are scored in one step.
GROUP, STEP = 20_000, 512
_FOUND = "anchor_id long, anchor_key long, place int, id long, score long"


class Best:
    """The first ``k`` (score, id) of each slot: higher scores first, ties by smaller id, equal ones once."""

    def __init__(self, slots: int, k: int):
        self.k, self.score, self.id = k, np.full((slots, k), -np.inf), np.zeros((slots, k), np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slots = np.unique(slot)
        slot = np.concatenate([slot, np.repeat(slots, self.k)])
        score = np.concatenate([score, self.score[slots].ravel()])
        ids = np.concatenate([ids, self.id[slots].ravel()])
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        slot, score, ids = slot[new], score[new], ids[new]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.k
        self.score[slots] = -np.inf
        self.score[slot[keep], rank[keep]], self.id[slot[keep], rank[keep]] = score[keep], ids[keep]


@dataclass
class Anchors:
    """Anchors of one length in clusters; each wants the best rows of its own label or of others, within score ranges."""

    key: np.ndarray
    id: np.ndarray
    label: np.ndarray
    x: np.ndarray
    cluster: np.ndarray
    same: bool
    least: np.ndarray
    most: np.ndarray

    def walk(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray], best: Best) -> None:
        """Enter ``rows`` (ids, labels, vectors) into ``best``, which has a slot for each score range of each anchor."""
        ids, labels, x = rows
        ranges, norms, lengths = self.least.shape[1], np.linalg.norm(x, axis=1), np.linalg.norm(self.x, axis=1)
        for cluster in np.unique(self.cluster):
            own = np.flatnonzero(self.cluster == cluster)
            units = self.x[own] / np.maximum(lengths[own], 1e-300)[:, None]
            centre = units.sum(0)
            centre /= max(float(np.linalg.norm(centre)), 1e-300)
            widest = float(np.arccos(np.clip(units @ centre, -1, 1)).max())
            apart = np.arccos(np.clip(x @ centre / np.maximum(norms, 1e-300), -1, 1))
            bound = norms * np.cos(np.maximum(0, apart - widest)) + 1e-6 * (1 + norms)
            order = np.argsort(-bound)
            for first in range(0, len(order), STEP):
                needed = np.maximum(self.least[own], best.score.reshape(-1, ranges, best.k)[own, :, -1]).min(1)
                own = own[lengths[own] * bound[order[first]] + 1e-6 >= needed]
                if not len(own):
                    break
                at = order[first : first + STEP]
                score = np.rint(self.x[own] @ x[at].T)
                fits = ((self.label[own][:, None] == labels[at]) == self.same) & (self.id[own][:, None] != ids[at])
                for place in range(ranges):
                    slot = own * ranges + place
                    enough = np.maximum(self.least[own, place], best.score[slot, -1])
                    i, j = np.nonzero(fits & (score >= enough[:, None]) & (score <= self.most[own, place][:, None]))
                    if len(i):
                        best.add(slot[i], score[i, j], ids[at[j]])


def cluster_directions(x: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Deal vectors into about as many clusters of like direction as each cluster has members."""
    units = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    centres = units[np.random.default_rng(0).permutation(len(x))[: max(1, int(len(x) ** 0.5))]]
    for _ in range(rounds):
        near = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, units)
        centres = np.where(np.linalg.norm(sums, axis=1)[:, None] > 0, sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-300)[:, None], centres)
    return np.argmax(units @ centres.T, axis=1)


def _matrix(column: pa.Array, at: np.ndarray) -> np.ndarray:
    return column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1).astype(np.float64)


def _best_rows(rows: DataFrame, anchors: pa.Table, k: int, same: bool) -> DataFrame:
    """For each score range of each anchor, its best ``k`` rows: one list per task, merged by Spark."""
    sizes, groups = anchors["dims"].to_numpy(), {}
    column = lambda name, at: anchors[name].combine_chunks().take(pa.array(at))
    for dims in np.unique(sizes):
        at = np.flatnonzero(sizes == dims)
        x = _matrix(anchors["x"].combine_chunks(), at)
        names = (column(name, at).to_numpy() for name in ("key", "id", "label"))
        groups[int(dims)] = Anchors(*names, x, cluster_directions(x), same, *(_matrix(anchors[name].combine_chunks(), at) for name in ("least", "most")))

    def search(batches):
        best = {dims: Best(own.least.size, k) for dims, own in groups.items()}
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                if int(dims) in groups:
                    at = np.flatnonzero(sizes == dims)
                    ids, labels = (batch.column(name).to_numpy()[at] for name in ("id", "label"))
                    groups[int(dims)].walk((ids, labels, _matrix(batch.column("x"), at)), best[int(dims)])
        for dims, own in groups.items():
            slot, rank = np.nonzero(best[dims].score > -np.inf)
            anchor, place = np.divmod(slot, own.least.shape[1])
            found = [own.id[anchor], own.key[anchor], place.astype(np.int32), best[dims].id[slot, rank], best[dims].score[slot, rank].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], [f.split()[0] for f in _FOUND.split(", ")])

    order = Window.partitionBy("anchor_key", "place").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, _FOUND).distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Each component x counts as floor(``scale`` * x), and a score is the inner product of two such vectors; higher scores come
    first, ties by smaller id.  An anchor's positives are its best ``positives`` rows of the same label; negatives are rows of other labels that
    score at least ``share`` percent of the positive and no more than it.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives has no row.  Fewer rows than asked for are returned where no more exist.

    Rows take no part if id, label or vector is null, or if the vector is empty or holds null, NaN or infinite components.  Vectors
    of different lengths are not compared.  A row with the anchor's own id is the anchor; equal rows count once.
    Other columns are ignored, and an empty table gives no rows.  All rows are read twice for every ``GROUP`` anchors, without a shuffle of the rows.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(embedding).cast("array<double>").alias("x"), is_anchor.alias("is_anchor"), F.col(label).isNotNull().alias("labelled"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("labelled") & (F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = rows.select("id", "label", F.size("x").alias("dims"), F.transform("x", lambda v: F.floor(scale * v).cast("double")).alias("x"), "is_anchor")
    path = fresh_path(rows.sparkSession, "anchors")
    key = F.xxhash64("id", "label", "x")
    rows.filter("is_anchor").drop("is_anchor").withColumn("key", key).dropDuplicates(["key"]).write.parquet(path)
    anchors, rows = rows.sparkSession.read.parquet(path), rows.drop("is_anchor")
    groups = -(-anchors.count() // GROUP)
    bound = lambda value: F.array(F.lit(value).cast("double"))
    parts = []
    for group in range(max(1, groups)):
        own = anchors.filter(F.pmod(F.xxhash64("key"), F.lit(max(1, groups))) == group)
        positive = _best_rows(rows, own.withColumns({"least": bound("-Infinity"), "most": bound("Infinity")}).toArrow(), positives, same=True)
        saved = fresh_path(rows.sparkSession, "positives")
        positive.write.parquet(saved)
        positive = rows.sparkSession.read.parquet(saved).select(F.col("anchor_key").alias("key"), (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        listed = positive.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
        score = lambda place: F.get("scores", F.lit(place))["positive_score"].cast("double")
        least = F.array(*(F.coalesce(F.ceil(score(p) * share / 100).cast("double"), F.lit(float("inf"))) for p in range(positives)))
        most = F.array(*(F.coalesce(score(p), F.lit(float("-inf"))) for p in range(positives)))
        negative = _best_rows(rows, own.join(listed, "key").withColumns({"least": least, "most": most}).drop("scores").toArrow(), negatives, same=False)
        parts.append(negative.withColumnRenamed("anchor_key", "key").join(positive, ["key", "place"]))
    found = functools.reduce(DataFrame.union, parts)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

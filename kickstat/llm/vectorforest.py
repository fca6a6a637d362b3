"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits vectors at the median of a random projection, again and again.  Vectors near a split go to both sides, so a
close pair is rarely parted, and several trees find what one missed.  Only vectors in one leaf are compared, exactly.
A group whose vectors lie about as close as linked ones is not split, since any split would part links; a leaf above ``BLOCK``
vectors is compared in blocks, each pair of blocks in a task of its own.

Pairs are never stored.  A pair that shares several leaves counts in the first of them only, so each leaf can return link counts
per vector, and each vector's link towards the first one it is connected with.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm.graph import name_groups
from kickstat.session import cut_lineage

#: Vectors on which the trees are fitted, vectors that a leaf should get, and vectors in a block of a larger leaf.
SAMPLE, LEAF, BLOCK = 10_000, 4_000, 10_000
#: Share of the projections' spread on either side of a split within which vectors go both ways.
SPILL = 0.25
#: Sampled vectors below which a part of the sample is not divided any further.
FEW = 80


def _reach(cosine: float) -> float:
    """The distance of two unit vectors with this cosine; a random projection parts them by as much on average (root mean square)."""
    return math.sqrt(max(0.0, 2 - 2 * cosine))


def grow(sample: np.ndarray, depth: int, draw: np.random.Generator, reach: float) -> list:
    """A tree of ``depth`` levels, as nested (direction, low, high, left, right); a part within ``reach`` is not split.

    Vectors up to ``high`` go left and those from ``low`` on go right.  Where the sample runs out, both sides share one subtree, so
    the tree's size follows the sample, not the number of leaves.
    """
    if depth == 0 or len(sample) < 2 or math.sqrt(float(sample.var(axis=0).sum())) <= reach:
        return []
    way = draw.normal(size=sample.shape[1])
    seen = sample @ way
    middle, margin = float(np.median(seen)), max(SPILL * float(seen.std()), reach / 2)
    low, high = middle - margin, middle + margin
    if len(sample) < FEW:
        both = grow(sample, depth - 1, draw, reach)
        return [way, low, high, both, both]
    return [way, low, high, grow(sample[seen <= high], depth - 1, draw, reach), grow(sample[seen >= low], depth - 1, draw, reach)]


def leaves(tree: list, x: np.ndarray, at: np.ndarray, name: int = 1) -> list[tuple[int, np.ndarray]]:
    """The leaves of a tree with the rows ``at`` that fall into each."""
    if not tree or not len(at):
        return [(name, at)]
    way, low, high, left, right = tree
    seen = x[at] @ way
    return leaves(left, x, at[seen <= high], 2 * name) + leaves(right, x, at[seen >= low], 2 * name + 1)


def _met(places: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j have a place in common (-1 is none)."""
    met = np.zeros(len(i), bool)
    for first in range(0, len(i), 100_000):
        left = np.arange(first, min(len(i), first + 100_000))
        for k in range(places.shape[1]):
            own = places[i[left], k]
            same = (places[j[left]] == own[:, None]).any(axis=1) & (own >= 0)
            met[left[same]] = True
            left = left[~same & (own >= 0)]
    return met


def _connect(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of rows i and j; a group is named by its first row."""
    while len(i := i[open_ := group[i] != group[j]]):
        j = j[open_]
        np.minimum.at(group, np.maximum(group[i], group[j]), np.minimum(group[i], group[j]))
        while ((up := group[group]) != group).any():
            group[:] = up


def leaf_links(x: np.ndarray, copies: np.ndarray, places: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``left`` and ``right`` of unit vectors ``x``, apart from pairs that share one of ``places``.

    Returns how many vectors each row is linked with, counting ``copies``, and the first row it is connected with.
    """
    others, group = np.zeros(len(x), np.int64), np.arange(len(x))
    for first in range(0, len(left), 250):
        i, j = np.nonzero(x[left[first : first + 250]] @ x[right].T >= cosine)
        i, j = left[first + i], right[j]
        once = i < j if left is right else np.ones(len(i), bool)
        i, j = i[once], j[once]
        new = ~_met(places, i, j)
        i, j = i[new], j[new]
        for a, b in ((i, j), (j, i)):
            others += np.bincount(a, copies[b], len(x)).astype(np.int64)
        _connect(group, i, j)
    return others, group


def link_vectors(vectors: DataFrame, cosine: float = 0.93, trees: int = 5, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable by links) and ``kept`` (whether that is its own).  Vectors that are null, empty or zero, or hold null, infinite
    or NaN components, and rows without a label are linked with nothing.  Equal vectors are compared once and counted in full.  Links are
    exact; a close pair that no tree brings together is missed, under one in a hundred at the default settings.  Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("x"))
    fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    rows = rows.withColumn("class", F.when(F.col("label").isNotNull() & fine, F.xxhash64("label", "x")))
    classes = cut_lineage(rows.filter("class is not null").groupBy("class").agg(F.count("*").alias("n"), F.first("label").alias("label"), F.first("x").alias("x")).withColumn("dims", F.size("x")))
    levels = max(0, math.ceil(math.log2(max(1, classes.count()) / LEAF)))
    forests: dict[int, list] = {}
    if levels:
        sample = classes.orderBy("class").limit(SAMPLE).select("dims", "x").toArrow()
        for dims in set(sample["dims"].to_pylist()):
            own = np.array([x for d, x in zip(sample["dims"].to_pylist(), sample["x"].to_pylist()) if d == dims])
            own /= np.linalg.norm(own, axis=1)[:, None]
            forests[dims] = [grow(own, levels, np.random.default_rng(seed), _reach(cosine)) for seed in range(trees)]

    def place(batches):
        for batch in batches:
            sizes, row, code = batch.column("dims").to_numpy(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                x = batch.column("x").take(pa.array(at)).flatten().to_numpy().reshape(-1, dims)
                x = x / np.linalg.norm(x, axis=1)[:, None]
                for tree, splits in enumerate(forests.get(int(dims), [[]])):
                    for leaf, own in leaves(splits, x, np.arange(len(at))):
                        row.append(at[own])
                        code.append(np.full(len(own), tree << 48 | leaf))
            row, code = np.concatenate(row), np.concatenate(code)
            order = np.lexsort((code, row))
            cuts = np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(cuts), pa.array(code[order]))], [*batch.schema.names, "places"])

    def compare(table: pa.Table) -> pa.Table:
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        lists = table["places"].combine_chunks()
        code, cuts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        row = np.repeat(np.arange(len(table)), np.diff(cuts))
        column, before = np.arange(len(code)) - cuts[row], code < table["leaf"][0].as_py()
        places = np.full((len(table), int(column[before].max(initial=-1)) + 1), -1)
        places[row[before], column[before]] = code[before]
        part, pair = table["part"].to_numpy(), table["pair"][0].as_py()
        left = np.flatnonzero(part == pair["i"])
        right = left if pair["i"] == pair["j"] else np.flatnonzero(part == pair["j"])
        others, group = leaf_links(x / np.linalg.norm(x, axis=1)[:, None], table["n"].to_numpy(), places, left, right, cosine)
        ids, at = table["class"].to_numpy(), np.flatnonzero(others)
        return pa.table({"class": ids[at], "others": others[at], "first": ids[group[at]]})

    kind = classes.schema["label"].dataType.simpleString()
    placed = classes.select("class", "n", "label", "dims", "x").mapInArrow(place, f"class long, n long, label {kind}, dims int, x array<double>, places array<long>")
    leaf = ["leaf", "label", "dims"]
    large = placed.select("label", "dims", F.explode("places").alias("leaf")).groupBy(*leaf).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    large = cut_lineage(large)
    if large.count() <= 100_000:
        large = F.broadcast(large)
    dealt = placed.withColumn("leaf", F.explode("places")).join(large, leaf, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    dealt = dealt.select("class", "n", "x", "places", "part", *leaf, F.explode(pairs).alias("pair"))
    found = cut_lineage(dealt.groupBy(*leaf, "pair").applyInArrow(compare, "class long, others long, first long"))
    linked = classes.select("class", "n").join(found.groupBy("class").agg(F.sum("others").alias("others")), "class", "left")
    linked = linked.select("class", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    named = name_groups(rows.filter("class is not null").select("class", "vec_id"), found.select("class", "first"))
    out = rows.select("vec_id", "class").join(linked.join(named, "class"), "class", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its links to vectors of the same label with a cosine of 0.93 or more, and its group."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.93)

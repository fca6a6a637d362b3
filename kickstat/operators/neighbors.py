"""Nearest earlier matches in a 2-D rating space, found cell by cell.

For every fixture (a match on an as-of date) we want the ``k`` valid
history matches dated strictly before that date that lie closest in
``(spi1, spi2)`` (Euclidean, unscaled, all leagues), ties broken by the
smaller match id.  A brute-force pairing is quadratic, so the plane is cut
into square cells, each cut into four at the next depth:

* for every cell, the date by which it holds ``k`` matches is found.  A
  fixture takes the deepest cell around it that holds ``k`` earlier matches,
  so its neighbours are no farther away than the cell's diagonal;
* fixtures are grouped by blocks of 8 x 8 cells.  A history match is sent to
  every block that has a later fixture within two cells of the match, which is
  mostly one block of a depth;
* each block ranks the neighbours of its fixtures.  Only fixtures and history
  matches are shuffled, never pairs of them.

A date whose valid history holds fewer than ``k`` matches gives no rows.
The filled cells and the cells within reach of fixtures are broadcast; each stands for some hundred matches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstat.session import fresh_path

#: The approximate search takes cells with this share of ``k`` matches: smaller ones, whose surroundings may miss a few neighbours.
APPROX_SHARE = 0.25
#: How far around its cell a fixture searches, in cell sides; more than the diagonal.
REACH = 1.5
MAX_DEPTH = 20
#: Cells within reach of a fixture's own, in whole cells, and the power of two that is a block's side in cells.
RING = 2
BLOCK_SHIFT = 3
#: A block with more fixtures is searched in several parts, each with all history matches of the block.
BLOCK_FIXTURES = 20_000
BLOCK = ["depth", "bx", "by", "part"]


def _placed(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are finite numbers."""
    return df.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))


def _bounds(history: DataFrame, fixtures: DataFrame) -> dict:
    points = history.select("x", "y", F.lit(1).alias("n")).unionByName(fixtures.select("x", "y", F.lit(0).alias("n")))
    b = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.sum("n").alias("n")).first()
    if not b["n"]:
        return {"n": 0}
    return {"x0": b["x0"], "y0": b["y0"], "span": max(b["x1"] - b["x0"], b["y1"] - b["y0"], 1e-9), "n": b["n"]}


def _with_cells(df: DataFrame, b: dict, deepest: int) -> DataFrame:
    """One row per depth, with the cell around the point: ``depth``, ``cx``, ``cy``."""

    def index(c: str, origin: float) -> Column:
        i = F.floor((F.col(c) - F.lit(origin)) / F.lit(b["span"]) * F.lit(float(2**deepest))).cast("long")
        return F.least(F.greatest(i, F.lit(0)), F.lit(2**deepest - 1))

    finest = df.withColumns({"cx": index("x", b["x0"]), "cy": index("y", b["y0"])})
    at = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth"))
    return at.withColumns({c: F.expr(f"shiftright({c}, {deepest} - depth)") for c in ("cx", "cy")})


def filled_cells(history: DataFrame, b: dict, deepest: int, k: int, enough: int) -> DataFrame:
    """(depth, cx, cy, filled): the date by which each cell holds ``enough`` matches, or ``k`` for the one cell at depth 0."""
    daily = _with_cells(history.select("date", "x", "y"), b, deepest).groupBy("depth", "cx", "cy", "date").agg(F.count(F.lit(1)).alias("n"))
    # A cell has at most one row per date, so the calendar bounds these windows.
    so_far = F.sum("n").over(Window.partitionBy("depth", "cx", "cy").orderBy("date"))
    full = daily.withColumn("so_far", so_far).where(F.col("so_far") >= F.when(F.col("depth") == 0, k).otherwise(enough))
    return full.groupBy("depth", "cx", "cy").agg(F.min("date").alias("filled"))


def sent_history(history: DataFrame, cells: DataFrame, blocks: DataFrame, b: dict, deepest: int) -> DataFrame:
    """History matches with every part of every block that has a later fixture within reach.

    ``cells``: the fixtures with their cell and block; ``blocks``: the number of parts of each block."""
    reached = cells.groupBy("depth", "bx", "by", "cx", "cy").agg(F.max("as_of").alias("last"))
    for c in ("cx", "cy"):
        near = F.explode(F.sequence(F.col(c) - RING, F.col(c) + RING)).alias(c)
        reached = reached.select(*[near if name == c else name for name in reached.columns])
    reached = reached.groupBy("depth", "bx", "by", "cx", "cy").agg(F.max("last").alias("last")).join(blocks, ["depth", "bx", "by"])
    sent = _with_cells(history, b, deepest).join(F.broadcast(reached), ["depth", "cx", "cy"]).where(F.col("date") < F.col("last"))
    return sent.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).drop("cx", "cy", "last", "parts")


def _ranker(b: dict, k: int, carry: tuple[str, ...]):
    """Ranks the neighbours of one block's fixtures among the history matches around it."""

    def rank(fixtures: pa.Table, history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        hx, hy, ids = (history[c].to_numpy() for c in ("x", "y", "match_id"))
        days = history["date"].cast(pa.int32()).to_numpy()
        fid, fx, fy, cx, cy = (fixtures[c].to_numpy() for c in ("match_id", "x", "y", "cx", "cy"))
        as_of = fixtures["as_of"].cast(pa.int32()).to_numpy()
        side = b["span"] / 2.0 ** fixtures["depth"][0].as_py() if len(fid) else 0.0
        found, rows, distances = [], [], []
        for ix, iy in set(zip(cx.tolist(), cy.tolist())):
            reach = (0.5 + REACH) * side
            near = np.flatnonzero((np.abs(hx - (b["x0"] + (ix + 0.5) * side)) <= reach) & (np.abs(hy - (b["y0"] + (iy + 0.5) * side)) <= reach))
            nx, ny, near_ids = hx[near], hy[near], ids[near]
            mine = np.flatnonzero((cx == ix) & (cy == iy))
            for i, n in zip(mine, np.searchsorted(days[near], as_of[mine])):
                square = (fx[i] - nx[:n]) ** 2 + (fy[i] - ny[:n]) ** 2
                if n > k:
                    # Distances that differ in square only may still be equal.
                    close = np.flatnonzero(square <= np.partition(square, k - 1)[k - 1] * (1 + 1e-12))
                else:
                    close = np.arange(n)
                distance = np.sqrt(square[close])
                best = np.lexsort((near_ids[close], distance))[:k]
                found.append(i)
                rows.append(near[close[best]])
                distances.append(distance[best])
        sizes = np.array([len(r) for r in rows], dtype=np.int64)
        at = np.concatenate([np.empty(0, np.int64), *rows])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = {
            "match_id": fid[np.repeat(np.array(found, dtype=np.int64), sizes)],
            "neighbor_id": ids[at],
            "rank": (np.arange(len(at)) - first + 1).astype(np.int32),
            "distance": np.concatenate([np.empty(0), *distances]),
        }
        return pa.table(out | {c: history[c].take(pa.array(at)) for c in carry})

    return rank


def nearest_earlier(
    fixtures: DataFrame,
    history: DataFrame,
    k: int = 100,
    exact: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(match_id, neighbor_id, rank, distance, carry...).

    ``fixtures``: (match_id, as_of, x, y); ``history``: (match_id, date, x, y, carry...).
    With ``exact=False`` fixtures search smaller cells, which may miss a few true neighbours.
    """
    spark = fixtures.sparkSession
    schema = "match_id long, neighbor_id long, rank int, distance double"
    schema = ", ".join([schema, *(f"`{c}` {history.schema[c].dataType.simpleString()}" for c in carry)])
    fixtures, history = _placed(fixtures), _placed(history)
    b = _bounds(history, fixtures)
    if b["n"] < k:
        return spark.createDataFrame([], schema)
    # Three depths below that of evenly spread matches, for places where they are dense.
    deepest = min(MAX_DEPTH, max(0, math.ceil(math.log(b["n"] / k, 4))) + 3)
    filled = filled_cells(history, b, deepest, k, k if exact else math.ceil(k * APPROX_SHARE))
    own = _with_cells(fixtures, b, deepest).join(F.broadcast(filled), ["depth", "cx", "cy"]).where(F.col("filled") < F.col("as_of"))
    own = own.groupBy("match_id", "as_of", "x", "y").agg(F.max(F.struct("depth", "cx", "cy")).alias("cell"), F.min("depth").alias("top"))
    own = own.where("top = 0").select("match_id", "as_of", "x", "y", "cell.*")
    path = fresh_path(spark, "fixture_cells")
    own.withColumns({"bx": F.shiftright("cx", BLOCK_SHIFT), "by": F.shiftright("cy", BLOCK_SHIFT)}).write.parquet(path)
    own = spark.read.parquet(path)

    blocks = own.groupBy("depth", "bx", "by").agg(F.ceil(F.count(F.lit(1)) / BLOCK_FIXTURES).cast("int").alias("parts"))
    asking = own.join(F.broadcast(blocks), ["depth", "bx", "by"])
    asking = asking.withColumn("part", F.pmod(F.xxhash64("match_id"), F.col("parts")).cast("int")).drop("parts")
    around = sent_history(history.select("match_id", "date", "x", "y", *carry), spark.read.parquet(path), blocks, b, deepest)
    return asking.groupBy(*BLOCK).cogroup(around.groupBy(*BLOCK)).applyInArrow(_ranker(b, k, carry), schema)

"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Each shard stands at many points of a ring, and each document at one.  A document belongs to
the next point clockwise; if that shard is full it goes on to the next shard with room.  Since the room of all shards adds
up to the number of documents, every shard ends exactly full, while most documents stay where the
ring alone would put them, also when a shard is added.

The ring has ``CELLS`` cells.  Only their counts, a table of fixed size, are gathered to plan the overflow; documents
learn their shard from a join with that plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring(shards: int, points: int = 128) -> list[int]:
    """The shard at or clockwise of each cell."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:2], "big"), shard)
    owner, last = [0] * CELLS, at[min(at)]
    for cell in range(CELLS - 1, -1, -1):
        last = owner[cell] = at.get(cell, last)
    return owner


def overflow_plan(counts: dict[int, int], shards: int, points: int = 128) -> list[tuple[int, int, int, int, int]]:
    """Rows (cell, from, to, shard, slot): the cell's documents [from, to) fill the shard from that slot on.

    First each shard takes its own cells' documents, clockwise, as long as it has room; then
    the rest of each cell moves on clockwise.  Shards end with equal counts, or one more for the first ones.
    """
    owner, total = ring(shards, points), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, plan, rest = [0] * shards, [], []

    def put(cell: int, done: int, shard: int) -> int:
        take = min(counts[cell] - done, room[shard] - used[shard])
        if take:
            plan.append((cell, done, done + take, shard, used[shard]))
            used[shard] += take
        return done + take

    for cell in sorted(counts):
        if (done := put(cell, 0, owner[cell])) < counts[cell]:
            rest.append((cell, done))
    turns = [c for c in range(CELLS) if owner[c] != owner[c - 1]]  # where the next shard begins
    at = 0
    for cell, done in rest:
        while at < len(turns) and turns[at] <= cell:
            at += 1
        step = at
        while done < counts[cell]:
            done = put(cell, done, owner[turns[step % len(turns)]])
            step += 1
    return plan


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", points: int = 128) -> DataFrame:
    """Give every document a ``shard`` (0 to shards - 1) and a ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one document at most.  A document's place on the ring follows from its id and its text's
    checksum.  Returned are ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``shard`` and
    ``slot``.  A null text counts as empty, a null id is an id like any other, and repeated rows are dealt one by one.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    place = F.xxhash64("doc_id", "text_crc32")
    rows = rows.withColumn("place", place).withColumn("cell", F.shiftrightunsigned("place", 48).cast("int"))
    counts = {r.cell: r["count"] for r in rows.groupBy("cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(overflow_plan(counts, shards, points), "cell int, first long, last long, shard int, start long")
    order = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # At most CELLS rows plus one for each time a shard fills up.
    placed = ranked.join(F.broadcast(plan), (ranked.cell == plan.cell) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))


def balanced_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from kickstat.operators.ordering import with_row_index


def test_row_index_is_sorted_position(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id long").repartition(7)
    got = {r.id: r.idx for r in with_row_index(df, ["k", "id"]).collect()}
    order = sorted(rows)
    assert got == {id_: pos for pos, (_k, id_) in enumerate(order)}


def _wide(spark, n=120, seed=2):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=n), 1)
    z = rng.integers(0, 5, size=n).astype(float)
    y = rng.poisson(1.5, size=n).astype(float)
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, z, y))]
    return spark.createDataFrame(rows, "match_id long, x double, z double, y double"), x, z, y


def _kendall(a, b):
    n = len(a)
    s = tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(a[i] - a[j]), np.sign(b[i] - b[j])
            s += dx * dy
            tx += dx == 0
            ty += dy == 0
    n0 = n * (n - 1) / 2
    return s / np.sqrt((n0 - tx) * (n0 - ty))


def _avg_rank(a):
    order = np.argsort(a, kind="mergesort")
    ranks = np.empty(len(a))
    ranks[order] = np.arange(1, len(a) + 1)
    for v in np.unique(a):
        ranks[a == v] = ranks[a == v].mean()
    return ranks


def test_row_index_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    # A third of the rows share one leading key; the trailing key keeps the order total.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id long").repartition(6)
    # Tiny test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_row_index(df, ["k", "id"])
        got = {r.id: r.idx for r in out.collect()}
        hot = out.where(F.col("k") == 0).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {id_: pos for pos, (_k, id_) in enumerate(sorted(rows))}
    assert len(hot) > 1

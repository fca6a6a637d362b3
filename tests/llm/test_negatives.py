import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstat.llm import negatives
from kickstat.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows, anchors, k=5):
    """Score every row for every anchor, and pick by the definition."""
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % anchors:
            continue
        ranked = sorted((-int(s), i, l) for s, (i, _, l) in zip(x @ x[a], rows) if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:k]:
            hard = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s]
            out |= {(anchor, positive, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(hard[:k])}
    return out


@pytest.mark.parametrize("group", [20_000, 7])
def test_equals_plain_search(spark, monkeypatch, group):
    monkeypatch.setattr(negatives, "GROUP", group)
    monkeypatch.setattr(negatives, "STEP", 32)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[draw.integers(12)] * draw.choice([0.2, 0.3]) + draw.normal(size=8) * 0.05).tolist(), int(draw.integers(3))) for i in range(900)]
    rows += [(1000 + i, rows[i % 5][1], i % 3) for i in range(60)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = mine_negatives(table, F.col("vec_id") % 20 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) > 500 and len(found) == len(set(found)) and set(found) == plain_search(rows, 20)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan, 1.0], [inf, 1.0], [1.0, None], [1.0, 1.0, 1.0]]
    rows = [(100 + i, x, 1, "x") for i, x in enumerate(odd)] + [(0, [1.0, 0.0], 1, "x")] * 3
    rows += [(1, [0.9, 0.1], 1, "x"), (2, [0.8, 0.0], 2, "x"), (2, [0.8, 0.0], 2, "x"), (3, [1.0, 0.0], None, "x"), (4, [0.1, 0.0], 2, "x"), (None, [0.9, 0.0], 2, "x"), (5, [0.0, 0.0], 2, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in mine_negatives(table, F.col("vec_id") % 100 == 0).collect()] == [(0, 1, 1, 2, 230 * 256, 204 * 256)]
    assert mine_negatives(table.limit(0), F.lit(True)).count() == 0

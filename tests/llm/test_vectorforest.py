import numpy as np
import pytest

from kickstat.llm import vectorforest
from kickstat.llm.vectorforest import link_vectors


def made_up_vectors():
    draw = np.random.default_rng(3)
    rows = []
    for label in range(3):
        centres = draw.normal(size=(60, 16))
        for c in centres:
            for _ in range(draw.integers(1, 12)):
                rows.append((c + draw.normal(size=16) * draw.choice([0.05, 0.2]), label))
    rows += [rows[0]] * 40 + [(rows[0][0], None), (rows[0][0], 1)]
    return rows


@pytest.mark.parametrize("leaf, block", [(4_000, 10_000), (100, 10_000), (300, 40)])
def test_links_against_brute_force(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(vectorforest, "LEAF", leaf)
    monkeypatch.setattr(vectorforest, "BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, [float(v) for v in x], l, "x") for i, (x, l) in enumerate(rows)], "vec_id long, embedding array<double>, label int, component_id string")
    x = np.array([r[0] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([-1 if r[1] is None else r[1] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in link_vectors(table, 0.93).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert len(got) == len(rows) and (found <= linked.sum(1)).all() and found.sum() >= 0.97 * linked.sum()
    reach = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(reach, np.where(linked, reach, len(rows)).min(1))
        if (new == reach).all():
            break
        reach = new
    assert np.mean([got[i].component_id == reach[i] for i in range(len(rows))]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_large_group_of_near_vectors_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(vectorforest, "LEAF", 250)
    monkeypatch.setattr(vectorforest, "BLOCK", 900)
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=64) + 0.26 * draw.normal(size=(2000, 64)), draw.normal(size=(1000, 64))])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    found = np.array([r.n_links for r in link_vectors(table, 0.93).orderBy("vec_id").collect()])
    assert linked.sum() > 2_000_000 and (found <= linked).all() and found.sum() > 0.99 * linked.sum()


def test_odd_vectors_and_empty_table(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [1.0, inf], [1.0, None], [1.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (None, [2.0, 0.01], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect())
    assert got == [(-1, 2, 20, False), *((i, 0, i, True) for i in range(len(odd))), (20, 2, 20, True), (20, 2, 20, True)]
    assert link_vectors(table.limit(0)).count() == 0

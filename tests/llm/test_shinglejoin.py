import random
import re

import numpy as np
import pytest

from kickstat.llm import shinglejoin
from kickstat.llm.graph import components
from kickstat.llm.shinglejoin import near_duplicates


def groups(n, linked):
    """Smallest member of each node's group."""
    label = list(range(n))
    for a, b in linked:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


def brute_force(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    return [len(s) for s in sets], groups(len(sets), [(a, b) for b in range(len(sets)) for a in range(b) if near(a, b)])


def made_up_texts():
    pick = random.Random(5)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    texts, passage = [], fresh(40)
    for _ in range(6):
        base = fresh(pick.choice([30, 80, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(len(base) // 12)):
                copy[pick.randrange(len(copy))] = fresh(1)[0]
            texts.append(" ".join(copy))
    texts += [" ".join(fresh(20) + passage + fresh(20)) for _ in range(10)]
    return texts + [texts[0].upper(), texts[0], "one two", "One  two", "one two three", "", None, " \n", "a " * 50, "a " * 70]


@pytest.mark.parametrize("block", [2000, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shinglejoin, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id int, digest string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(zip(*brute_force(texts)))


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(9)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, 0), (0, 5, 7), (7, 5, 7), (7, 5, 7), (9, 5, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(129, 300), (5, 5), (400, 400), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 300: 100}

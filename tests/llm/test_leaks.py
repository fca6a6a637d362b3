import random

import numpy as np

from kickstat.llm.leaks import align, find_leaks


def plain_alignment(a, b):
    best, table = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a[i - 1] == b[j - 1] else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_the_plain_table():
    draw = np.random.default_rng(4)
    for _ in range(60):
        a, b = draw.integers(0, 4, draw.integers(1, 12)), draw.integers(0, 4, draw.integers(1, 25))
        assert align(a, b)[0] == plain_alignment(a, b)


def test_exact_and_edited_copies_are_found(spark):
    pick = random.Random(8)
    fresh = lambda n: [f"word{pick.randrange(5000)}" for _ in range(n)]
    items = [fresh(30) for _ in range(5)] + [["just", "two"]]
    edited = list(items[1])
    edited[6], edited[15] = "changed", "altered"
    del edited[22]
    texts = [fresh(50) + items[0] + fresh(20), fresh(10) + edited, fresh(80), items[2][:10] + fresh(40), items[3] + items[4], fresh(5) + ["Just", "TWO"]]
    rows = [(i, " ".join(t), i) for i, t in enumerate(texts)] + [(6, None, 6), (7, "", 7), (None, " ".join(items[0]), 8), (0, " ".join(texts[0]), 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, None), (9, "")], "item_id long, text string")
    got = {r.item_id: {(x.item_id, x.begin, x.end) for x in r.leaks} for r in find_leaks(docs, benchmark).collect()}
    assert got == {0: {(0, 50, 80)}, 1: {(1, 10, 39)}, 2: set(), 3: set(), 4: {(3, 0, 30), (4, 30, 60)}, 5: {(5, 5, 7)}, 6: set(), 7: set(), 8: {(0, 0, 30)}, 9: {(0, 50, 80)}}
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert all(r.leaks == [] for r in find_leaks(docs, benchmark.limit(0)).collect())

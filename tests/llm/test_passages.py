import random
import re
from collections import Counter

import pytest

from kickstat.llm.passages import drop_repeated_passages


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts():
    pick = random.Random(3)
    fresh = lambda n: [f"{pick.choice('abcé')}{pick.randrange(10**6)}" for _ in range(n)]
    shared, barely, short = fresh(60), fresh(35), fresh(34)
    texts = [" ".join(fresh(pick.randrange(40)) + shared + fresh(pick.randrange(40))) for _ in range(12)]
    texts += ["\n".join(fresh(k) + barely + fresh(3)) for k in (0, 1, 7, 22)]
    texts += ["  ".join(fresh(k) + short + fresh(5)) for k in (0, 9)]
    twice = fresh(36)
    texts += [" ".join(twice + fresh(2) + twice), "same " * 90, "same " * 34, "", None, " \t ", "a b 　 c", " ".join(fresh(3000))]
    return texts + texts[:2]


@pytest.mark.parametrize("window", [21, 35])
def test_equals_brute_force(spark, window):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, window)


def test_null_and_repeated_ids_keep_their_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "short"), (1, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, 0, ""), (1, 0, "short"), (50, 50, ""), (50, 50, "")]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
